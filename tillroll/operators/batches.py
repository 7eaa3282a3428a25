"""Helpers for splitting a long history into ranges of consecutive batches for incremental jobs."""

from collections.abc import Collection
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_batch_dates(
    lines: DataFrame, extra_dates: Collection[date] = ()
) -> list[date]:
    """Return the sorted, distinct batch dates from ``lines`` and ``extra_dates``."""
    return sorted(
        {
            *extra_dates,
            *(day for (day,) in lines.select("batch_date").distinct().collect()),
        }
    )


def split_into_date_ranges(
    lines: DataFrame, max_ranges: int, *, overlap: int = 0
) -> list[DataFrame]:
    """Split ``lines`` into at most ``max_ranges`` batch date ranges, in chronological order.

    Each range also includes the ``overlap`` preceding batches, like an at-least-once schedule
    that reprocesses batches to avoid missing any.
    """
    dates = list(map(str, collect_batch_dates(lines)))
    size = max(ceil(len(dates) / max_ranges), 1)
    ranges = (
        dates[max(start - overlap, 0) : start + size]
        for start in range(0, len(dates), size)
    )
    return [
        lines.filter(F.col("batch_date").between(days[0], days[-1])) for days in ranges
    ]
