"""Resumable backfill of the daily job over a date range."""

from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.operators.records import filter_data_records
from tillroll.operators.star import SalesKeyStrategy
from tillroll.plans.daily import run_batches
from tillroll.plans.gold import with_row_counts
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingFolder
from tillroll.sources.storage import Storage

_PROGRESS_FOLDER = "progress/backfill"


def backfill(
    landing: LandingFolder,
    lake: Lake,
    start_date: date,
    end_date: date,
    *,
    dates_per_step: int = 31,
    key: SalesKeyStrategy = "random",
) -> DataFrame:
    """Publish all pending landed dates from ``start_date`` to ``end_date``, inclusive.

    A date is marked complete only after all its layers are written, so retrying after a failure
    repeats at most one step. Dates without a file are skipped. Returns the
    ``reconcile_layers`` report for the range.
    """
    storage = Storage(lake.spark, lake.root)
    completed = set(get_completed_dates(lake))
    pending = [
        day
        for day in landing.batch_dates()
        if start_date <= day <= end_date and day not in completed
    ]
    for step_dates in batched(pending, dates_per_step):
        run_batches(landing, lake, step_dates, key)
        for day in step_dates:
            storage.create(lake.path(f"{_PROGRESS_FOLDER}/{day}"))
    return reconcile_layers(lake, start_date, end_date)


def get_completed_dates(lake: Lake) -> list[date]:
    """Return the dates that a backfill has marked complete."""
    marker_names = Storage(lake.spark, lake.root).names(lake.path(_PROGRESS_FOLDER))
    return [date.fromisoformat(name) for name in marker_names]


def reconcile_layers(lake: Lake, start_date: date, end_date: date) -> DataFrame:
    """Report per-layer row counts, revenue and ``status`` for each calendar date in the range.

    The status is ``published``, ``empty`` for a file without records, or ``missing``.
    """
    calendar = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    completed = set(get_completed_dates(lake)).intersection(calendar)
    dates = create_small_df(
        lake.spark,
        [(day, day in completed) for day in calendar],
        {"batch_date": "date", "done": "boolean"},
    )
    layers = {
        "bronze_rows": filter_data_records(lake.bronze.read(completed)),
        "silver_rows": lake.silver.read(completed),
        "sales_rows": lake.sales.read(completed),
        "invoice_rows": lake.invoices.read(completed),
        "customer_rows": lake.customers.read(completed),
    }
    status = (
        F.when(~F.col("done"), "missing")
        .when(F.col("bronze_rows") == 0, "empty")
        .otherwise("published")
    )
    row_counts = with_row_counts(dates, **layers)
    return row_counts.select("batch_date", status.alias("status"), *layers, "revenue")
