"""Order-dependent calculations that avoid a window over a whole table or all rows of one key.

Both operators split the sort order into range partitions (slices), compute within each slice, and
propagate state between slices through one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cluster import shuffle_width
from tillroll.functions.dates import time_bucket
from tillroll.scratch import materialize

_SLICE_MINUTES = 10


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each named amount, ordered globally by ``order_by``.

    ``<name>_overall`` holds the grand total. The ordering must have no ties. Pass ``lit(1)`` as an
    amount to get the rank.
    """
    # Range boundaries are sampled, so materialize the slices before using them twice.
    sliced = materialize(
        df.repartitionByRange(shuffle_width(df.sparkSession), *order_by).withColumns(
            {"_slice": F.spark_partition_id(), **amounts}
        )
    )
    slice_totals = sliced.groupBy("_slice").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    slice_window = Window.orderBy("_slice")
    preceding_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # One row per slice, so the global window is bounded by the number of shuffle partitions.
    offsets = slice_totals.select(
        "_slice",
        *(
            F.sum(name).over(preceding_slices).alias(f"_{name}_before")
            for name in amounts
        ),
        *(F.sum(name).over(all_slices).alias(f"{name}_overall") for name in amounts),
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.coalesce(f"_{name}_before", F.lit(0)) + F.sum(name).over(running_window)
        for name in amounts
    }
    with_totals = sliced.join(F.broadcast(offsets), "_slice").withColumns(totals)
    return with_totals.drop("_slice", *(f"_{name}_before" for name in amounts))


def with_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    *,
    later: bool = False,
) -> DataFrame:
    """Add the previous (or next, if ``later``) non-null ``value_col`` per key as ``output_col``.

    Equivalent to ``lag`` or ``lead`` ignoring nulls. Timestamps must be non-null, and each key may
    have at most one value per timestamp. A row with a null value also matches the value at its own
    timestamp, so applying this to the union of two tables performs an as-of join.

    Regardless of skew, a task holds one ten-minute slice of a key, or one row per such slice.
    """
    direction, last_by = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    sliced = df.withColumn("_slice", time_bucket(time_col, _SLICE_MINUTES))

    def lag_non_null(partition_by: list[str], *order_by: Column) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.last(value_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    value_time = F.when(F.col(value_col).isNotNull(), F.col(time_col))
    last_values = sliced.groupBy(*keys, "_slice").agg(
        last_by(value_col, value_time).alias(value_col)
    )
    carryover = last_values.withColumn(
        value_col, lag_non_null([*keys], direction("_slice"))
    )

    # Carryover rows have a null timestamp and sort before the slice's own rows.
    combined = sliced.unionByName(
        carryover.dropna(subset=[value_col]), allowMissingColumns=True
    )
    order_by = (
        F.col(time_col).isNotNull(),
        direction(time_col),
        F.col(value_col).isNull(),
    )
    filled = combined.withColumn(output_col, lag_non_null([*keys, "_slice"], *order_by))
    return filled.filter(F.col(time_col).isNotNull()).drop("_slice")
