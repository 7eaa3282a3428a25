"""Fast approximate aggregates computed from mergeable, bounded-size sketches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.functions.dates import month_start
from tillroll.functions.money import revenue, sum_or_zero
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.lake import Lake
from tillroll.sources.tables import user_purchase
from tillroll.sources.versioned_table import VersionedTable

_DISTINCT_COUNT_COLUMNS = {
    "customer_count": "customer_id",
    "invoice_count": "invoice_number",
    "product_count": "stock_code",
}
# 2 ** 14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_LOG2_REGISTERS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketches_table(lake: Lake) -> VersionedTable:
    """Return the sketch table, which holds one row of at most 48 KB per batch date."""
    schema = {
        "line_count": "bigint",
        **dict.fromkeys(_DISTINCT_COUNT_COLUMNS, "binary"),
        "batch_date": "date",
    }
    return lake.versioned("summaries/distinct_sketches", schema, key=["batch_date"])


def store_sketches(
    lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()
) -> None:
    """Upsert the customer, invoice and product sketches for each batch in ``lines``.

    Dates in ``batch_dates`` with no lines are treated as empty batches: their sketches are deleted.
    """

    def build_sketch(column: str) -> Column:
        # Hash the values first: sketches ignore empty strings, which count as a value here.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _LOG2_REGISTERS)

    aggs = (
        build_sketch(column).alias(name)
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    daily = lines.groupBy("batch_date").agg(F.count("*").alias("line_count"), *aggs)
    requested_dates = create_small_df(
        lake.spark, zip(set(batch_dates)), {"batch_date": "date"}
    )
    is_empty = F.col("line_count").isNull()
    sketches_table(lake).merge(
        daily.join(requested_dates, "batch_date", "full"), withdraw=is_empty
    )


def distinct_counts_by_month(lake: Lake) -> DataFrame:
    """Estimate distinct counts per batch month from sketches; a null month is the grand total."""
    aggs = [sum_or_zero("line_count").alias("line_count")] + [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    daily = sketches_table(lake).read()
    monthly = daily.groupBy(month_start("batch_date").alias("batch_month")).agg(*aggs)
    return monthly.unionByName(daily.agg(*aggs), allowMissingColumns=True)


def invoice_value_quantiles(lines: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return the invoice count and approximate p50, p90 and p99 invoice values per country."""
    valid_lines = lines.dropna(subset=["invoice_number", "quantity", "unit_price"])
    invoices = valid_lines.groupBy("country", "invoice_number").agg(
        revenue().alias("value")
    )
    invoices = materialize(invoices.drop("invoice_number"))
    estimates = F.percentile_approx(
        "value", list(_QUANTILES.values()), int(1 / rank_error)
    )
    country_estimates = invoices.groupBy("country").agg(estimates.alias("estimates"))

    # The sketch stores doubles, so replace each estimate with the nearest actual invoice value.
    def find_nearest_value(index: int) -> Column:
        distance = F.abs(F.col("value") - F.col("estimates")[index])
        return F.min(F.struct(distance, "value"))["value"]

    quantiles = (
        find_nearest_value(index).alias(name) for index, name in enumerate(_QUANTILES)
    )
    joined = lookup_join(invoices, country_estimates, ["country"], match_nulls=True)
    return joined.groupBy("country").agg(
        F.count("*").alias("invoice_count"), *quantiles
    )


def frequent_products(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate line counts for stock codes on at least ``min_share`` of the lines with a code.

    The error is at most ``min_share / 4``, so no qualifying code is missed and none below
    ``min_share / 2`` is returned. Each task keeps one sketch, and no lines are shuffled.
    """
    max_error = min_share / 4
    # The sketch's count error is at most 3.5 * total_lines / max_items_tracked.
    max_items_tracked = int(3.5 / max_error)
    k = int(2 / min_share)
    valid_lines = lines.dropna(subset=["stock_code"])
    top_k = F.expr(f"approx_top_k(stock_code, {k}, {max_items_tracked})")
    summary = valid_lines.agg(top_k.alias("top"), F.count("*").alias("total_lines"))
    counts = summary.select(
        F.inline("top").alias("stock_code", "estimated_lines"), "total_lines"
    )
    return counts.filter(
        F.col("estimated_lines") >= F.col("total_lines") * (min_share - max_error)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch every delivered batch, then estimate distinct customers, invoices and products."""
    lake = Lake.temporary(spark)
    store_sketches(lake, user_purchase(spark, data_dir))
    return distinct_counts_by_month(lake)


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate invoice value quantiles for each country."""
    return invoice_value_quantiles(user_purchase(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.2% of all delivered lines."""
    return frequent_products(user_purchase(spark, data_dir))
