"""Gold layer: split each silver batch into the sales fact and invoice and customer dimensions."""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.functions.money import revenue, sum_or_zero
from tillroll.operators import star
from tillroll.plans.silver import publish_typed_lines
from tillroll.schema import MONEY_TYPE, SALES_SCHEMA
from tillroll.scratch import scratch_scope
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.layout import cluster_stored_rows

BUSINESS_KEYS = {
    "sales": "id",
    "invoices": "invoice_number",
    "customers": "customer_id",
}
_DECLARED_SALES_COLUMNS = [name for name in SALES_SCHEMA if name != "extras"]


@scratch_scope()
def build_gold(
    lake: Lake,
    batch_dates: Collection[date] | None = None,
    key: star.SalesKeyStrategy = "random",
) -> None:
    """Overwrite the given date partitions (default: all) of the three gold tables from silver.

    The tables are written concurrently, each reading only the columns it needs. The update is not
    atomic across tables, so rerun the same dates after a failure.
    """
    gold_dfs = star.build_star_schema(lake.silver.read(batch_dates), key)
    target_dates = lake.silver.partitions() if batch_dates is None else batch_dates

    def publish(name: str) -> None:
        is_clustered = name == "sales" and key == "random"
        lake.gold[name].replace(gold_dfs[name], target_dates, clustered=is_clustered)

    run_concurrently(lake.spark, publish, gold_dfs)


def read_gold(lake: Lake) -> dict[str, DataFrame]:
    """Return the three stored gold tables, keyed by name."""
    return {name: table.read() for name, table in lake.gold.items()}


def describe_gold(lake: Lake) -> DataFrame:
    """Return row and distinct key counts per batch and gold table, plus revenue for sales."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        revenue_expr = (
            revenue("total_amount") if name == "sales" else F.lit(None).cast(MONEY_TYPE)
        )
        # Count distinct keys separately to avoid shuffling a partial count and sum for every key.
        by_batch = df.groupBy("batch_date")
        totals_df = by_batch.agg(
            F.count("*").alias("row_count"), revenue_expr.alias("revenue")
        )
        key_counts_df = by_batch.agg(
            F.count_distinct(BUSINESS_KEYS[name]).alias("key_count")
        )
        agg_exprs = (
            F.max(metric).alias(metric)
            for metric in ("row_count", "key_count", "revenue")
        )
        combined_df = totals_df.unionByName(key_counts_df, allowMissingColumns=True)
        return combined_df.groupBy("batch_date").agg(
            F.lit(name).alias("gold_table"), *agg_exprs
        )

    return reduce(
        DataFrame.union, (describe_table(*table) for table in read_gold(lake).items())
    )


def with_row_counts(dates_df: DataFrame, **layers: DataFrame) -> DataFrame:
    """Add each named layer's row count and the sales ``revenue`` to ``dates_df``.

    ``dates_df`` has one row per ``batch_date``. One of the layers must be named ``sales_rows``.
    Dates missing from a layer get a count of 0.
    """

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        revenue_exprs = (
            [F.sum("total_amount").alias("revenue")] if name == "sales_rows" else []
        )
        return df.groupBy("batch_date").agg(F.count("*").alias(name), *revenue_exprs)

    count_dfs = [count_rows(name, df) for name, df in layers.items()]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, True), count_dfs, dates_df.select("batch_date")
    )
    totals_df = combined_df.groupBy("batch_date").agg(
        *(sum_or_zero(name).alias(name) for name in layers),
        revenue("revenue").alias("revenue")
    )
    return dates_df.join(totals_df, "batch_date")


def gold_star_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all purchase lines to silver, build the star schema, and describe the gold tables."""
    lake = Lake.temporary(spark)
    publish_typed_lines(lake, tables.user_purchase(spark, data_dir))
    build_gold(lake)
    return describe_gold(lake)


def gold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales fact: every purchase line with its total and a random id."""
    table = Lake.temporary(spark).sales
    # Generate ids after any shuffle so that partitioning never depends on a random value.
    lines_df = cluster_stored_rows(tables.user_purchase(spark, data_dir), "batch_date")
    table.replace(star.sales(star.enrich(lines_df)), clustered=True)
    return table.read().select(*_DECLARED_SALES_COLUMNS)


def gold_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each batch's distinct invoice numbers, timestamps and weekdays."""
    table = Lake.temporary(spark).invoices
    table.replace(star.invoices(star.enrich(tables.user_purchase(spark, data_dir))))
    return table.read()


def gold_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each batch's distinct (customer, country) pairs."""
    table = Lake.temporary(spark).customers
    table.replace(star.customers(star.enrich(tables.user_purchase(spark, data_dir))))
    return table.read()


def stable_sales_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact with deterministic ids that are stable across reruns."""
    silver_df = star.enrich(tables.user_purchase(spark, data_dir))
    return star.sales(silver_df, "stable").select(*_DECLARED_SALES_COLUMNS)
