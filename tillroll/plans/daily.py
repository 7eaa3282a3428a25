"""The daily job: process a landing file through bronze, silver and gold."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import revenue
from tillroll.operators.records import extra_names
from tillroll.operators.star import SalesKeyStrategy
from tillroll.plans.bronze import Headers, ingest, read_stored_headers
from tillroll.plans.gold import build_gold, read_gold
from tillroll.plans.silver import publish_raw_lines
from tillroll.schema import PURCHASE_SCHEMA
from tillroll.sources.archive import restore_landing
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingFolder


def run_batch(
    spark: SparkSession,
    landing: str,
    lake: str,
    batch_date: date,
    key: SalesKeyStrategy = "random",
) -> None:
    """Process one day's file from the landing folder through to gold.

    Each layer is built from the previous layer's stored data, and a rerun overwrites only that date.
    Raises ``MissingBatchError`` before writing anything if the file has not arrived.
    """
    run_batches(LandingFolder(spark, landing), Lake(spark, lake), [batch_date], key)


def run_batches(
    landing: LandingFolder,
    lake: Lake,
    batch_dates: Collection[date],
    key: SalesKeyStrategy = "random",
) -> None:
    """Like ``run_batch`` for multiple dates, using one Spark job per table rather than per day."""
    rebuild_silver_and_gold(lake, ingest(landing, lake, batch_dates), key)


def rebuild_silver_and_gold(
    lake: Lake, headers: Headers, key: SalesKeyStrategy = "random"
) -> None:
    """Rebuild silver and gold from stored bronze for the dates in ``headers``."""
    publish_raw_lines(lake, lake.bronze.read(headers), headers)
    build_gold(lake, headers, key)


def rebuild_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Build a temporary lake from every batch in the archived landing folder."""
    landing = restore_landing(spark, data_dir)
    lake = Lake.temporary(spark)
    run_batches(landing, lake, landing.batch_dates())
    return lake


def sales_by_extra_column(lake: Lake) -> DataFrame:
    """Aggregate line count and revenue by batch, extra column name and value.

    Extra columns appear in only some files. The value is null on days whose file lacks the column.
    """
    headers = read_stored_headers(lake, lake.bronze.partitions())
    extra_columns = sorted(
        {name for header in headers.values() for name in extra_names(header)}
    )
    sales_df = lake.sales.read().withColumn(
        "column_name", F.explode(F.lit(extra_columns).cast("array<string>"))
    )
    value = F.try_element_at("extras", "column_name").alias("column_value")
    return sales_df.groupBy("batch_date", "column_name", value).agg(
        F.count("*").alias("line_count"), revenue("total_amount").alias("revenue")
    )


def union_with_label(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the tables, with each table's name in ``label_column`` and nulls for missing columns."""
    labelled_dfs = (
        df.withColumn(label_column, F.lit(name)) for name, df in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every landed batch and return the union of the three gold tables."""
    gold_df = union_with_label(read_gold(rebuild_lake(spark, data_dir)), "gold_table")
    return gold_df.select(
        "gold_table", "batch_date", *PURCHASE_SCHEMA, "total_amount", "day_of_week"
    )


def extra_columns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every landed batch and break sales down by the extra columns."""
    return sales_by_extra_column(rebuild_lake(spark, data_dir))
