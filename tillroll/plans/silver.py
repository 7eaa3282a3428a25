"""Silver layer: all records cast to the declared schema, enriched with line total and weekday."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.records import parse_permissive, filter_data_records
from tillroll.operators.resends import get_latest_resends
from tillroll.operators.star import enrich
from tillroll.plans.bronze import Headers, ingest, read_stored_headers
from tillroll.schema import DELIVERED_LINE_SCHEMA, PURCHASE_SCHEMA
from tillroll.sources import tables
from tillroll.sources.archive import restore_landing
from tillroll.sources.csv_files import read_lossless, write_lossless
from tillroll.sources.lake import Lake
from tillroll.sources.layout import cluster_stored_rows

_ENRICHED_COLUMNS = (*PURCHASE_SCHEMA, "total_amount", "day_of_week")


def build_silver(lake: Lake, batch_dates: Collection[date]) -> None:
    """Parse each date's bronze lines using its own header and overwrite its silver partition."""
    publish_raw_lines(
        lake, lake.bronze.read(batch_dates), read_stored_headers(lake, batch_dates)
    )


def publish_raw_lines(lake: Lake, lines: DataFrame, headers: Headers) -> None:
    """Parse stored bronze lines and overwrite silver for the dates in ``headers``."""
    parsed = parse_permissive(filter_data_records(lines), headers.values())
    lake.silver.replace(enrich(parsed), headers, clustered=True)


def publish_typed_lines(
    lake: Lake, lines: DataFrame, batch_dates: Collection[date] = ()
) -> None:
    """Overwrite the silver partition of every batch present in the already typed ``lines``.

    Any date in ``batch_dates`` with no lines is treated as an empty batch and cleared.
    """
    clustered_lines = cluster_stored_rows(lines, "batch_date")
    lake.silver.replace(enrich(clustered_lines), batch_dates, clustered=True)


def export_silver(
    lines: DataFrame, folder: str, *, single_file: bool = False
) -> DataFrame:
    """Overwrite ``folder`` with the enriched lines as CSV with a header, and read them back."""
    silver = enrich(lines.select(*DELIVERED_LINE_SCHEMA))
    write_lossless(silver, folder, single_file=single_file)
    return read_lossless(lines.sparkSession, folder, silver.schema)


def silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every landed batch into bronze, then build and return silver."""
    landing = restore_landing(spark, data_dir)
    lake = Lake.temporary(spark)
    ingest(landing, lake, landing.batch_dates())
    build_silver(lake, lake.bronze.partitions())
    return lake.silver.read().select("batch_date", "row_index", *_ENRICHED_COLUMNS)


def silver_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered line with its total and weekday, without writing anything."""
    return enrich(tables.user_purchase(spark, data_dir))


def republish_resent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the original deliveries, overwrite each resent day's partition, and return silver."""
    lake = Lake.temporary(spark)
    publish_typed_lines(lake, tables.user_purchase(spark, data_dir))
    publish_typed_lines(
        lake, get_latest_resends(tables.purchase_resends(spark, data_dir))
    )
    return lake.silver.read().select(*_ENRICHED_COLUMNS, "batch_date")
