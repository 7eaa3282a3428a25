"""Bronze layer: the raw, unmodified lines of each day's landed file."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.records import bind_by_name, filter_data_records
from tillroll.schema import PURCHASE_SCHEMA
from tillroll.sources.archive import restore_landing
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingFolder

Headers = dict[date, str]
"""Mapping of batch date to header line."""


def ingest(
    landing: LandingFolder, lake: Lake, batch_dates: Collection[date]
) -> Headers:
    """Copy the dates' files into bronze, overwriting only those dates and keeping the source files.

    Raises ``MissingBatchError`` before writing anything if a date has no file.
    """
    uploads = landing.uploads(batch_dates)
    lake.bronze.replace(landing.read_lines(uploads), batch_dates, clustered=True)
    return {upload.batch_date: upload.header_line for upload in uploads}


def read_stored_headers(lake: Lake, batch_dates: Collection[date]) -> Headers:
    """Return the header ingested for each date, or an empty string if its file had no lines."""
    headers = lake.bronze.read(batch_dates).filter(F.col("header_of").isNotNull())
    header_rows = headers.select("batch_date", "header_line").distinct().collect()
    return dict.fromkeys(batch_dates, "") | dict(header_rows)


def scan_batches(landing: LandingFolder, *batch_dates: date) -> DataFrame:
    """Read the purchase columns as raw strings, opening only the files for the given dates."""
    uploads = landing.uploads(batch_dates)
    header_lines = [upload.header_line for upload in uploads]
    records = bind_by_name(
        filter_data_records(landing.read_lines(uploads)), header_lines
    )
    return records.select("batch_date", *PURCHASE_SCHEMA)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every dated file in the landing folder and return the bronze records."""
    landing = restore_landing(spark, data_dir)
    lake = Lake.temporary(spark)
    ingest(landing, lake, landing.batch_dates())
    return filter_data_records(lake.bronze.read()).select(
        "batch_date", "file_name", "header_line", "raw_line"
    )


def dated_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of the latest landed batch, based on the date in its file name."""
    landing = restore_landing(spark, data_dir)
    return scan_batches(landing, *landing.batch_dates()[-1:])
