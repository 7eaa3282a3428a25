"""Track schema drift in the column names and inferred types of daily landing files."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.cluster import create_small_df
from tillroll.functions.csv_fields import parse_header
from tillroll.operators.inference import infer_types
from tillroll.sources.archive import restore_landing
from tillroll.sources.landing import LandingFolder


def infer_columns(landing: LandingFolder, batch_dates: Collection[date]) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each date's file."""
    uploads = landing.uploads(batch_dates)
    header_columns = create_small_df(
        landing.spark,
        [
            (upload.batch_date, index, name or f"_c{index}")
            for upload in uploads
            for index, name in enumerate(parse_header(upload.header_line))
        ],
        {"batch_date": "date", "column_index": "int", "column_name": "string"},
    )
    inferred_types = infer_types(landing.read_lines(uploads))
    typed_columns = header_columns.join(
        inferred_types, ["batch_date", "column_index"], "left"
    )
    return typed_columns.fillna("string", "inferred_type")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and inferred types of every dated file in the landing folder."""
    landing = restore_landing(spark, data_dir)
    return infer_columns(landing, landing.batch_dates())
