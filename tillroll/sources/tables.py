"""Read the source tables, each stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import DELIVERED_LINE_SCHEMA, Columns, to_ddl

UPLOAD_SCHEMA: Columns = {
    "upload_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "header_line": "string",
}


def _read(spark: SparkSession, data_dir: str, name: str, columns: Columns) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(f"{data_dir}/{name}.parquet")


def user_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered invoice lines, typed but not cleaned, with their batch date."""
    return _read(spark, data_dir, "user_purchase", DELIVERED_LINE_SCHEMA)


def purchase_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read batches that were resent in full; a higher ``resend_no`` is a later delivery."""
    return _read(
        spark,
        data_dir,
        "purchase_resends",
        {**DELIVERED_LINE_SCHEMA, "resend_no": "int"},
    )


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder's upload log, including each upload's header line."""
    return _read(spark, data_dir, "landing_files", UPLOAD_SCHEMA)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of every upload, excluding headers."""
    columns = {"line_id": "bigint", "upload_id": "bigint", "raw_line": "string"}
    return _read(spark, data_dir, "landing_lines", columns)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of history exports; each file's header has its lowest ``line_id``."""
    columns = {"line_id": "bigint", "export_name": "string", "raw_line": "string"}
    return _read(spark, data_dir, "export_lines", columns)
