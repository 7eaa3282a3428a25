"""All-or-nothing load of the full purchase history from a single database dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import is_blank
from tillroll.operators import multiline
from tillroll.operators.records import parse_split_fields
from tillroll.plans.bulk_load import PURCHASE_TABLE, load_validated_records
from tillroll.schema import PURCHASE_SCHEMA, TEXT_WIDTHS
from tillroll.scratch import materialize


def load_dump(spark: SparkSession, path: str, table: str = PURCHASE_TABLE) -> DataFrame:
    """Append a CSV file with a header and possibly multiline quoted fields to the purchase table.

    Fields map to columns by position. An empty field is null unless quoted, and text is unchanged.
    Quotes, field counts, types and widths are validated before any row is visible. Returns no rows
    if the dump was loaded, otherwise one row with its first error and the offending text. A dump
    whose name is already in the table is rejected as ``already_loaded``.
    """
    records_df = multiline.read_records(
        spark, path, most_lines=sum(TEXT_WIDTHS.values()) + 1
    )
    raw_line = F.col("raw_line")
    is_header = F.col("line_id") == 0
    parsed_df = parse_split_fields(
        records_df.filter(~is_blank(raw_line)), multiline.parse_fields(raw_line)
    )
    error = F.when(~multiline.is_well_formed(raw_line), "quotes").when(
        ~is_header, F.col("fault")
    )
    validated_df = parsed_df.withColumn("fault", error).select(
        *PURCHASE_SCHEMA,
        "fault",
        "line_id",
        F.when(F.col("fault").isNotNull(), raw_line).alias("raw_line"),
        (~is_header).alias("is_record"),
    )
    source_columns = {
        "export_name": F.lit(path.rpartition("/")[2]),
        "part": F.lit(""),
        "block": F.lit(0),
    }
    return load_validated_records(
        materialize(validated_df).withColumns(source_columns), table
    )
