"""All-or-nothing loading of history exports: one invalid record rejects the entire file.

The first line of an export is always skipped as a header, and fields are mapped by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import is_blank
from tillroll.functions.money import sum_or_zero
from tillroll.operators.records import parse_by_position
from tillroll.operators.skew import lookup_join
from tillroll.schema import PURCHASE_SCHEMA


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse all lines, including headers. Keep ``raw_line`` only for rows with a ``fault``."""
    parsed = parse_by_position(lines).withColumn("is_blank", is_blank("raw_line"))
    return parsed.withColumn(
        "raw_line", F.when(F.col("fault").isNotNull(), F.col("raw_line"))
    )


def mark_records(parsed: DataFrame, file_column: str = "export_name") -> DataFrame:
    """Add ``is_record``, false for blank lines and each file's header (lowest ``line_id``)."""
    headers = parsed.groupBy(file_column).agg(F.min("line_id").alias("header_id"))
    is_record = (F.col("line_id") != F.col("header_id")) & ~F.col("is_blank")
    flag_columns = {"is_record": is_record, "fault": F.when(is_record, F.col("fault"))}
    return lookup_join(parsed, headers, [file_column]).withColumns(flag_columns)


def summarize_validation(marked: DataFrame) -> DataFrame:
    """Return each export's record counts, first validation error and ``loadable`` flag."""
    by_fault = marked.groupBy("export_name", "fault").agg(
        F.count_if("is_record").alias("records"),
        F.count("fault").alias("bad"),
        F.min(F.when(F.col("fault").isNotNull(), F.col("line_id"))).alias("first_line"),
    )
    return by_fault.groupBy("export_name").agg(
        sum_or_zero("records").alias("record_count"),
        sum_or_zero("bad").alias("bad_records"),
        F.min("first_line").alias("first_bad_line"),
        F.min_by("fault", "first_line").alias("first_fault"),
        (sum_or_zero("bad") == 0).alias("loadable"),
    )


def find_rejected_exports(marked: DataFrame) -> DataFrame:
    """Return exports with invalid records, along with the first one's fault and raw line."""
    first_invalid = F.min(
        F.struct(F.length("part"), "part", "block", "line_id", "fault", "raw_line")
    )
    return (
        marked.filter(F.col("fault").isNotNull())
        .groupBy("export_name")
        .agg(F.count("*").alias("bad_records"), first_invalid.alias("first"))
        .select("export_name", "bad_records", "first.fault", "first.raw_line")
    )


def get_accepted_records(marked: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the purchase lines and ``export_name`` of all exports not in ``rejected``."""
    rejected_names = rejected.select("export_name")
    accepted = lookup_join(
        marked.filter("is_record"), rejected_names, ["export_name"], "left_anti"
    )
    return accepted.select(*PURCHASE_SCHEMA, "export_name")
