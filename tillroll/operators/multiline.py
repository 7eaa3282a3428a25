"""Parallel reader for a single large CSV file whose quoted fields may contain line breaks.

Spark's ``multiLine`` reader processes the whole file in one task. This one splits it on line feeds
as plain text. A record continues past a line break if and only if an odd number of quotes precedes
it, so the few lines with an odd quote count pair up, in order, as the first and last lines of
multiline records. Only the lines of those records are shuffled for reassembly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordered import with_running_totals
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.storage import Storage

_QUOTED_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^",\r\n]*+)'


def read_records(spark: SparkSession, path: str, most_lines: int) -> DataFrame:
    """Read each record as ``raw_line``, with the zero-based ``line_id`` of its first line.

    If a quote is not closed within ``most_lines`` lines, its line becomes a separate, malformed
    record. This prevents a stray quote from pulling the rest of the file into one task.
    """
    if Storage(spark, path).is_folder(path):
        raise IsADirectoryError(f"a dump is one file: {path}")
    lines = _read_numbered_lines(spark, path)
    odd_quote_lines = lines.filter("is_odd").select("line_id")
    boundaries = with_running_totals(odd_quote_lines, [F.col("line_id")], n=F.lit(1))
    spans = (
        boundaries.groupBy(F.expr("(n + 1) div 2"))
        .agg(F.min("line_id").alias("start"), F.max("line_id").alias("end"))
        .filter(F.col("end") - F.col("start") < most_lines)
    )
    span_line_ids = materialize(
        spans.selectExpr("start", "explode(sequence(start, end)) AS line_id")
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("line_id", "value")))["value"]
    fragments = lookup_join(lines, span_line_ids, ["line_id"])
    reassembled = fragments.groupBy("start").agg(F.array_join(sorted_values, "\n"))
    single_lines = lookup_join(lines, span_line_ids, ["line_id"], "left_anti").select(
        "line_id", "value"
    )
    text = F.col("value")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return single_lines.union(reassembled).select("line_id", stripped.alias("raw_line"))


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            "value",
            (quote_count % 2 == 1).alias("is_odd"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    block_sizes = lines.groupBy("block").agg(
        F.count("*").alias("size"), F.max("row").alias("last_row")
    )
    block_ends = with_running_totals(block_sizes, [F.col("block")], end=F.col("size"))
    block_offsets = materialize(
        block_ends.selectExpr("block", "end - 1 - last_row AS shift")
    )
    numbered = lookup_join(lines, block_offsets, ["block"])
    return numbered.selectExpr("row + shift AS line_id", "value", "is_odd")


def is_well_formed(record: Column) -> Column:
    """Check that all quotes are closed and only quoted fields contain quotes or line breaks."""
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    return is_plain | record.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def parse_fields(record: Column) -> Column:
    """Parse a well-formed record into field values. Unquoted empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    matched = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_QUOTED_PATTERN}|[^,]*+)"), 1
    )
    raw_fields = F.when(record.contains('"'), matched).otherwise(F.split(record, ","))
    return F.transform(raw_fields, unquote)
