"""Column type inference from raw CSV text.

Spark's built-in schema inference needs the landed file and runs two jobs on it. This module scans
the bronze lines of any number of files in one pass, and the result is independent of record order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_fields import Escape, is_blank, split_fields
from tillroll.functions.values import (
    FLOAT_PATTERN,
    YEAR_FIRST_SECONDS_PATTERN,
    matches_pattern,
)

# Ordered from narrowest to widest. Mixed numeric types widen; any other mix falls back to string.
_TYPES = ["int", "bigint", "double", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_TYPES))


def infer_types(lines: DataFrame, escape: Escape = '"') -> DataFrame:
    """Infer the narrowest common type for each ``batch_date`` and ``column_index`` with values.

    Inference is heuristic: an all-digit value such as ``00123`` is treated as the number 123.
    """
    fields = F.posexplode(split_fields(F.col("raw_line"), escape)).alias(
        "column_index", "text"
    )
    values = lines.filter(~is_blank("raw_line")).select(
        "batch_date", "header_of", fields
    )
    value_types = values.filter(F.col("text") != "").withColumn(
        "kind", _narrowest_type(F.col("text"))
    )
    # A line matching the header counts as a record only if it occurs more than once in its file.
    record_types = (
        value_types.groupBy("batch_date", "column_index", "kind", "header_of")
        .count()
        .filter("header_of IS NULL OR count > 1")
    )
    has_timestamps_and_numbers = (F.max("kind") == _TIMESTAMP) & (
        F.min("kind") < _TIMESTAMP
    )
    widest_type = F.when(has_timestamps_and_numbers, _STRING).otherwise(F.max("kind"))
    return record_types.groupBy("batch_date", "column_index").agg(
        F.lit(_TYPES)[widest_type].alias("inferred_type")
    )


def _narrowest_type(text: Column) -> Column:
    as_bigint = text.try_cast("bigint")
    numeric_type = (
        F.when(text.contains("."), _DOUBLE)
        .when(as_bigint.between(-(2**31), 2**31 - 1), _INT)
        .when(as_bigint.isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    matches_timestamp = matches_pattern(
        text, YEAR_FIRST_SECONDS_PATTERN + r"(?:\.[0-9]+)?"
    )
    is_timestamp = matches_timestamp & text.try_cast("timestamp_ntz").isNotNull()
    is_number = matches_pattern(text, FLOAT_PATTERN)
    return (
        F.when(is_number, numeric_type)
        .when(is_timestamp, _TIMESTAMP)
        .otherwise(_STRING)
    )
