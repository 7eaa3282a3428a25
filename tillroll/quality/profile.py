"""Exact profiling of the purchase columns, for validating the declared schema against the data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.schema import PURCHASE_SCHEMA, TEXT_WIDTHS
from tillroll.sources.tables import user_purchase


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute each column's null and distinct counts, top value frequency, min, max and max length.

    Each column is aggregated in its native type from a single-column scan, so a columnar table
    is read only once in total. Only the min and max values are cast to strings.
    """

    def profile_column(name: str) -> DataFrame:
        row_count = F.col("count")
        is_null = F.col(name).isNull()
        max_length = (
            F.max(F.length(name)) if name in TEXT_WIDTHS else F.lit(None).cast("int")
        )
        value_counts = lines.groupBy(name).count()
        return value_counts.agg(
            F.lit(name).alias("column_name"),
            sum_or_zero(F.when(is_null, row_count)).alias("null_count"),
            F.count(name).alias("distinct_count"),
            F.coalesce(F.max(F.when(~is_null, row_count)), F.lit(0)).alias("top_count"),
            _as_text(name, F.min(name)).alias("min_value"),
            _as_text(name, F.max(name)).alias("max_value"),
            max_length.alias("max_length"),
        )

    return reduce(DataFrame.union, map(profile_column, PURCHASE_SCHEMA))


def _as_text(column_name: str, value: Column) -> Column:
    text = value.cast("string")
    if PURCHASE_SCHEMA[column_name] != "timestamp_ntz":
        return text
    # Avoid date_format, which would convert through the session time zone.
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the purchase columns of all delivered lines."""
    return profile_columns(user_purchase(spark, data_dir))
