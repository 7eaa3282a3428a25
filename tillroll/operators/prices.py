"""Median unit price per product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_priced_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a stock code and a positive unit price, including returns."""
    return lines.dropna(subset=["stock_code"]).filter("unit_price > 0")


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Compute the exact median price per stock code over its priced lines.

    For an even count, the lower middle value is used. The window runs over per-price counts rather
    than lines, so it is bounded by the prices the declared type can hold, not by sales volume.
    """
    price_counts = (
        filter_priced_lines(lines).groupBy("stock_code", "unit_price").count()
    )
    window = Window.partitionBy("stock_code")
    reaches_median = F.sum("count").over(window.orderBy("unit_price")) * 2 >= F.sum(
        "count"
    ).over(window)
    upper_half = price_counts.withColumn("reaches_half", reaches_median).filter(
        "reaches_half"
    )
    return upper_half.groupBy("stock_code").agg(
        F.min("unit_price").alias("usual_price")
    )
