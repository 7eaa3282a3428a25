"""Customer purchases, excluding guest lines, returns, zero-price lines and stock adjustments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_day
from tillroll.functions.money import revenue


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep lines with a customer ID, an invoice date, and a positive quantity and unit price."""
    customer_lines = lines.dropna(subset=["customer_id", "invoice_date"])
    return customer_lines.filter("quantity > 0 AND unit_price > 0")


def latest_batch_date(lines: DataFrame) -> Column:
    """Return the maximum ``batch_date`` as a literal column, or null if the input is empty."""
    (latest,) = lines.agg(F.max("batch_date").cast("string")).first()
    return F.lit(latest).cast("date")


def compute_rfm(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency in days as of the latest batch, invoice count and spend."""
    last_purchase_date = calendar_day(F.max("invoice_date"))
    return (
        filter_purchases(lines)
        .groupBy("customer_id")
        .agg(
            F.datediff(latest_batch_date(lines), last_purchase_date).alias(
                "recency_days"
            ),
            F.count_distinct("invoice_number").alias("frequency"),
            revenue().alias("spend"),
        )
    )
