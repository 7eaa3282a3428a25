"""Detect missing invoices from gaps in the invoice number sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordered import with_running_totals
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase

# Invoices and credit notes share one serial number sequence.
_SERIAL_PATTERN = r"^C?([0-9]{1,18})\z"


def numbering_gaps(lines: DataFrame) -> DataFrame:
    """Find each range of missing serial numbers between two delivered invoices.

    ``batch_before`` and ``batch_after`` are the batches where those two invoices first appeared,
    and so the ones to request again. Only range boundaries are sorted, never all the invoices.
    """
    serial = F.regexp_extract("invoice_number", _SERIAL_PATTERN, 1).try_cast("bigint")
    invoices = lines.groupBy("invoice_number").agg(
        F.min("batch_date").alias("batch_date")
    )
    current_and_next = F.posexplode(F.array(serial, serial + 1)).alias(
        "is_next", "serial"
    )
    serials = invoices.select("batch_date", current_and_next).dropna()
    neighbours = serials.groupBy("serial").agg(
        F.min(F.when(F.col("is_next") == 1, F.col("batch_date"))).alias("batch_before"),
        F.min(F.when(F.col("is_next") == 0, F.col("batch_date"))).alias("batch_after"),
    )
    boundaries = materialize(
        neighbours.filter("batch_before IS NULL OR batch_after IS NULL")
    )

    # After the lowest serial, boundaries come in pairs: gap start (inclusive) and end (exclusive).
    ranked = with_running_totals(boundaries, [F.asc("serial")], rank=F.lit(1))
    gaps = ranked.groupBy(F.expr("rank div 2").alias("gap")).agg(
        F.min("serial").alias("first_missing"),
        (F.max("serial") - 1).alias("last_missing"),
        (F.max("serial") - F.min("serial")).alias("missing_count"),
        F.min("batch_before").alias("batch_before"),
        F.min("batch_after").alias("batch_after"),
    )
    return gaps.filter("missing_count > 0").drop("gap")


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing invoice numbers across all delivered batches."""
    return numbering_gaps(user_purchase(spark, data_dir))
