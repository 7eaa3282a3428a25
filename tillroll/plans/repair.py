"""Build a copy of the purchase lines with violations of both consistency checks repaired.

Silver and gold keep every line as it was entered. This table is for consumers that need one
timestamp per invoice and one description per product; flag columns mark the modified lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.operators.skew import lookup_join
from tillroll.plans.dimensions import build_product_dimension
from tillroll.schema import DELIVERED_LINE_SCHEMA
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable


def repaired_table(lake: Lake) -> VersionedTable:
    flags = {"invoice_date_repaired": "boolean", "detail_repaired": "boolean"}
    return lake.versioned("history/repaired", {**DELIVERED_LINE_SCHEMA, **flags})


@scratch_scope()
def repair_lines(lake: Lake, lines: DataFrame) -> None:
    """Write each line with its invoice's earliest timestamp and product's most common description.

    A line keeps its original value if its key is null or has no non-null replacement.
    """
    invoice_ts = F.col("invoice_date")
    invoices = lines.groupBy("invoice_number").agg(
        F.min(invoice_ts).alias("opened_at"),
        (
            (F.min(invoice_ts) < F.max(invoice_ts))
            | (F.count(invoice_ts) < F.count("*"))
        ).alias("is_uneven"),
    )
    # Most invoices need no repair, so filtering them out keeps the lookup table small.
    timestamps = invoices.filter("is_uneven").select("invoice_number", "opened_at")
    details = build_product_dimension(lines).select("stock_code", "detail")
    timestamps, details = run_concurrently(
        lake.spark, materialize, [timestamps, details]
    )

    detail_repaired = _overwrite_column_by_key(lines, "stock_code", "detail", details)
    repaired_table(lake).replace(
        _overwrite_column_by_key(
            detail_repaired, "invoice_number", "invoice_date", timestamps
        )
    )


def _overwrite_column_by_key(
    lines: DataFrame, key: str, column: str, values_by_key: DataFrame
) -> DataFrame:
    joined = lookup_join(lines, values_by_key.toDF(key, "agreed"), [key], "left")
    new_value = F.coalesce("agreed", column)
    updates = {
        column: new_value,
        f"{column}_repaired": ~new_value.eqNullSafe(F.col(column)),
    }
    return joined.withColumns(updates).drop("agreed")


def repaired_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered lines with one timestamp per invoice and one description per product."""
    lake = Lake.temporary(spark)
    repair_lines(lake, tables.user_purchase(spark, data_dir))
    return repaired_table(lake).read()
