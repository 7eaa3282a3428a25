"""Revenue by sale day, updated incrementally when batches are resent.

A batch spans many sale days, so each batch's contribution to each day is also stored. Retracting a
batch then only changes that small table, without reading lines from any other batch.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.functions.dates import calendar_day
from tillroll.functions.money import revenue, sum_or_zero
from tillroll.schema import MONEY_TYPE
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable

_METRIC_COLUMNS = {"line_count": "bigint", "units": "bigint", "revenue": MONEY_TYPE}


def daily_revenue_table(lake: Lake) -> VersionedTable:
    return lake.versioned(
        "summaries/daily_revenue", {"sale_day": "date", **_METRIC_COLUMNS}
    )


def _contributions_table(lake: Lake) -> VersionedTable:
    columns = {
        "batch_date": "date",
        "resend_no": "int",
        "sale_day": "date",
        **_METRIC_COLUMNS,
    }
    return lake.versioned("summaries/daily_revenue_by_batch", columns)


def upsert_batches(
    lake: Lake,
    lines: DataFrame,
    batch_dates: Collection[date] = (),
    resend_no: int | None = None,
) -> None:
    """Upsert complete batches, replacing any earlier delivery for the same batch date.

    A date in ``batch_dates`` with no lines is treated as an empty batch. ``resend_no`` applies to
    empty batches and to lines without that column; ``None`` means a first delivery. A delivery with
    a lower number than the stored one is ignored, and one with the same number replaces it.
    """
    if "resend_no" not in lines.columns:
        lines = lines.withColumn("resend_no", F.lit(resend_no).cast("int"))
    sale_day = calendar_day("invoice_date").alias("sale_day")
    incoming_df = lines.groupBy("batch_date", "resend_no", sale_day).agg(
        F.count("*").alias("line_count"),
        sum_or_zero("quantity").alias("units"),
        revenue().alias("revenue"),
    )
    contributions = _contributions_table(lake)
    placeholder_rows = [
        (batch_date, resend_no, None, 0, 0, 0) for batch_date in batch_dates
    ]
    incoming_df = incoming_df.union(
        create_small_df(lake.spark, placeholder_rows, contributions.columns)
    )
    incoming_df = incoming_df.withColumn("is_incoming", F.lit(True))
    candidates_df = contributions.read().unionByName(
        incoming_df, allowMissingColumns=True
    )
    window = Window.partitionBy("batch_date").orderBy(
        F.desc("resend_no"), F.desc("is_incoming")
    )
    contributions.replace(
        candidates_df.withColumn("place", F.rank().over(window)).filter("place = 1")
    )

    by_day = contributions.read().filter("line_count > 0").groupBy("sale_day")
    daily_revenue_table(lake).replace(
        by_day.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )


def daily_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table from the first deliveries, apply the resends, and return it."""
    lake = Lake.temporary(spark)
    upsert_batches(lake, tables.user_purchase(spark, data_dir))
    upsert_batches(lake, tables.purchase_resends(spark, data_dir))
    return daily_revenue_table(lake).read()
