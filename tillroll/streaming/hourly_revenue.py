"""Streaming aggregation of revenue by hour of sale and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import hour_start
from tillroll.functions.money import revenue
from tillroll.schema import MONEY_TYPE
from tillroll.sources.lake import Lake
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import runner
from tillroll.streaming.replay import replay_purchases


def hourly_revenue_table(lake: Lake) -> VersionedTable:
    key_schema = {"hour_start": "timestamp_ntz", "country": "string"}
    schema = {**key_schema, "line_count": "bigint", "revenue": MONEY_TYPE}
    return lake.versioned("summaries/hourly_revenue", schema, key=list(key_schema))


def maintain_hourly_revenue(
    lines: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Aggregate dated lines by event-time hour, including late data, and upsert changed totals."""
    hourly_totals = (
        lines.dropna(subset=["invoice_date"])
        .groupBy(hour_start("invoice_date").alias("hour_start"), "country")
        .agg(F.count("*").alias("line_count"), revenue().alias("revenue"))
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        hourly_revenue_table(lake).merge(batch_df)

    return runner.start(
        hourly_totals, lake, "hourly_revenue", process_batch, every=every
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines, with restarts, and return revenue by hour and country."""
    columns = ["invoice_date", "country", "quantity", "unit_price"]
    lake = replay_purchases(spark, data_dir, maintain_hourly_revenue, columns)
    return hourly_revenue_table(lake).read()
