"""Incrementally build a single invoice dimension across all dates from a stream of lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import day_of_week
from tillroll.schema import build_schema
from tillroll.sources.lake import Lake
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.streaming import runner
from tillroll.streaming.novelty import deduplicate_stream
from tillroll.streaming.replay import replay_purchases

_KEY = ("invoice_number", "invoice_date")
INVOICE_SCHEMA = build_schema(*_KEY, "day_of_week")


def all_invoices_table(lake: Lake) -> PartitionedTable:
    """Return the invoice table, partitioned by micro-batch so that retries are idempotent."""
    schema = {**INVOICE_SCHEMA, "micro_batch": "bigint"}
    return lake.partitioned("dimensions/all_invoices", schema, by="micro_batch")


def append_new_invoices(
    lines: DataFrame, lake: Lake, *, every: str | None = None
) -> StreamingQuery:
    """Append each distinct pair of invoice number and timestamp exactly once, when first seen."""
    new_invoices = deduplicate_stream(lines.select(*_KEY))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "day_of_week": day_of_week("invoice_date"),
            "micro_batch": F.lit(batch_id),
        }
        all_invoices_table(lake).replace(
            batch_df.withColumns(derived_columns), clustered=True
        )

    return runner.start(
        new_invoices, lake, "all_invoices", process_batch, every=every, large_state=True
    )


def stream_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered lines, with restarts, and return distinct invoice/timestamp pairs."""
    lake = replay_purchases(spark, data_dir, append_new_invoices, _KEY)
    return all_invoices_table(lake).read().select(*INVOICE_SCHEMA)
