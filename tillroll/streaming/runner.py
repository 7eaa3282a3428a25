"""Start streaming queries that checkpoint to the lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.cluster import SHUFFLE_PARTITIONS, session_defaults, shuffle_width
from tillroll.schema import DELIVERED_LINE_SCHEMA, Columns, to_ddl
from tillroll.scratch import scratch_scope
from tillroll.sources.lake import Lake

# Unbounded state outgrows the heap, so store it in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Columns = DELIVERED_LINE_SCHEMA
) -> DataFrame:
    """Stream the Parquet files added anywhere under ``folder``, regardless of file age."""
    reader = spark.readStream.schema(to_ddl(schema)).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start(
    changes: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    *,
    every: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    If ``every`` is a trigger interval such as ``"5 seconds"``, the query keeps polling for input;
    otherwise it processes the available data and stops. Spark replays the last micro-batch after a
    failure, so ``process_batch`` must be idempotent.
    """
    writer = changes.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Spark fixes the number of state store partitions on a query's first run and never adapts it.
    shuffle_settings = {SHUFFLE_PARTITIONS: str(shuffle_width(lake.spark))}
    with session_defaults(
        changes.sparkSession,
        shuffle_settings | (_ROCKSDB_STATE_SETTINGS if large_state else {}),
    ):
        return writer.start(checkpointLocation=lake.path(f"progress/{name}"))
