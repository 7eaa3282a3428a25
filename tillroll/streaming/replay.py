"""Replay historical data through a streaming job to backfill it on an existing lake."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.cluster import run_concurrently
from tillroll.operators.batches import split_into_date_ranges
from tillroll.sources import tables
from tillroll.sources.lake import Lake
from tillroll.sources.storage import Storage
from tillroll.streaming.runner import read_parquet_stream

StreamJob = Callable[[DataFrame, Lake], StreamingQuery]

NUM_REPLAY_CHUNKS = 3


def replay(chunks: Sequence[DataFrame], lake: Lake, job: StreamJob) -> None:
    """Add chunks to the lake's feed in order, resuming the job from its checkpoint after each."""
    feed_path = lake.path("feed")
    storage = Storage(lake.spark, lake.root)
    chunks_by_id = dict(enumerate(chunks, len(storage.names(feed_path))))
    storage.make_folder(feed_path)
    with storage.temporary_folder(lake.root, "_replaying") as staging:

        def write_chunk(chunk_id: int) -> None:
            chunks_by_id[chunk_id].write.parquet(f"{staging.path}/{chunk_id}")

        run_concurrently(lake.spark, write_chunk, chunks_by_id)
        for chunk_id, chunk in chunks_by_id.items():
            storage.move(f"{staging.path}/{chunk_id}", f"{feed_path}/{chunk_id}")
            job(
                read_parquet_stream(lake.spark, feed_path, dict(chunk.dtypes)), lake
            ).awaitTermination()


def replay_purchases(
    spark: SparkSession, data_dir: str, job: StreamJob, columns: Sequence[str]
) -> Lake:
    """Replay ``columns`` of all lines through ``job``, oldest first; return the temporary lake."""
    lake = Lake.temporary(spark)
    chunks = split_into_date_ranges(
        tables.user_purchase(spark, data_dir), NUM_REPLAY_CHUNKS
    )
    replay([chunk.select(*columns) for chunk in chunks], lake, job)
    return lake
