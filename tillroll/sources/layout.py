"""Cluster rows to avoid small files in partitioned writes, and speed up file listing."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import (
    SHUFFLE_PARTITIONS,
    estimate_size_bytes,
    session_defaults,
    session_override,
    get_max_partition_bytes,
)

SMALL_WRITE_BYTES = 8 * 1024 * 1024
_SMALL_WRITE_TASKS = 16
_MIN_ROWS_PER_FILE = 10_000

_SCAN_BYTES = 16 * 1024 * 1024
_MAX_SHUFFLE_PARTITIONS = 4000

_MIN_TARGET_BYTES = 16 * 1024 * 1024
_MAX_TARGET_BYTES = 512 * 1024 * 1024
_SHUFFLE_BYTES_PER_FILE_BYTE = 4
_OPEN_FILES_PER_TASK = 16


def cluster_for_write(
    df: DataFrame, *partition_columns: str, small_bytes: int = SMALL_WRITE_BYTES
) -> DataFrame:
    """Cluster rows by partition to reduce the output file count, splitting large partitions.

    Adaptive rebalancing sizes tasks by bytes. That suits large writes, but for a write of a few
    megabytes it would leave a single task writing hundreds of files.
    """
    if estimate_size_bytes(df) > small_bytes:
        return df.hint("rebalance", *partition_columns)
    return df.repartition(_SMALL_WRITE_TASKS, *partition_columns)


def cluster_stored_rows(
    df: DataFrame, partition_column: str, *, small_bytes: int = SMALL_WRITE_BYTES
) -> DataFrame:
    """Apply ``cluster_for_write`` to rows read directly from files, unless already clustered.

    Batches are usually stored contiguously or in long runs. Scanning only the partition column
    gives the number of files a write would produce without a shuffle. Rows are shuffled only if
    the write would produce many small files or have too little parallelism.
    """
    if estimate_size_bytes(df) > small_bytes:
        assignments_df = df.select(
            F.spark_partition_id().alias("task"), partition_column
        )
        rows_per_file_df = assignments_df.groupBy(*assignments_df.columns).count()
        agg_exprs = [
            F.sum("count"),
            F.count("*"),
            *map(F.count_distinct, assignments_df.columns),
        ]
        with small_scans(df.sparkSession):
            num_rows, num_files, num_tasks, num_partitions = rows_per_file_df.agg(
                *agg_exprs
            ).first()
        max_files = max(
            2 * (num_tasks + num_partitions), (num_rows or 0) // _MIN_ROWS_PER_FILE
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        if num_files <= max_files and 2 * num_tasks > num_cores:
            return df
    return cluster_for_write(df, partition_column, small_bytes=small_bytes)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so each task can sort or aggregate in memory.

    Purchase lines are about twenty times larger in memory than in Parquet, so Spark's default of
    128 MB per task would spill.
    """
    max_bytes = str(min(get_max_partition_bytes(spark), _SCAN_BYTES))
    with (
        session_override(spark, "spark.sql.files.maxPartitionBytes", max_bytes),
        session_defaults(spark, {"spark.sql.files.openCostInBytes": "1m"}),
    ):
        yield


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Apply ``small_scans`` with enough shuffle partitions to keep downstream tasks as small."""
    spark = df.sparkSession
    num_partitions = min(
        estimate_size_bytes(df) // _SCAN_BYTES + 1, _MAX_SHUFFLE_PARTITIONS
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    needs_more_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS)) < num_partitions
    with small_scans(spark), session_defaults(
        spark, settings if needs_more_partitions else {}
    ):
        yield


def use_larger_files(
    spark: SparkSession, threshold_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily make ``cluster_for_write`` target files about four times ``threshold_bytes``.

    By default it produces Parquet files of about 16 MB, which would split large files instead of
    compacting them. The larger tasks cannot sort in memory, so they keep one file open per
    partition instead.
    """
    file_bytes = min(max(4 * threshold_bytes, _MIN_TARGET_BYTES), _MAX_TARGET_BYTES)
    task_bytes = str(file_bytes * _SHUFFLE_BYTES_PER_FILE_BYTE)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES_PER_TASK),
    }
    return session_defaults(spark, settings)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per folder."""
    num_cores = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )
