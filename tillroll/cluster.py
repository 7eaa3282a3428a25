"""Spark session helpers for size estimates, configuration and concurrent jobs."""

import contextvars
import functools
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schema import Columns, to_ddl

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MAX_CONCURRENT_JOBS = 8

# Per (session, config key): the number of active overrides and the original value to restore.
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}
_override_lock = threading.Lock()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate: exact for stored files, overestimated after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``autoBroadcastJoinThreshold``; negative if it never broadcasts."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_width(spark: SparkSession) -> int:
    """Return the partition count to use when input size is a poor predictor of compute cost."""
    parallelism = spark.sparkContext.defaultParallelism
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return parallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), parallelism)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def session_override(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a config value, restoring the original when the last overlapping context exits."""
    override_key = spark, key
    with _override_lock:
        _original_conf_values.setdefault(override_key, spark.conf.get(key, None))
        spark.conf.set(key, value)
        _active_override_counts[override_key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _active_override_counts[override_key] -= 1
            if not _active_override_counts[override_key]:
                del _active_override_counts[override_key]
                if (original_value := _original_conf_values.pop(override_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a small collection on the driver, such as a directory listing."""
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark job per item concurrently, raising the first failure after all jobs finish."""
    calls = [
        inheritable_thread_target(spark)(functools.partial(job, item)) for item in items
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(contextvars.copy_context().run, call) for call in calls]
    return [future.result() for future in futures]
