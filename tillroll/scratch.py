"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tillroll.cluster import is_local_mode
from tillroll.sources.storage import Storage

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_materialized: WeakSet[DataFrame] = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that lasts until the current scratch scope or the application ends."""
    root = shared_folder(spark)
    folder = Storage(spark, root).temporary_folder(root, f"tillroll-{purpose}")
    if cleanup := _cleanup.get():
        cleanup.enter_context(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block when it exits.

    Jobs that store their output run in a scope so that a stream or a long backfill does not fill
    the shared folder. DataFrames created in a scope must not be used after it exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, using the ``spark`` session if given.

    This truncates lineage, freezes nondeterministic values and gives the planner accurate size
    statistics. An already materialized DataFrame is returned as is unless ``spark`` is given.
    """
    if df in _materialized and spark is None:
        return df
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df
