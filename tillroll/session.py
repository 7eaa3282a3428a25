"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_MODE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Opening a local file is cheap, so even a table of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a year of local partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
    # Without its native library, Hadoop spawns a process for every local file it creates or
    # renames. These settings skip checksum files and the symlink checks in streaming checkpoints.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for ``master``, defaulting to the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("tillroll").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_MODE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
