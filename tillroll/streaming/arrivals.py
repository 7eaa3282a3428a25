"""Watch the landing folder and ingest each daily file as soon as it arrives."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.records import filter_data_records
from tillroll.plans.bronze import ingest, read_stored_headers
from tillroll.plans.daily import rebuild_silver_and_gold
from tillroll.sources.archive import UploadArchive, collect_in_arrival_order
from tillroll.sources.lake import Lake
from tillroll.sources.landing import (
    COMPLETE_MARKER,
    LandingFolder,
    batch_date_of,
    entry_name,
)
from tillroll.streaming import runner

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def watch_landing(
    landing: LandingFolder,
    lake: Lake,
    *,
    through_gold: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new dated file into bronze, optionally rebuilding silver and gold.

    The job may start before any file has landed. Re-uploads under the same name are ignored;
    corrections go through the daily job. A multipart upload is detected by its ``COMPLETE_MARKER``.

    The stream contains only file names. The files are then read as in the daily job, split across
    many tasks and each with its own header.
    """
    reader = landing.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True,
        ignoreMissingFiles=True,
        **runner.UNLIMITED_FILE_AGE_OPTIONS,
    )
    upload_name = entry_name(landing.spark, landing.path)
    is_complete = F.col("_metadata.file_name").isin(upload_name, F.lit(COMPLETE_MARKER))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_dates = {day for (day,) in batch_df.dropna().distinct().collect()}
        if new_dates := batch_dates.difference(lake.bronze.partitions()):
            ingest(landing, lake, new_dates)
        if through_gold and batch_dates:
            rebuild_silver_and_gold(lake, read_stored_headers(lake, batch_dates))

    dates_df = reader.load(landing.path).select(
        F.when(is_complete, batch_date_of(upload_name)).alias("day")
    )
    return runner.start(dates_df, lake, "arrivals", process_batch, every=every)


def stream_ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived uploads through the watcher in arrival order and return bronze records.

    The first group lands while the query is running; the rest land between restarts.
    """
    archive = UploadArchive.open(spark, data_dir)
    lake = Lake.temporary(spark)
    uploads = collect_in_arrival_order(archive.uploads)
    unpacked = archive.unpack(uploads)
    first_group, *remaining_groups = _split_into_arrival_groups(uploads)

    query = watch_landing(unpacked.landing, lake, every="100 milliseconds")
    try:
        unpacked.land(first_group, announce=True)
        query.processAllAvailable()
    finally:
        query.stop()
    for group in remaining_groups:
        unpacked.land(group, announce=True)
        watch_landing(unpacked.landing, lake).awaitTermination()
    return filter_data_records(lake.bronze.read()).select(
        "batch_date", "file_name", "raw_line"
    )


def _split_into_arrival_groups(uploads: Sequence[Row]) -> Iterator[list[Row]]:
    """Split uploads into groups so that no file is overwritten before the watcher has seen it.

    Each group holds at most half of the uploads, rounded up.
    """
    group, seen_names = [], set()
    for upload in uploads:
        pending_names = {member.file_name for member in group} - seen_names
        if upload.file_name in pending_names or 2 * len(group) >= len(uploads):
            yield group
            group, seen_names = [], seen_names | pending_names
        group.append(upload)
    yield group
