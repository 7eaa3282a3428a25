"""Update bronze, silver and gold from a stream of upload notifications, including corrections."""

from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.cluster import create_small_df
from tillroll.plans.daily import rebuild_silver_and_gold
from tillroll.plans.gold import read_gold, with_row_counts
from tillroll.sources.archive import (
    UploadArchive,
    filter_daily_uploads,
    collect_in_arrival_order,
    get_latest_uploads,
)
from tillroll.sources.lake import Lake
from tillroll.sources.tables import UPLOAD_SCHEMA, landing_lines
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import runner
from tillroll.streaming.replay import NUM_REPLAY_CHUNKS, replay

_DAILY_UPLOAD_SCHEMA = {**UPLOAD_SCHEMA, "batch_date": "date"}


def published_table(lake: Lake) -> VersionedTable:
    """Return the table that tracks the last published upload for each batch date."""
    return lake.versioned(
        "progress/published_uploads", _DAILY_UPLOAD_SCHEMA, key=["batch_date"]
    )


def publish_uploads(
    notifications: DataFrame, lake: Lake, archive_dir: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish each dated upload, overwriting its batch date in bronze, silver and gold.

    ``notifications`` is a stream with the ``landing_files`` schema. An upload's lines must be in
    the ``landing_lines`` table of ``archive_dir`` before its notification is sent. Duplicate
    notifications and those for already superseded uploads are ignored.
    """
    spark, table = lake.spark, published_table(lake)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        published_df = table.read()
        latest_df = get_latest_uploads(published_df.union(batch_df))
        new_uploads = (
            latest_df.join(published_df, "upload_id", "left_anti")
            .select(*_DAILY_UPLOAD_SCHEMA)
            .collect()
        )
        if not new_uploads:
            return
        uploads_df = create_small_df(spark, new_uploads, _DAILY_UPLOAD_SCHEMA)
        lines = UploadArchive(uploads_df, landing_lines(spark, archive_dir)).read_lines(
            uploads_df
        )
        # Filter on literal upload IDs so that predicate pushdown skips the rest of the archive.
        lines = lines.filter(
            F.col("upload_id").isin([upload.upload_id for upload in new_uploads])
        )
        headers = {upload.batch_date: upload.header_line for upload in new_uploads}
        lake.bronze.replace(lines, headers, clustered=True)
        rebuild_silver_and_gold(lake, headers)
        table.merge(uploads_df)

    daily_uploads = filter_daily_uploads(notifications).select(*_DAILY_UPLOAD_SCHEMA)
    return runner.start(daily_uploads, lake, "uploads", process_batch, every=every)


def stream_landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all archived uploads to gold; return each date's upload, row counts and revenue."""
    lake = Lake.temporary(spark)
    uploads = collect_in_arrival_order(UploadArchive.open(spark, data_dir).uploads)
    chunk_size = max(ceil(len(uploads) / NUM_REPLAY_CHUNKS), 1)
    chunks = [
        create_small_df(spark, rows, UPLOAD_SCHEMA)
        for rows in batched(uploads, chunk_size)
    ]
    replay(
        chunks,
        lake,
        lambda notifications, lake: publish_uploads(notifications, lake, data_dir),
    )

    gold = read_gold(lake)
    return with_row_counts(
        published_table(lake).read().select("batch_date", "upload_id"),
        sales_rows=gold["sales"],
        invoice_rows=gold["invoices"],
        customer_rows=gold["customers"],
    )
