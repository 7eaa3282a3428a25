"""Validate landed files against the declared schema, per record or per upload."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.errors import ReconciliationError
from tillroll.functions.csv_fields import is_blank
from tillroll.functions.money import sum_or_zero
from tillroll.operators.records import parse_strict, filter_data_records
from tillroll.plans.gold import build_gold, with_row_counts
from tillroll.plans.silver import publish_raw_lines
from tillroll.schema import BRONZE_SCHEMA, PURCHASE_SCHEMA, build_schema
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.archive import (
    UploadArchive,
    arrival_sort_key,
    filter_daily_uploads,
    restore_landing,
)
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingFolder
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.tables import UPLOAD_SCHEMA
from tillroll.sources.versioned_table import VersionedTable


def accepted_table(lake: Lake) -> PartitionedTable:
    columns = build_schema("row_index", *PURCHASE_SCHEMA, "extras", "batch_date")
    return lake.partitioned("screened/accepted", columns)


def quarantine_table(lake: Lake) -> PartitionedTable:
    columns = {"batch_date": "date", "raw_line": "string", "fault": "string"}
    return lake.partitioned("screened/quarantine", columns)


@scratch_scope()
def screen_records(
    landing: LandingFolder, lake: Lake, batch_dates: Collection[date]
) -> None:
    """Write valid records to the typed accepted table and quarantine the rest with their error.

    A rerun overwrites both outputs for its dates. Raises ``ReconciliationError`` if the accepted
    and quarantined counts do not add up to the number of records read.
    """
    uploads = landing.uploads(batch_dates)
    header_lines = [upload.header_line for upload in uploads]
    is_invalid = F.col("fault").isNotNull()
    parsed = parse_strict(landing.read_lines(uploads), header_lines).filter(
        ~is_blank("raw_line")
    )
    # Filter out headers only after parsing and materializing, so the files are read once.
    invalid_raw_line = F.when(is_invalid, F.col("raw_line"))
    parsed = filter_data_records(
        materialize(parsed.withColumn("raw_line", invalid_raw_line))
    )

    def write_and_count(output: tuple[PartitionedTable, DataFrame]) -> int:
        table, df = output
        table.replace(df, batch_dates, clustered=True)
        return table.read(batch_dates).count()

    outputs = [
        (accepted_table(lake), parsed.filter(~is_invalid)),
        (quarantine_table(lake), parsed.filter(is_invalid)),
    ]
    accepted_count, quarantined_count = run_concurrently(
        lake.spark, write_and_count, outputs
    )
    if accepted_count + quarantined_count != (read_count := parsed.count()):
        raise ReconciliationError(
            f"read {read_count}, accepted {accepted_count}, quarantined {quarantined_count}"
        )


def uploads_table(lake: Lake) -> PartitionedTable:
    """Return bronze partitioned by upload, which keeps rejected and superseded ones for audit."""
    return lake.partitioned(
        "bronze/uploads", {**BRONZE_SCHEMA, "upload_id": "bigint"}, by="upload_id"
    )


def validation_results_table(lake: Lake) -> VersionedTable:
    """Return the table of validation results, with one row per upload.

    ``fault`` is the upload's most common error, or null if the upload was accepted.
    """
    columns = {
        **UPLOAD_SCHEMA,
        "batch_date": "date",
        "bad_records": "bigint",
        "fault": "string",
    }
    return lake.versioned("screened/verdicts", columns, key=["upload_id"])


def publish_valid_uploads(lake: Lake, archive: UploadArchive) -> None:
    """Validate the archive's daily uploads and publish those with no invalid records.

    A rejected upload leaves silver and gold unchanged, so its date keeps the last valid version.
    Validation results are persisted, so an upload never overwrites an accepted one that arrived
    later, regardless of validation order.
    """
    uploads = filter_daily_uploads(archive.uploads)
    uploads_by_id = {upload.upload_id: upload for upload in uploads.collect()}
    bronze = uploads_table(lake)
    bronze.replace(archive.read_lines(uploads), uploads_by_id, clustered=True)

    header_lines = [upload.header_line for upload in uploads_by_id.values()]
    parsed = parse_strict(filter_data_records(bronze.read(uploads_by_id)), header_lines)
    error_counts = parsed.groupBy("upload_id", "fault").agg(
        F.count("fault").alias("bad")
    )
    upload_errors = error_counts.groupBy("upload_id").agg(
        sum_or_zero("bad").alias("bad_records"),
        F.max(F.struct("bad", "fault"))["fault"].alias("fault"),
    )
    validation_results_table(lake).merge(
        uploads.join(upload_errors, "upload_id", "left").fillna(0, "bad_records")
    )

    active_upload_ids = [
        row.published_upload for row in get_publication_state(lake).collect()
    ]
    to_publish = [
        uploads_by_id[upload_id]
        for upload_id in active_upload_ids
        if upload_id in uploads_by_id
    ]
    headers = {upload.batch_date: upload.header_line for upload in to_publish}
    publish_raw_lines(
        lake, bronze.read([upload.upload_id for upload in to_publish]), headers
    )
    build_gold(lake, headers)


def get_publication_state(lake: Lake) -> DataFrame:
    """Return the latest accepted upload, if any, and the rejected upload count per batch date."""
    accepted_sort_key = F.when(F.col("fault").isNull(), arrival_sort_key())
    return (
        validation_results_table(lake)
        .read()
        .groupBy("batch_date")
        .agg(
            F.max(accepted_sort_key)["upload_id"].alias("published_upload"),
            F.count("fault").alias("refused_uploads"),
        )
    )


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the records of every landed batch and return the quarantined ones."""
    landing = restore_landing(spark, data_dir)
    lake = Lake.temporary(spark)
    screen_records(landing, lake, landing.batch_dates())
    return quarantine_table(lake).read()


def validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only fully valid uploads; return publication state and sales row count per date."""
    lake = Lake.temporary(spark)
    publish_valid_uploads(lake, UploadArchive.open(spark, data_dir))
    return with_row_counts(get_publication_state(lake), sales_rows=lake.sales.read())
