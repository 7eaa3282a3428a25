"""Archive files as tables of text lines and restore them to folders.

The archive retains every upload, including those later overwritten in the landing folder.
Restoring it lets the ingestion jobs rebuild a lake from the bytes originally received.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.operators.skew import lookup_join
from tillroll.schema import BRONZE_SCHEMA
from tillroll.scratch import create_scratch_folder
from tillroll.sources import tables
from tillroll.sources.headed_files import PART_BYTES, write_parts_with_headers
from tillroll.sources.landing import COMPLETE_MARKER, LandingFolder, batch_date_of
from tillroll.sources.storage import Storage


def arrival_sort_key() -> Column:
    """Return a column that orders uploads by arrival time, breaking ties by upload ID."""
    return F.struct("landed_at", "upload_id")


def filter_daily_uploads(uploads_df: DataFrame) -> DataFrame:
    """Keep uploads with a valid daily file name and add their ``batch_date``."""
    dated_df = uploads_df.withColumn("batch_date", batch_date_of(F.col("file_name")))
    return dated_df.filter(F.col("batch_date").isNotNull())


def get_latest_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the latest upload for each file name, which overwrote any earlier ones."""
    latest = F.max_by(F.struct(*uploads_df.columns), arrival_sort_key())
    return uploads_df.groupBy("file_name").agg(latest.alias("last")).select("last.*")


def collect_in_arrival_order(uploads_df: DataFrame) -> list[Row]:
    """Collect the upload log in arrival order. It contains only metadata, not file contents."""
    return sorted(uploads_df.collect(), key=arrival_key)


def arrival_key(upload: Row) -> tuple[datetime, int]:
    """Return the equivalent of ``arrival_sort_key`` for a collected row."""
    return upload.landed_at, upload.upload_id


class UnpackedUploads:
    """Uploads restored to staged files, ready to be replayed into a landing folder."""

    def __init__(self, landing: LandingFolder, paths: Mapping[int, str]):
        self.landing = landing
        self._paths = paths
        self._landed_from: dict[str, str] = {}

    def land(self, uploads: Iterable[Row], *, announce: bool = False) -> None:
        """Move each upload into the landing folder, returning any it replaces to staging.

        ``announce`` adds the completion marker that a folder watcher waits for.
        """
        storage = Storage(self.landing.spark, self.landing.path)
        for upload in uploads:
            target = f"{self.landing.path}/{_sanitize_file_name(upload.file_name)}"
            if target in self._landed_from:
                storage.move(target, self._landed_from[target])
            self._landed_from[target] = self._paths[upload.upload_id]
            storage.move(self._paths[upload.upload_id], target)
            if announce:
                storage.create(f"{target}/{COMPLETE_MARKER}", "\n")


def _sanitize_file_name(name: str) -> str:
    """Escape a logged file name to prevent path traversal. Daily upload names are unchanged."""
    encoded = quote(name, safe="")
    return f"%{encoded}" if encoded[:1] in ("", ".") else encoded


@dataclass(frozen=True)
class UploadArchive:
    """An upload log and its lines, with the ``landing_files`` and ``landing_lines`` schemas."""

    uploads: DataFrame
    lines: DataFrame
    part_bytes: int = PART_BYTES

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(
            tables.landing_files(spark, data_dir), tables.landing_lines(spark, data_dir)
        )

    def header_lines(self) -> list[str]:
        """Return the distinct header lines across all uploads."""
        return [
            line for (line,) in self.uploads.select("header_line").distinct().collect()
        ]

    def read_lines(self, uploads_df: DataFrame) -> DataFrame:
        """Read lines for ``filter_daily_uploads`` rows, with ``upload_id`` and bronze columns."""
        metadata_df = uploads_df.select(
            "upload_id", "file_name", "header_line", "batch_date"
        )
        lines_df = lookup_join(self.lines, metadata_df, ["upload_id"]).drop("line_id")
        headers_df = metadata_df.withColumns(
            {"raw_line": F.col("header_line"), "header_of": F.col("file_name")}
        )
        return lines_df.unionByName(headers_df, allowMissingColumns=True).select(
            "upload_id", *BRONZE_SCHEMA
        )

    def unpack(self, uploads: Sequence[Row]) -> UnpackedUploads:
        """Stage the given uploads as files next to a new, empty landing folder.

        Regardless of size, each upload is restored as a folder of part files that each start with
        the header. Line order is preserved.
        """
        spark = self.lines.sparkSession
        root = create_scratch_folder(spark, "landing")
        headers_df = create_small_df(
            spark,
            [(upload.upload_id, upload.header_line, None) for upload in uploads],
            {"upload_id": "bigint", "header_line": "string", "header_id": "bigint"},
        )
        write_parts_with_headers(
            headers_df, self.lines, "upload_id", f"{root}/files", self.part_bytes
        )
        paths = {
            upload.upload_id: f"{root}/files/upload_id={upload.upload_id}"
            for upload in uploads
        }
        Storage(spark, root).make_folder(f"{root}/landing")
        return UnpackedUploads(LandingFolder(spark, f"{root}/landing"), paths)


def restore_landing(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Restore a landing folder with the latest upload for every file name, daily or not."""
    archive = UploadArchive.open(spark, data_dir)
    latest_by_name = {
        upload.file_name: upload for upload in collect_in_arrival_order(archive.uploads)
    }
    unpacked = archive.unpack(list(latest_by_name.values()))
    unpacked.land(latest_by_name.values())
    return unpacked.landing


def restore_exports(lines_df: DataFrame, part_bytes: int = PART_BYTES) -> str:
    """Write rows with the ``export_lines`` schema to a new folder, one subfolder per export."""
    header_ids_df = lines_df.groupBy("export_name").agg(
        F.min("line_id").alias("line_id")
    )
    headers_df = lookup_join(
        lines_df, header_ids_df, ["export_name", "line_id"], "left_semi"
    )
    headers_df = headers_df.withColumnsRenamed(
        {"line_id": "header_id", "raw_line": "header_line"}
    )
    folder = f"{create_scratch_folder(lines_df.sparkSession, 'exports')}/exports"
    write_parts_with_headers(headers_df, lines_df, "export_name", folder, part_bytes)
    return folder
