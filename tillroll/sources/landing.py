"""Read the landing folder, which receives one date-stamped CSV upload per day.

An upload is either a single file or, as distributed writers produce, a folder of part files that
all start with the same header. In both cases Spark splits the read across tasks.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.errors import MissingBatchError
from tillroll.schema import BRONZE_SCHEMA
from tillroll.sources.storage import Storage

# Daily upload names are a fixed prefix followed by day, month and year.
_PREFIX = "user_purchase1000_"
_DATE_SUFFIX_PATTERN = r"([0-9]{2})([0-9]{2})((?!0000)[0-9]{4})\.csv"

# Written last to mark a multipart upload as complete. It contains one blank line, because
# Spark skips empty files and names like _SUCCESS.
COMPLETE_MARKER = "COMPLETE"


def format_date_stamp(batch_date: date) -> str:
    """Format the date as ``ddMMyyyy`` for use in file names."""
    return f"{batch_date.day:02}{batch_date.month:02}{batch_date.year:04}"


def format_upload_name(batch_date: date) -> str:
    return f"{_PREFIX}{format_date_stamp(batch_date)}.csv"


def parse_upload_name(name: str, prefix: str = _PREFIX) -> date | None:
    """Parse the batch date from a daily upload name; return None for an invalid name or date."""
    match = re.fullmatch(prefix + _DATE_SUFFIX_PATTERN, name)
    try:
        return match and date.fromisoformat(match.expand(r"\3-\2-\1"))
    except ValueError:
        return None


def batch_date_of(name: Column, prefix: str = _PREFIX) -> Column:
    """Parse batch dates from a column of file names, as in ``parse_upload_name``."""
    iso_date = F.regexp_replace(name, prefix + _DATE_SUFFIX_PATTERN, "$3-$2-$1")
    return F.when(
        name.rlike(rf"^{prefix}{_DATE_SUFFIX_PATTERN}\z"), iso_date.try_cast("date")
    )


def entry_name(spark: SparkSession, folder: str) -> Column:
    """Return the first component of each row's source file path, relative to ``folder``."""
    start = len(Storage(spark, folder).uri(folder).rstrip("/")) + 2
    return F.substring_index(F.substr("_metadata.file_path", F.lit(start)), "/", 1)


def is_first_split() -> Column:
    """Return whether each row was read from the first split of its source file."""
    return F.col("_metadata.file_block_start") == 0


@dataclass(frozen=True)
class Upload:
    """A daily CSV upload in the landing folder."""

    batch_date: date
    path: str
    header_line: str

    @property
    def file_name(self) -> str:
        return format_upload_name(self.batch_date)


@dataclass(frozen=True)
class LandingFolder:
    """Read-only access to the uploads in a folder."""

    spark: SparkSession
    path: str

    def batch_dates(self) -> list[date]:
        """Return the sorted dates that have an upload, ignoring unrecognized file names."""
        names = Storage(self.spark, self.path).names(self.path)
        return sorted(filter(None, map(parse_upload_name, names)))

    def uploads(self, batch_dates: Iterable[date]) -> list[Upload]:
        """Return the uploads for the given dates; raise ``MissingBatchError`` if any is missing."""
        storage = Storage(self.spark, self.path)
        uploads = []
        for batch_date in sorted(set(batch_dates)):
            path = f"{self.path}/{format_upload_name(batch_date)}"
            if not storage.exists(path):
                raise MissingBatchError(
                    f"no upload for {batch_date}: {path} does not exist"
                )
            uploads.append(Upload(batch_date, path, _read_header_line(storage, path)))
        return uploads

    def read_lines(self, uploads: Sequence[Upload]) -> DataFrame:
        """Read all raw lines from the uploads in a single scan, using the bronze schema.

        Spark exposes a line's split but not its position within it, so every line in a first split
        that matches the header is tagged with its file name in ``header_of``.
        ``operators.records.filter_data_records`` later drops one such line per file.
        """
        if not uploads:
            return create_small_df(self.spark, [], BRONZE_SCHEMA)
        metadata_df = create_small_df(
            self.spark,
            [
                (upload.file_name, upload.header_line, upload.batch_date)
                for upload in uploads
            ],
            {"file_name": "string", "header_line": "string", "batch_date": "date"},
        )
        raw_df = self.spark.read.text([upload.path for upload in uploads])
        lines_df = raw_df.filter(
            F.col("_metadata.file_name") != COMPLETE_MARKER
        ).select(
            entry_name(self.spark, self.path).alias("file_name"),
            F.when(is_first_split(), F.col("_metadata.file_name")).alias("part"),
            F.col("value").alias("raw_line"),
        )
        header_of = F.when(F.col("raw_line") == F.col("header_line"), F.col("part"))
        # The metadata is safe to broadcast: it has one row per requested date.
        lines_df = lines_df.join(F.broadcast(metadata_df), "file_name")
        return lines_df.withColumn("header_of", header_of).select(*BRONZE_SCHEMA)


def _read_header_line(storage: Storage, path: str) -> str:
    if not storage.is_folder(path):
        return storage.first_line(path)
    first_lines = (storage.first_line(f"{path}/{part}") for part in storage.names(path))
    return next(filter(None, first_lines), "")
