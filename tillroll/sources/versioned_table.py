"""Versioned Parquet tables with atomic commits.

Each write goes to a new numbered folder, which becomes visible only once it has a commit marker.
A failed job therefore leaves the previous version readable, and a job can read the table that it
is about to update. Assumes a single writer per table. Old versions are never deleted.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.cluster import estimate_size_bytes, create_small_df
from tillroll.schema import Columns, to_ddl
from tillroll.sources.layout import cluster_for_write
from tillroll.sources.storage import Storage

Check = Callable[[DataFrame], None]
RowFilter = Callable[[DataFrame], DataFrame]

_COMMIT_MARKER = "_LIVE"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table: the latest ``<n>-full`` snapshot plus later ``<n>-changes`` deltas.

    A merge writes only the changed rows. When ``path`` has more than ``changes_per_rewrite`` live
    folders, the newest are compacted into ``<n>-since-<m>``, which covers versions ``m`` onward.
    An older folder is included only once the newer ones together reach its size, so a row is
    rewritten only when the data around it has doubled.

    Each folder is sorted by ``sort_by`` to enable data skipping for filters on those columns.
    """

    spark: SparkSession
    path: str
    columns: Columns
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    changes_per_rewrite: int = 16

    def exists(self) -> bool:
        return bool(self._live_folders())

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written.

        ``key_filter`` selects the keys of interest before versions are deduplicated, which avoids
        shuffling the rest of the table.
        """
        folders = self._live_folders()
        if not folders:
            return create_small_df(self.spark, [], self.columns)
        current_df = self._newest_versions(folders, key_filter).filter(
            "_removed IS NULL"
        )
        return current_df.select(*self.columns)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, a materialized subset of the key columns.

        A range filter on its first column is pushed down to the scan. Null keys never match.
        """
        leading_key = F.col(keys.columns[0])
        in_range = leading_key.between(
            *keys.agg(F.min(leading_key), F.max(leading_key)).first()
        )
        return self.read(
            lambda df: df.filter(in_range).join(keys, keys.columns, "left_semi")
        )

    def note(self) -> str | None:
        """Return the note stored with the latest commit, or None if there are no commits."""
        folders = self._live_folders()
        if not folders:
            return None
        return Storage(self.spark, self.path).first_line(
            f"{folders[0]}/{_COMMIT_MARKER}"
        )

    def replace(
        self,
        df: DataFrame,
        *,
        check: Check | None = None,
        clustered: bool = False,
        note: str = "",
    ) -> None:
        """Overwrite the table with ``df``, aborting if ``check`` raises on the written data.

        Set ``clustered`` to skip the shuffle when every task may write to all partitions.
        """
        df = df.select(*self._declared())
        if self.partition_by and not clustered:
            df = cluster_for_write(df, *self.partition_by)
        self._commit(df, "full", note, check)

    def merge(
        self, df: DataFrame, *, withdraw: Column | None = None, note: str = ""
    ) -> None:
        """Upsert ``df`` by key, deleting the keys for which ``withdraw`` is true.

        Keys must be unique in ``df``; if the table has no key, rows are appended. Unless the table
        is sorted, ``df`` is evaluated only once, as a streaming micro-batch requires.
        """
        tombstone = F.when(F.lit(False) if withdraw is None else withdraw, True)
        changes = df.select(*self._declared(), tombstone.alias("_removed"))
        num_live_folders = len(self._live_folders())
        if not num_live_folders:
            self.replace(changes.filter("_removed IS NULL"), note=note)
            return
        self._commit(changes, "changes", note)
        if num_live_folders >= self.changes_per_rewrite:
            self._join_newest_folders(note)

    def superseded_folders(self) -> list[str]:
        """List the obsolete folders, which the table's owner may delete between jobs."""
        names = Storage(self.spark, self.path).names(self.path)
        live_folders = self._live_folders()
        return [
            folder
            for name in names
            if (folder := f"{self.path}/{name}") not in live_folders
        ]

    def _join_newest_folders(self, note: str) -> None:
        folders = self._live_folders()
        sizes = [estimate_size_bytes(self._read(folder)) for folder in folders]
        candidate_counts = (
            age + 1 for age, size in enumerate(sizes) if size <= sum(sizes[:age])
        )
        to_compact = folders[: max(candidate_counts, default=2)]
        if to_compact == folders:
            self.replace(self.read(), note=note)
        else:
            self._commit(
                self._newest_versions(to_compact),
                f"since-{_parse_first_version(to_compact[-1])}",
                note,
            )

    def _newest_versions(
        self, folders: Sequence[str], key_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return the latest row for each key across ``folders``, including tombstones."""
        folder_dfs = map(self._read, folders)
        dfs_with_age = (
            folder_df.withColumn("_age", F.lit(age))
            for age, folder_df in enumerate(folder_dfs)
        )
        df = reduce(DataFrame.union, dfs_with_age)
        if key_filter:
            df = key_filter(df)
        if len(folders) > 1 and self.key:
            is_latest = (
                F.row_number().over(Window.partitionBy(*self.key).orderBy("_age")) == 1
            )
            df = df.withColumn("_newest", is_latest).filter("_newest")
        return df.select(*self.columns, "_removed")

    def _declared(self) -> list[Column]:
        return [F.col(name).cast(data_type) for name, data_type in self.columns.items()]

    def _read(self, folder: str) -> DataFrame:
        file_schema = {**self.columns, "_removed": "boolean"}
        return (
            self.spark.read.schema(to_ddl(file_schema))
            .parquet(folder)
            .select(*file_schema)
        )

    def _commit(
        self, df: DataFrame, kind: str, note: str, check: Check | None = None
    ) -> None:
        storage = Storage(self.spark, self.path)
        versions = map(_parse_version, storage.names(self.path))
        folder = f"{self.path}/{max(versions, default=0) + 1:010d}-{kind}"
        if self.sort_by:
            df = df.orderBy(*self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(folder)
        if check:
            check(self._read(folder).select(*self.columns))
        storage.create(f"{folder}/{_COMMIT_MARKER}.new", note)
        storage.move(f"{folder}/{_COMMIT_MARKER}.new", f"{folder}/{_COMMIT_MARKER}")

    def _live_folders(self) -> list[str]:
        """List the committed folders that make up the current table, newest first."""
        storage = Storage(self.spark, self.path)
        folders, min_covered_version = [], math.inf
        for name in reversed(storage.names(self.path)):
            if _parse_version(name) < min_covered_version and storage.exists(
                f"{self.path}/{name}/{_COMMIT_MARKER}"
            ):
                folders.append(f"{self.path}/{name}")
                if name.endswith("-full"):
                    break
                min_covered_version = _parse_first_version(name)
        return folders


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


def _parse_first_version(folder: str) -> int:
    """Return the earliest version that a folder covers."""
    return int(
        folder.rpartition("/")[2].partition("-since-")[2] or _parse_version(folder)
    )
