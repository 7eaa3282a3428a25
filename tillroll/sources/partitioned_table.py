"""Parquet tables that are published and read in whole partitions, usually one per day."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.errors import MissingBatchError
from tillroll.schema import Columns, to_ddl
from tillroll.sources.layout import (
    cluster_for_write,
    limit_listing_parallelism,
    small_scans,
)
from tillroll.sources.storage import Storage

Partition = date | int

# Dynamic overwrite renames partitions into place, which on S3 only the "file" committer supports.
_DYNAMIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "fs.s3a.committer.name": "file",
}
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


@dataclass(frozen=True)
class PartitionedTable:
    """A table stored as ``<path>/<partition_column>=<value>/``.

    New files are compressed with ``codec``, unless the session explicitly configures one.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_column: str = "batch_date"
    codec: str | None = None

    def partitions(self) -> list[Partition]:
        """List all published partitions, including empty ones."""
        parse = (
            date.fromisoformat if self.columns[self.partition_column] == "date" else int
        )
        prefix = f"{self.partition_column}="
        names = Storage(self.spark, self.path).names(self.path)
        return sorted(
            parse(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        storage = Storage(self.spark, self.path)
        if partitions is None:
            folders = [self.path] if storage.exists(self.path) else []
        else:
            folders = [self._folder(partition) for partition in sorted(set(partitions))]
            if missing := [folder for folder in folders if not storage.exists(folder)]:
                raise MissingBatchError(f"not published: {', '.join(missing)}")
        if not folders:
            return create_small_df(self.spark, [], self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*folders).select(*self.columns)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged.

        Entries in ``partitions`` with no rows are published empty, which dynamic overwrite alone
        would not do. Declared columns missing from ``df`` read back as null. Pass ``clustered``
        to skip the shuffle when the source files are already partitioned the same way.
        """
        storage = Storage(self.spark, self.path)
        existing_folders = map(self._folder, set(partitions) & set(self.partitions()))
        previous_files = {folder: storage.names(folder) for folder in existing_folders}

        column_types = {
            name: dtype for name, dtype in self.columns.items() if name in df.columns
        }
        df = df.select(
            *(F.col(name).cast(dtype) for name, dtype in column_types.items())
        )
        if not clustered:
            df = cluster_for_write(df, self.partition_column)
        writer = df.write.mode("overwrite").options(**_DYNAMIC_OVERWRITE_OPTIONS)
        codec = df.sparkSession.conf.get(_CODEC_CONFIG_KEY, self.codec)
        # Spark sorts each task's rows by partition, even if they are already sorted.
        with small_scans(df.sparkSession):
            writer.partitionBy(self.partition_column).parquet(
                self.path, compression=codec
            )

        for partition in set(partitions) - set(self.partitions()):
            storage.make_folder(self._folder(partition))
        # Every write generates new file names, so an unchanged listing means no rows were written.
        for folder, files in previous_files.items():
            if files and storage.names(folder) == files:
                empty_df = create_small_df(self.spark, [], self.columns).drop(
                    self.partition_column
                )
                empty_df.write.mode("overwrite").parquet(folder)

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.partition_column}={partition}"
