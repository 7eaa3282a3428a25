"""Gold as plain files for consumers: ``gold/<table>_<ddMMyyyy>.csv``, one a table and day."""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.functions.csv_fields import header_line, join_fields
from tillroll.operators.records import extra_names
from tillroll.plans.bronze import read_stored_headers
from tillroll.plans.daily import rebuild_lake
from tillroll.scratch import create_scratch_folder
from tillroll.sources.headed_files import write_single_files
from tillroll.sources.lake import Lake
from tillroll.sources.landing import format_date_stamp
from tillroll.sources.storage import Storage


@dataclass(frozen=True)
class Delivery:
    """An output file for one gold table and batch date, with that day's extra source columns."""

    table: str
    batch_date: date
    extras: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"gold/{self.table}_{format_date_stamp(self.batch_date)}.csv"


def deliver(lake: Lake, batch_dates: Collection[date], folder: str) -> list[Delivery]:
    """Write the three gold files for each date under ``folder``, overwriting earlier versions.

    Files are written to a hidden staging folder and then renamed, so consumers never see a partial
    file. An empty batch produces header-only files.
    """
    stored_headers = sorted(read_stored_headers(lake, batch_dates).items())
    deliveries = [
        Delivery(
            table, batch_date, tuple(extra_names(header)) if table == "sales" else ()
        )
        for table in lake.gold
        for batch_date, header in stored_headers
    ]
    if not deliveries:
        return []

    file_numbers_by_schema = defaultdict(dict)
    for file_no, delivery in enumerate(deliveries):
        file_numbers_by_schema[delivery.table, delivery.extras][
            delivery.batch_date
        ] = file_no
    headers, line_dfs = {}, []
    for (table, extras), file_numbers in file_numbers_by_schema.items():
        fields = _build_delivery_columns(lake.gold[table].columns, extras)
        headers |= dict.fromkeys(file_numbers.values(), header_line(fields))
        files_df = create_small_df(
            lake.spark, file_numbers.items(), {"batch_date": "date", "file_no": "int"}
        )
        gold_df = lake.gold[table].read(file_numbers).join(files_df, "batch_date")
        line_dfs.append(
            gold_df.select("file_no", join_fields(fields.values()).alias("raw_line"))
        )

    storage = Storage(lake.spark, folder)
    storage.make_folder(f"{folder}/gold")
    with storage.temporary_folder(folder, "_delivering") as staging:
        all_lines_df = reduce(DataFrame.union, line_dfs)
        staged_paths = write_single_files(
            headers, all_lines_df, f"{staging.path}/files"
        )
        for file_no, delivery in enumerate(deliveries):
            storage.move_over(staged_paths[file_no], f"{folder}/{delivery.file_name}")
    return deliveries


def _build_delivery_columns(
    columns: Collection[str], extras: Sequence[str]
) -> dict[str, Column]:
    """Return a table's output columns, with ``extras`` flattened and ``batch_date`` dropped."""
    fields = {}
    for name in columns:
        if name == "extras":
            fields |= {extra: F.col("extras")[extra] for extra in extras}
        elif name != "batch_date":
            fields[name] = F.col(name)
    return fields


def inspect_deliveries(
    spark: SparkSession, folder: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read back each delivered file and return its header and record count."""
    storage = Storage(spark, folder)
    paths = [f"{folder}/{delivery.file_name}" for delivery in deliveries]
    files_df = create_small_df(
        spark,
        [
            (delivery.file_name, delivery.batch_date, storage.first_line(path))
            for delivery, path in zip(deliveries, paths, strict=True)
        ],
        {"file_name": "string", "batch_date": "date", "header_line": "string"},
    )
    # Counting lines is safe: landing records are single-line, so delivered records are too.
    file_name = F.concat(F.lit("gold/"), "_metadata.file_name").alias("file_name")
    lines_df = spark.read.text(paths).select(file_name)
    counts_df = lines_df.groupBy("file_name").agg((F.count("*") - 1).alias("row_count"))
    return files_df.join(counts_df, "file_name")


def gold_csv_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every landed batch, deliver the CSV files, and summarize them."""
    lake = rebuild_lake(spark, data_dir)
    folder = create_scratch_folder(spark, "delivery")
    return inspect_deliveries(
        spark, folder, deliver(lake, lake.bronze.partitions(), folder)
    )
