"""Import daily gold CSV files, ``<table>_<ddMMyyyy>.csv``, into the typed gold tables.

The files were produced by Spark's default CSV writer with inferred types: quotes are escaped with
backslashes, ids may end in ``.0`` and timestamps may have a meaningless ``Z`` suffix. Published
values are preserved: sales keep their ids, and totals are not recomputed.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillroll.cluster import run_concurrently, session_defaults
from tillroll.errors import MissingBatchError, ReconciliationError
from tillroll.functions.csv_fields import field_at, parse_header, is_blank, split_fields
from tillroll.functions.values import FLOAT_PATTERN, matches_pattern, local_time
from tillroll.operators.records import extra_names
from tillroll.sources.lake import Lake
from tillroll.sources.landing import parse_upload_name
from tillroll.sources.layout import limit_listing_parallelism
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.storage import Storage

# Parsing a record in a single generated method would exceed the JVM's JIT compilation size limit.
_PARSING_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def import_gold_files(
    folder: str, lake: Lake, batch_dates: Collection[date] | None = None
) -> None:
    """Overwrite the gold partitions for ``batch_dates`` (default: all dates that have files).

    The source files are left in place.

    Raises ``ReconciliationError`` without writing anything if a record does not match its header
    or a value cannot be cast losslessly, or after writing if a file's record count differs from
    the stored row count. Raises ``MissingBatchError`` if a requested date has no file.
    """
    file_names = Storage(lake.spark, folder).names(folder)
    files: dict[str, dict[date, str]] = defaultdict(dict)
    for table_name in lake.gold:
        for file_name in file_names:
            batch_date = parse_upload_name(file_name, f"{table_name}_")
            if batch_date and (batch_dates is None or batch_date in batch_dates):
                files[table_name][batch_date] = f"{folder}/{file_name}"
    if missing_dates := set(batch_dates or ()).difference(*files.values()):
        raise MissingBatchError(f"no gold file in {folder} for {min(missing_dates)}")
    if not files:
        return
    lines_by_table = {
        name: _read_typed_lines(lake.gold[name], files[name].values()) for name in files
    }

    def validate_table(name: str) -> None:
        bad_lines = F.when(
            F.col("bad_line").isNotNull(), F.struct("batch_date", "bad_line")
        )
        if (
            bad_row := lines_by_table[name]
            .filter("NOT is_header")
            .agg(F.min(bad_lines))
            .first()[0]
        ):
            raise ReconciliationError(
                f"{files[name][bad_row.batch_date]}: cannot keep {bad_row.bad_line}"
            )

    def publish_table(name: str) -> None:
        _reconcile_and_publish(lake.gold[name], lines_by_table[name], files[name])

    # To parse the largest table only once, write it first and let any invalid line abort the write.
    largest_table, *other_tables = files
    with session_defaults(lake.spark, _PARSING_CODEGEN_SETTINGS):
        run_concurrently(lake.spark, validate_table, other_tables)
        try:
            publish_table(largest_table)
        except Exception:
            validate_table(largest_table)
            raise
        run_concurrently(lake.spark, publish_table, other_tables)


def _reconcile_and_publish(
    table: PartitionedTable, lines: DataFrame, paths: Mapping[date, str]
) -> None:
    fail_on_bad_line = F.when(
        F.col("bad_line").isNotNull(), F.raise_error(F.col("bad_line"))
    )
    guarded_columns = {"batch_date": fail_on_bad_line.otherwise(F.col("batch_date"))}
    table.replace(
        lines.filter("NOT is_header").withColumns(guarded_columns),
        paths,
        clustered=True,
    )
    source_counts, stored_counts = (
        dict(df.groupBy("batch_date").count().collect())
        for df in (lines, table.read(paths))
    )
    for day, path in paths.items():
        if (record_count := source_counts.get(day, 1) - 1) != stored_counts.get(day, 0):
            raise ReconciliationError(
                f"{path}: {record_count} records, {stored_counts.get(day, 0)} stored"
            )


def _read_typed_lines(table: PartitionedTable, paths: Collection[str]) -> DataFrame:
    """Parse every line of the files into the table's schema, with one scan per distinct header."""
    storage = Storage(table.spark, min(paths))
    paths_by_header = defaultdict(list)
    for path in paths:
        paths_by_header[storage.first_line(path)].append(path)

    def scan_files(header_line: str) -> DataFrame:
        field_names = parse_header(header_line)
        with limit_listing_parallelism(table.spark):
            lines = table.spark.read.text(paths_by_header[header_line]).filter(
                ~is_blank("value")
            )
        lines = lines.withColumn("fields", split_fields(F.col("value"), "\\"))
        columns = {
            name: F.lit(None).cast(dtype) for name, dtype in table.columns.items()
        }
        is_invalid = F.size("fields") != len(field_names)
        for name in sorted(
            (columns.keys() - {"extras", "batch_date"}) & set(field_names)
        ):
            raw_value = field_at("fields", field_names.index(name))
            columns[name] = _cast_lossless(raw_value, table.columns[name])
            is_invalid |= raw_value.isNotNull() & F.col(name).isNull()
        if "extras" in columns and (extra_columns := extra_names(header_line)):
            extra_values = (
                field_at("fields", field_names.index(name)) for name in extra_columns
            )
            columns["extras"] = F.map_from_arrays(
                F.lit(extra_columns), F.array(*extra_values)
            )
        columns["batch_date"] = _parse_file_date(F.col("_metadata.file_name"))
        return lines.withColumns(columns).select(
            *columns,
            (F.col("value") == header_line).alias("is_header"),
            F.when(is_invalid, F.col("value")).alias("bad_line"),
        )

    return reduce(DataFrame.union, map(scan_files, paths_by_header))


def _parse_file_date(file_name: Column) -> Column:
    """Extract the date from a file name already known to end in ``ddMMyyyy.csv``."""
    year, month, day = (
        F.substring(file_name, *span) for span in ((-8, 4), (-10, 2), (-12, 2))
    )
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def _cast_lossless(text: Column, dtype: str) -> Column:
    """Cast a string in any notation to ``dtype``, returning null if the cast would be lossy."""
    if dtype == "string":
        return text
    if dtype == "timestamp_ntz":
        return local_time(F.translate(text, "TZ", " "))
    number = F.when(
        matches_pattern(text, FLOAT_PATTERN), text.try_cast("decimal(38,18)")
    )
    checked_cast = F.when(number.try_cast(dtype) == number, number.try_cast(dtype))
    # Fast path: plain numbers within the target scale cannot be rounded, so skip the comparison.
    if isinstance(target_type := DataType.fromDDL(dtype), DecimalType):
        fraction_pattern = f"[0-9]{{0,{target_type.scale}}}"
        digits = text
    else:
        fraction_pattern = "0"
        digits = F.substring_index(text, ".", 1)
    is_plain_number = text.rlike(rf"^-?[0-9]++(?:\.{fraction_pattern})?\z")
    return F.when(is_plain_number, digits.try_cast(dtype)).otherwise(checked_cast)
