"""Erase customer ids from bronze, silver and gold, retaining their sales as guest sales.

Only files that contain an erased id are rewritten, and each atomically replaces its original. An
interrupted job therefore loses no records, and a rerun picks up the remaining files. No previous
version of a file is retained.
"""

from collections.abc import Callable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently, create_small_df
from tillroll.functions.csv_fields import parse_header, clear_field
from tillroll.operators.records import parse_permissive, filter_data_records
from tillroll.operators.skew import lookup_join
from tillroll.plans.bronze import read_stored_headers
from tillroll.plans.daily import rebuild_lake, union_with_label
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.lake import Lake
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.storage import Storage

_ID_COLUMN = "customer_id"
_OUTPUT_COLUMNS = (
    "batch_date",
    "raw_line",
    "invoice_number",
    _ID_COLUMN,
    "country",
    "total_amount",
)


@scratch_scope()
def erase_customers(lake: Lake, customers_df: DataFrame) -> None:
    """Erase each ``customer_id`` in ``customers_df`` from bronze, silver, sales and gold customers.

    In bronze the field is cleared and the rest of the line is preserved. Landing files are not
    modified. Neither are downstream tables and deliveries, which must be rebuilt.
    """
    ids_df = customers_df.select(F.col(_ID_COLUMN).cast("bigint")).dropna().distinct()
    erased_ids_df = materialize(ids_df.withColumn("is_erased", F.lit(True)))
    header_lines = set(read_stored_headers(lake, lake.bronze.partitions()).values())

    def redact_raw_lines(df: DataFrame) -> DataFrame:
        line_expr = F.when(
            F.col("is_erased"), _redact_customer_id(header_lines)
        ).otherwise(F.col("raw_line"))
        return df.withColumn("raw_line", line_expr)

    def nullify_ids(df: DataFrame) -> DataFrame:
        return df.withColumn(
            _ID_COLUMN, F.when(F.col("is_erased").isNull(), F.col(_ID_COLUMN))
        )

    def nullify_ids_and_deduplicate(df: DataFrame) -> DataFrame:
        join_keys = ["batch_date", "country"]
        guests_df = (
            lake.customers.read().filter(F.col(_ID_COLUMN).isNull()).select(*join_keys)
        )
        required_guests_df = (
            df.filter("is_erased")
            .groupBy(*join_keys)
            .agg(F.min("file_no").alias("file_no"))
        )
        new_guests_df = lookup_join(
            required_guests_df, guests_df, join_keys, "left_anti", match_nulls=True
        )
        return df.filter("is_erased IS NULL").unionByName(
            new_guests_df, allowMissingColumns=True
        )

    layers = [
        (lake.bronze, redact_raw_lines, lambda df: parse_permissive(df, header_lines)),
        (lake.silver, nullify_ids),
        (lake.sales, nullify_ids),
        (lake.customers, nullify_ids_and_deduplicate),
    ]
    run_concurrently(
        lake.spark, lambda layer: _rewrite_files(lake, erased_ids_df, *layer), layers
    )


def _redact_customer_id(header_lines: set[str]) -> Column:
    line_expr = F.col("raw_line")
    for header_line in sorted(header_lines):
        if _ID_COLUMN in (column_names := parse_header(header_line)):
            redacted = clear_field(F.col("raw_line"), column_names.index(_ID_COLUMN))
            line_expr = F.when(F.col("header_line") == header_line, redacted).otherwise(
                line_expr
            )
    # A record containing only the id becomes null, since a blank line would not count as a record.
    return F.nullif(line_expr, F.lit(""))


def _rewrite_files(
    lake: Lake,
    erased_ids_df: DataFrame,
    table: PartitionedTable,
    transform: Callable[[DataFrame], DataFrame],
    with_ids: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Apply ``transform`` to the rows of each file containing an erased id and replace the file."""

    def flag_erased_rows(df: DataFrame) -> DataFrame:
        with_path_df = df.select("*", "_metadata.file_path")
        return lookup_join(with_ids(with_path_df), erased_ids_df, [_ID_COLUMN], "left")

    if not table.partitions():
        return
    affected_df = (
        flag_erased_rows(table.read())
        .filter("is_erased")
        .select("file_path", "batch_date")
        .distinct()
    )
    dates_by_path = dict(affected_df.collect())
    if not dates_by_path:
        return
    files_df = create_small_df(
        lake.spark, enumerate(dates_by_path), {"file_no": "int", "file_path": "string"}
    )
    redacted_df = transform(
        lookup_join(
            flag_erased_rows(table.read(dates_by_path.values())),
            files_df,
            ["file_path"],
        )
    )
    data_columns = [name for name in table.columns if name != table.partition_column]

    storage = Storage(lake.spark, lake.root)
    with storage.temporary_folder(lake.root, "_erasing") as staging:
        by_file_df = redacted_df.select("file_no", *data_columns).repartition("file_no")
        by_file_df.write.option("maxRecordsPerFile", 0).partitionBy("file_no").parquet(
            f"{staging.path}/files"
        )
        for file_no, path in enumerate(dates_by_path):
            folder = f"{staging.path}/files/file_no={file_no}"
            if not storage.exists(folder):
                create_small_df(lake.spark, [], table.columns).select(
                    *data_columns
                ).write.parquet(folder)
            storage.move_over(f"{folder}/{storage.names(folder)[0]}", unquote(path))


def find_inactive_customers(lake: Lake, days: int = 7) -> DataFrame:
    """Return customers whose last batch is more than ``days`` days before the lake's latest."""
    latest_batch = F.lit(str(max(lake.customers.partitions(), default=date.min)))
    last_seen_df = (
        lake.customers.read()
        .groupBy(_ID_COLUMN)
        .agg(F.max("batch_date").alias("last_batch"))
    )
    return (
        last_seen_df.filter(F.datediff(latest_batch, "last_batch") > days)
        .select(_ID_COLUMN)
        .dropna()
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake, erase customers inactive for over a week, and return its layers."""
    lake = rebuild_lake(spark, data_dir)
    erase_customers(lake, find_inactive_customers(lake))
    layers = {
        "bronze": filter_data_records(lake.bronze.read()),
        "silver": lake.silver.read().drop("country"),
        "sales": lake.sales.read(),
        "customers": lake.customers.read(),
    }
    return union_with_label(layers, "table_name").select("table_name", *_OUTPUT_COLUMNS)
