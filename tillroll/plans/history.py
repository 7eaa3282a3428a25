"""History tables spanning all batches: compacted, deduplicated, or unified across sources."""

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently, estimate_size_bytes
from tillroll.errors import ReconciliationError
from tillroll.functions.dates import month_start
from tillroll.functions.money import revenue
from tillroll.operators import exports
from tillroll.operators.records import parse_permissive, filter_data_records
from tillroll.operators.resends import get_current_lines
from tillroll.operators.skew import with_group_minimum
from tillroll.operators.star import enrich
from tillroll.plans.silver import publish_typed_lines
from tillroll.schema import (
    DELIVERED_LINE_SCHEMA,
    PURCHASE_SCHEMA,
    SILVER_SCHEMA,
    build_schema,
)
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources import tables
from tillroll.sources.archive import (
    UploadArchive,
    filter_daily_uploads,
    get_latest_uploads,
)
from tillroll.sources.lake import Lake
from tillroll.sources.layout import use_larger_files
from tillroll.sources.versioned_table import VersionedTable


def monthly_table(lake: Lake) -> VersionedTable:
    columns = {**SILVER_SCHEMA, "sale_month": "date"}
    return lake.versioned("history/by_month", columns, partition_by=["sale_month"])


def compact_by_month(lake: Lake) -> None:
    """Compact all daily silver batches into a few large files partitioned by sale month.

    The new version is published only if its row count, total quantity and revenue match silver.
    Otherwise ``ReconciliationError`` is raised and readers still see the previous version.
    """
    silver = lake.silver.read()

    def compute_totals(lines: DataFrame) -> Row:
        return lines.agg(F.count("*"), F.sum("quantity"), F.sum("total_amount")).first()

    def reconcile_totals(written: DataFrame) -> None:
        expected, actual = run_concurrently(
            lake.spark, compute_totals, [silver, written]
        )
        if expected != actual:
            raise ReconciliationError(
                f"silver has {expected} but the new history has {actual}"
            )

    by_month = silver.withColumn("sale_month", month_start("invoice_date"))
    avg_batch_bytes = estimate_size_bytes(silver) // max(
        len(lake.silver.partitions()), 1
    )
    with use_larger_files(lake.spark, avg_batch_bytes):
        monthly_table(lake).replace(by_month, check=reconcile_totals)


def deduplicated_table(lake: Lake) -> VersionedTable:
    """Return the table of all lines, partitioned by outcome (``kept`` or ``removed``)."""
    columns = {**DELIVERED_LINE_SCHEMA, "first_batch": "date", "outcome": "string"}
    return lake.versioned("history/deduplicated", columns, partition_by=["outcome"])


@scratch_scope()
def remove_redeliveries(lake: Lake, lines: DataFrame) -> None:
    """Mark lines already delivered in an earlier batch as removed, recording that batch's date.

    Duplicates within a line's first batch are kept, because an item can be entered twice.
    """
    with_first_batch = with_group_minimum(
        lines, list(PURCHASE_SCHEMA), "batch_date", "first_batch"
    )
    outcome = F.when(F.col("first_batch") < F.col("batch_date"), "removed").otherwise(
        "kept"
    )
    deduplicated_table(lake).replace(
        with_first_batch.withColumn("outcome", outcome), clustered=True
    )


def unified_table(lake: Lake) -> VersionedTable:
    columns = build_schema(*PURCHASE_SCHEMA, "total_amount", "day_of_week")
    partition_cols = {"origin": "string", "sale_month": "date"}
    return lake.versioned(
        "history/unified",
        {**columns, **partition_cols},
        partition_by=list(partition_cols),
    )


def rebuild_unified_history(lake: Lake, **origins: DataFrame) -> None:
    """Overwrite the unified history with the enriched purchase lines from all given origins.

    No shuffle is needed: each origin is roughly time-ordered, so a task writes only a few months.
    """
    labelled_dfs = (
        lines.select(*PURCHASE_SCHEMA, F.lit(origin).alias("origin"))
        for origin, lines in origins.items()
    )
    history = enrich(reduce(DataFrame.union, labelled_dfs))
    by_month = history.withColumn("sale_month", month_start("invoice_date"))
    unified_table(lake).replace(by_month, clustered=True)


def monthly_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines to daily silver, compact them, and summarise the new table by month."""
    lake = Lake.temporary(spark)
    publish_typed_lines(lake, tables.user_purchase(spark, data_dir))
    compact_by_month(lake)
    monthly_groups = monthly_table(lake).read().groupBy("sale_month")
    return monthly_groups.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("batch_date").alias("batch_count"),
        revenue("total_amount").alias("revenue"),
    )


def dedupe_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered lines, excluding duplicates of lines from earlier batches."""
    lake = Lake.temporary(spark)
    remove_redeliveries(lake, tables.user_purchase(spark, data_dir))
    deduplicated = deduplicated_table(lake).read().filter(F.col("outcome") == "kept")
    return deduplicated.select(*DELIVERED_LINE_SCHEMA)


def unified_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union loadable exports, corrected batches and landed files; summarise by origin and month."""
    parsed_exports = materialize(
        exports.parse_exports(tables.export_lines(spark, data_dir))
    )
    export_rows = exports.mark_records(parsed_exports)
    archive = UploadArchive.open(spark, data_dir)
    latest_uploads = filter_daily_uploads(get_latest_uploads(archive.uploads))

    lake = Lake.temporary(spark)
    rebuild_unified_history(
        lake,
        export=exports.get_accepted_records(
            export_rows,
            exports.summarize_validation(export_rows).filter("NOT loadable"),
        ),
        batch=get_current_lines(
            tables.user_purchase(spark, data_dir),
            tables.purchase_resends(spark, data_dir),
        ),
        landing=parse_permissive(
            filter_data_records(archive.read_lines(latest_uploads)),
            archive.header_lines(),
        ),
    )
    monthly_groups = unified_table(lake).read().groupBy("origin", "sale_month")
    return monthly_groups.agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        revenue("total_amount").alias("revenue"),
    )
