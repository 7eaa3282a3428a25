"""Reconciliation checks for corrected batches, naive dimension joins and floating-point totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.functions.money import line_total, revenue, sum_or_zero
from tillroll.operators.records import parse_permissive, filter_data_records
from tillroll.operators.resends import get_latest_resends
from tillroll.operators.skew import lookup_join
from tillroll.schema import DELIVERED_LINE_SCHEMA, DERIVED_SCHEMA, PURCHASE_SCHEMA
from tillroll.scratch import materialize
from tillroll.sources.archive import (
    UploadArchive,
    arrival_sort_key,
    filter_daily_uploads,
)
from tillroll.sources.tables import purchase_resends, user_purchase


def compare_resends(first_deliveries: DataFrame, resends: DataFrame) -> DataFrame:
    """Return distinct lines whose counts differ between the first delivery and latest resend."""
    resent_dates = resends.select("batch_date").distinct()
    originals = lookup_join(first_deliveries, resent_dates, ["batch_date"], "left_semi")
    combined = originals.unionByName(
        get_latest_resends(resends), allowMissingColumns=True
    )
    counts = combined.groupBy(*DELIVERED_LINE_SCHEMA).agg(
        F.count_if(F.col("resend_no").isNull()).alias("old_count"),
        F.count("resend_no").alias("new_count"),
    )
    other_columns = (name for name in counts.columns if name != "batch_date")
    return counts.filter("old_count != new_count").select("batch_date", *other_columns)


def compare_uploads(archive: UploadArchive) -> DataFrame:
    """Return added and removed line counts and the revenue change for each replacement upload.

    Lines are compared after parsing to silver types, so row numbers, column order and value
    formatting are ignored. A corrected line counts as one addition and one removal.
    """
    prev_id = F.lag("upload_id").over(
        Window.partitionBy("batch_date").orderBy(arrival_sort_key())
    )
    uploads = filter_daily_uploads(archive.uploads)
    revisions = uploads.select(
        "upload_id", "batch_date", prev_id.alias("replaces")
    ).dropna()
    # An upload's lines count as +1 in its own revision and -1 in the revision that replaced it.
    sign_map = F.create_map(F.lit(1), "upload_id", F.lit(-1), "replaces")
    signs = revisions.select("upload_id", F.explode(sign_map)).toDF(
        "revision", "sign", "upload_id"
    )
    signs = materialize(signs)

    raw_lines = archive.read_lines(uploads.join(signs, "upload_id", "left_semi"))
    lines = parse_permissive(filter_data_records(raw_lines), archive.header_lines())
    signed_lines = lookup_join(lines, signs, ["upload_id"])
    deltas = signed_lines.groupBy("revision", *PURCHASE_SCHEMA).agg(
        F.sum("sign").alias("copies")
    )
    count_delta = F.col("copies")
    changes = deltas.groupBy(F.col("revision").alias("upload_id")).agg(
        F.sum(F.greatest(count_delta, F.lit(0))).alias("added_lines"),
        F.sum(F.greatest(-count_delta, F.lit(0))).alias("removed_lines"),
        revenue(count_delta * line_total()).alias("revenue_change"),
    )
    return revisions.join(changes, "upload_id", "left").fillna(0)


def audit_star_joins(lines: DataFrame) -> DataFrame:
    """Count the sales per batch that inner joins to both daily dimensions would drop or duplicate.

    Dimension keys are not unique. Join cardinality is computed without running the joins: each
    non-null key matches exactly one dimension row unless it is one of the few duplicate keys.
    """
    dimensions = {"invoice_number": "invoice_date", "customer_id": "country"}

    def find_duplicate_keys(key: str) -> DataFrame:
        dim_df = (
            lines.dropna(subset=[key])
            .select("batch_date", key, dimensions[key])
            .distinct()
        )
        counts = dim_df.groupBy("batch_date", key).agg(
            F.count("*").alias(f"{key}_rows")
        )
        return counts.filter(F.col(f"{key}_rows") > 1)

    def count_matches(key: str) -> Column:
        return F.when(F.col(key).isNull(), 0).otherwise(
            F.coalesce(f"{key}_rows", F.lit(1))
        )

    dfs = [
        lines.groupBy("batch_date", *dimensions).count(),
        *map(find_duplicate_keys, dimensions),
    ]
    sales, invoices, customers = run_concurrently(lines.sparkSession, materialize, dfs)
    sales = lookup_join(sales, customers, ["batch_date", "customer_id"], "left")
    sales = lookup_join(sales, invoices, ["batch_date", "invoice_number"], "left")

    count = F.col("count")
    fanout = count_matches("invoice_number") * count_matches("customer_id")
    join_stats = sales.groupBy("batch_date").agg(
        F.sum(count).alias("sales_rows"),
        F.sum(count * fanout).alias("joined_rows"),
        sum_or_zero(F.when(fanout == 0, count)).alias("lost_rows"),
        sum_or_zero(F.when(fanout > 1, count)).alias("multiplied_rows"),
    )
    duplicate_keys = invoices.unionByName(customers, allowMissingColumns=True)
    key_counts = duplicate_keys.groupBy("batch_date").agg(
        F.count("invoice_number").alias("ambiguous_invoices"),
        F.count("customer_id").alias("ambiguous_customers"),
    )
    return join_stats.join(key_counts, "batch_date", "left").fillna(0)


def compare_line_totals(lines: DataFrame) -> DataFrame:
    """Compare line totals from floating-point prices with exact decimal totals for each batch."""
    float_total = line_total(unit_price=F.col("unit_price").cast("double"))
    totals = lines.select(
        "batch_date",
        line_total().alias("exact"),
        float_total.cast(DERIVED_SCHEMA["total_amount"]).alias("floating"),
    )
    return totals.groupBy("batch_date").agg(
        F.count("exact").alias("valued_lines"),
        F.count_if(F.col("exact") != F.col("floating")).alias("differing_lines"),
        revenue("exact").alias("exact_revenue"),
        revenue("floating").alias("floating_revenue"),
    )


def resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the line-level changes each resent batch would make to its first delivery."""
    return compare_resends(
        user_purchase(spark, data_dir), purchase_resends(spark, data_dir)
    )


def upload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes made by each archived upload that overwrote an earlier one."""
    return compare_uploads(UploadArchive.open(spark, data_dir))


def star_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row loss and fan-out per delivered batch for inner joins to the gold dimensions."""
    return audit_star_joins(user_purchase(spark, data_dir))


def line_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error per delivered batch if prices were inferred as floating point."""
    return compare_line_totals(user_purchase(spark, data_dir))
