"""Compare every job expressible in SQL with its reference query on edge-case data."""

from uuid import UUID

import pytest

from tests.support import assert_same_table, run_sql
from tillroll.models import demand
from tillroll.plans import (
    bronze,
    bulk_load,
    country_history,
    daily,
    daily_revenue,
    delivery,
    dimensions,
    erasure,
    gold,
    history,
    inferred,
    repair,
    screening,
    silver,
)
from tillroll.quality import (
    checks,
    numbering,
    profile,
    reconciliation,
    schema_drift,
    timeliness,
)
from tillroll.reports import baskets, customers, products, revenue
from tillroll.sql_text import load_statement
from tillroll.streaming import (
    arrivals,
    hourly_revenue,
    invoices,
    uploads,
    violations,
    visits,
)

REFERENCE_QUERIES = {
    daily.landing_to_gold: "plans/stacked_gold",
    bronze.bronze_ingest: "plans/bronze_records",
    bronze.dated_batch_scan: "plans/newest_batch_fields",
    silver.silver_from_bronze: "plans/silver_records",
    silver.silver_enrichment: "plans/enriched_lines",
    silver.republish_resent_days: "plans/lines_in_force",
    inferred.silver_inferred_types: "plans/floating_point_silver",
    inferred.gold_inferred_types: "plans/floating_point_gold",
    gold.gold_star_split: "plans/gold_table_sizes",
    gold.gold_invoices: "plans/daily_invoices",
    gold.gold_customers: "plans/daily_customers",
    gold.stable_sales_key: "plans/sales_with_stable_ids",
    daily.extra_columns_to_sales: "plans/sales_by_extra_column",
    delivery.gold_csv_delivery: "plans/delivered_files",
    bulk_load.typed_bulk_load: "plans/loadable_export_records",
    bulk_load.bulk_load_report: "plans/export_verdicts",
    screening.landing_quarantine: "plans/quarantined_records",
    screening.validated_publish: "plans/last_valid_uploads",
    erasure.customer_erasure: "plans/layers_after_erasure",
    history.monthly_compaction: "plans/lines_by_sale_month",
    history.dedupe_across_batches: "plans/first_deliveries_of_lines",
    repair.repaired_purchase_lines: "plans/repaired_lines",
    history.unified_purchase_history: "plans/history_by_origin",
    daily_revenue.daily_revenue_refresh: "plans/revenue_by_sale_day",
    dimensions.product_dimension: "plans/products",
    dimensions.customer_dimension_upsert: "plans/current_customers",
    dimensions.invoice_header_merge: "plans/invoice_headers",
    country_history.customer_country_history: "plans/country_periods",
    arrivals.stream_ingest_on_arrival: "streaming/first_upload_records",
    uploads.stream_landing_to_gold: "streaming/gold_rows_by_upload",
    hourly_revenue.stream_hourly_revenue: "streaming/hourly_revenue",
    invoices.stream_distinct_invoices: "streaming/distinct_invoices",
    violations.stream_quality_violations: "streaming/open_violations",
    visits.stream_customer_visits: "streaming/customer_visits",
    checks.invoice_date_violations: "quality/invoice_date_violations",
    checks.invoice_day_violations: "quality/invoice_day_violations",
    checks.stock_detail_violations: "quality/stock_detail_violations",
    checks.detail_conflict_triage: "quality/detail_conflicts",
    checks.batch_quality_report: "quality/batch_scorecards",
    schema_drift.csv_schema_inference: "quality/inferred_columns",
    profile.column_profile: "quality/column_profile",
    timeliness.landing_upload_audit: "quality/upload_audit",
    timeliness.late_arrival_profile: "quality/delivery_delays",
    timeliness.batch_volume_alerts: "quality/volume_alerts",
    numbering.invoice_number_gaps: "quality/numbering_gaps",
    reconciliation.resend_changes: "quality/resend_changes",
    reconciliation.upload_revisions: "quality/upload_revisions",
    reconciliation.star_join_audit: "quality/star_join_outcomes",
    reconciliation.line_total_drift: "quality/line_total_drift",
    revenue.star_revenue_cube: "reports/revenue_cube",
    revenue.weekday_hour_revenue: "reports/trading_hours",
    revenue.rolling_country_revenue: "reports/rolling_revenue",
    revenue.revenue_restatements: "reports/restatements",
    products.top_products_by_country: "reports/best_sellers",
    products.product_abc_classes: "reports/abc_classes",
    products.price_outliers: "reports/mispriced_lines",
    products.stock_code_families: "reports/product_families",
    customers.customer_rfm_scores: "reports/rfm_scores",
    customers.cohort_retention: "reports/cohort_retention",
    customers.returns_matching: "reports/matched_returns",
    baskets.basket_pairs: "reports/product_pairs",
    baskets.frequent_baskets: "reports/product_sets",
    demand.price_elasticity: "models/price_elasticities",
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(spark, awkward_dir, query):
    expected = run_sql(awkward_dir, load_statement(REFERENCE_QUERIES[query]))
    assert expected.num_rows > 0
    assert_same_table(query(spark, awkward_dir).toArrow(), expected)


def test_gold_sales_contains_all_lines_with_unique_uuids(spark, awkward_dir):
    sales = gold.gold_sales(spark, awkward_dir).toArrow()
    ids = sales["id"].to_pylist()

    assert sales.column_names[0] == "id"
    assert len(set(ids)) == len(ids)
    assert all(str(UUID(sale_id, version=4)) == sale_id for sale_id in ids)
    expected = run_sql(awkward_dir, load_statement("plans/sales_without_ids"))
    assert_same_table(sales.drop_columns("id"), expected)
