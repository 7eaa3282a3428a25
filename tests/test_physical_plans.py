"""Tests for the physical plan properties that determine job performance on large tables."""

import re

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    HEADER,
    RECORD,
    make_lines_df,
    land,
    make_line,
    physical_plan,
    settings,
)
from tillroll.operators import star
from tillroll.operators.records import parse_permissive, filter_data_records
from tillroll.plans import country_history, dimensions, keyed_star, screening
from tillroll.plans.bronze import ingest
from tillroll.quality import checks, schema_drift
from tillroll.reports import products
from tillroll.sources.layout import cluster_for_write, cluster_stored_rows
from tillroll.sources.tables import user_purchase
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming import visits
from tillroll.streaming.replay import replay


@pytest.fixture
def lines(spark, sample_data):
    return user_purchase(spark, str(sample_data / "sf0.001"))


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def get_scanned_columns(df) -> set[str]:
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return set(re.findall(r"(\w+):", schema))


def test_sales_prunes_columns_and_avoids_shuffle(lines):
    sales_df = star.sales(star.enrich(lines))
    assert "Exchange" not in get_plan_operators(sales_df)
    assert not get_scanned_columns(sales_df) & {"invoice_date", "country"}


@pytest.mark.parametrize(
    ("job", "columns", "shuffles"),
    [
        (star.invoices, {"invoice_number", "invoice_date", "batch_date"}, 1),
        (star.customers, {"customer_id", "country", "batch_date"}, 1),
        (checks.invoices_with_several_times, {"invoice_number", "invoice_date"}, 2),
        (checks.codes_with_several_details, {"stock_code", "detail"}, 2),
    ],
)
def test_dimensions_and_checks_pre_aggregate_before_each_shuffle(
    lines, job, columns, shuffles
):
    result_df = job(star.enrich(lines))
    operators = get_plan_operators(result_df)
    assert get_scanned_columns(result_df) == columns
    pre_shuffle_operators = [
        operators[i - 1] for i, op in enumerate(operators) if op == "Exchange"
    ]
    assert pre_shuffle_operators == ["HashAggregate"] * shuffles


def test_parsing_splits_each_line_once_and_shuffles_only_headers(landing, lake):
    land(landing, DAY_1, RECORD)
    ingest(landing, lake, [DAY_1])
    silver_df = star.enrich(
        parse_permissive(filter_data_records(lake.bronze.read()), [HEADER])
    )
    plan = physical_plan(silver_df)

    assert plan.count("split(raw_line") == 1
    assert get_plan_operators(silver_df).count("Exchange") == 1
    assert re.search(r"PushedFilters: \[.*IsNotNull\(header_of\)", plan)
    assert "Python" not in plan


def test_screening_and_schema_inference_scan_landing_files_once(
    landing, lake, monkeypatch
):
    captured_dfs = []
    original_materialize = screening.materialize
    monkeypatch.setattr(
        screening,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    land(landing, DAY_1, RECORD)
    screening.screen_records(landing, lake, [DAY_1])
    plans = map(
        physical_plan, [*captured_dfs, schema_drift.infer_columns(landing, [DAY_1])]
    )
    assert [plan.count(") Scan text") for plan in plans] == [1, 1]


def stream_visits(lake, lines) -> None:
    replay([lines], lake, visits.maintain_visits)


@pytest.mark.parametrize(
    ("merge", "bounded"),
    [
        (dimensions.merge_invoice_headers, ["last_batch", "invoice_number"]),
        (dimensions.merge_customers, ["last_batch", "customer_id"]),
        (
            country_history.update_country_history,
            ["batch_date", "invoice_date", "customer_id"],
        ),
        (keyed_star.load_star, ["invoice_number", "customer_id", "stock_code"]),
        (stream_visits, ["ended_at"]),
    ],
)
def test_merge_pushes_down_range_filters_to_target_scan(
    lake, monkeypatch, merge, bounded
):
    plans, original_read = [], VersionedTable.read

    def capture_plan_and_read(table, *args):
        plans.append(physical_plan(original_read(table, *args)))
        return original_read(table, *args)

    merge(lake, make_lines_df(lake.spark, [make_line()]))
    monkeypatch.setattr(VersionedTable, "read", capture_plan_and_read)
    merge(lake, make_lines_df(lake.spark, [make_line(batch_date=DAY_2)]))
    for name in bounded:
        assert re.search(
            rf"PushedFilters: .*(GreaterThanOrEqual|EqualTo)\({name},", "".join(plans)
        )
    assert len(plans) == len(bounded)


def test_best_sellers_applies_window_group_limit_before_shuffle(lines):
    plan = " ".join(get_plan_operators(products.best_sellers(lines)))
    assert "WindowGroupLimit Exchange" in plan


def test_large_write_rebalances_skewed_partitions(lines):
    assert "REBALANCE" in physical_plan(
        cluster_for_write(lines, "batch_date", small_bytes=0)
    )


def test_stored_rows_are_shuffled_only_if_not_clustered_by_batch(
    spark, lines, tmp_path
):
    def is_shuffled(name: str, partitioned_df) -> bool:
        partitioned_df.write.parquet(str(tmp_path / name))
        stored_df = spark.read.parquet(str(tmp_path / name))
        return "Exchange" in get_plan_operators(
            cluster_stored_rows(stored_df, "batch_date", small_bytes=0)
        )

    num_partitions = max(spark.sparkContext.defaultParallelism, 8)
    with settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        assert not is_shuffled(
            "in order", lines.repartitionByRange(num_partitions, "batch_date")
        )
        assert is_shuffled("scattered", lines.repartition(num_partitions))
