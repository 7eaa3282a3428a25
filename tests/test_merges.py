"""Tests that incremental tables are unaffected by load order, batching, replays and failed runs."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import groupby

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_lines_df,
    make_line,
    outage,
    random_lines,
    rows,
)
from tillroll.errors import ReconciliationError
from tillroll.plans import country_history, daily_revenue, dimensions, history
from tillroll.plans.silver import publish_typed_lines
from tillroll.sources import versioned_table
from tillroll.sources.lake import Lake
from tillroll.sources.storage import Storage

TIMES = [datetime(2024, 1, 20) + timedelta(minutes=4 * step) for step in range(12)]
LINES = random_lines(
    90,
    seed=3,
    invoice_number=[None, *"abcdefghijkl"],
    customer_id=[None, *range(6)],
    country=[None, "France", "France", "Spain"],
    invoice_date=[None, *TIMES],
    quantity=[None, -1, 2],
    batch_date=[DAY_1, DAY_2, DAY_3],
)


def make_batches_df(spark, *batch_dates):
    return make_lines_df(
        spark, [row for row in LINES if row["batch_date"] in batch_dates]
    )


def group_lines_by(key: str) -> dict:
    key_values = {row[key] for row in LINES} - {None}
    return {
        value: [row for row in LINES if row[key] == value]
        for value in sorted(key_values)
    }


def merge_out_of_order(spark, lake, merge) -> None:
    """Merge the latest batch first, then the rest, with a failure just before commit and replays."""
    merge(lake, make_batches_df(spark, DAY_3))
    with outage(
        Storage, "move", lambda _storage, source, _target: "periods" not in source
    ):
        merge(lake, make_batches_df(spark, DAY_1))
    merge(lake, make_batches_df(spark, DAY_1))
    merge(lake, make_batches_df(spark, DAY_2, DAY_3))


def test_merge_customers_uses_country_from_latest_sale(spark, lake):
    def build_expected_row(customer_id: int, lines: list[dict]) -> tuple:
        with_country = sorted(
            (row for row in lines if row["country"]), key=lambda row: row["country"]
        )
        latest = max(
            with_country,
            key=lambda row: (row["invoice_date"] or datetime.min, row["batch_date"]),
        )
        batch_dates = [row["batch_date"] for row in lines]
        return customer_id, latest["country"], min(batch_dates), max(batch_dates)

    merge_out_of_order(spark, lake, dimensions.merge_customers)
    actual = rows(dimensions.customers_table(lake).read(), *dimensions.CUSTOMER_SCHEMA)
    assert actual == [
        build_expected_row(*group) for group in group_lines_by("customer_id").items()
    ]


def test_invoice_headers_count_each_batch_once(spark, lake):
    def build_expected_row(invoice_number: str, lines: list[dict]) -> tuple:
        timestamps = [row["invoice_date"] for row in lines if row["invoice_date"]]
        revenue = sum((row["quantity"] or 0) * row["unit_price"] for row in lines)
        batch_dates = {row["batch_date"] for row in lines}
        return (
            invoice_number,
            min(timestamps),
            max(timestamps),
            len(lines),
            len(batch_dates),
            revenue,
        )

    merge_out_of_order(spark, lake, dimensions.merge_invoice_headers)
    actual = rows(
        dimensions.invoice_headers_table(lake).read(), *dimensions.INVOICE_HEADER_SCHEMA
    )
    assert actual == [
        build_expected_row(*group) for group in group_lines_by("invoice_number").items()
    ]


def test_late_arriving_lines_split_and_extend_country_periods(spark, lake):
    expected = []
    for customer_id, lines in group_lines_by("customer_id").items():
        events = sorted(
            filter(all, ((row["invoice_date"], row["country"]) for row in lines))
        )
        deduplicated = [
            min(group) for _, group in groupby(events, lambda event: event[0])
        ]
        changes = [
            min(group) for _, group in groupby(deduplicated, lambda event: event[1])
        ]
        end_times = [timestamp for timestamp, _ in changes[1:]] + [None]
        for (start, country), end in zip(changes, end_times, strict=True):
            expected.append((customer_id, start, end, country, end is None))

    merge_out_of_order(spark, lake, country_history.update_country_history)
    assert rows(country_history.periods_table(lake).read()) == expected


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (dimensions.merge_customers, dimensions.customers_table),
        (dimensions.merge_invoice_headers, dimensions.invoice_headers_table),
        (country_history.update_country_history, country_history.periods_table),
    ],
)
def test_merging_corrected_and_emptied_batches_matches_full_rebuild(
    spark, lake, tmp_path, merge, table
):
    bad_lines = [
        make_line(invoice_number="wrong", customer_id=99),
        make_line(customer_id=1, country="Peru"),
    ]
    merge(lake, make_lines_df(spark, LINES + bad_lines))
    corrected_df = make_batches_df(spark, DAY_1).filter("quantity = 2")
    merge(lake, corrected_df, [DAY_1, DAY_3])

    rebuilt_lake = Lake(spark, str(tmp_path / "rebuilt"))
    merge(rebuilt_lake, corrected_df.union(make_batches_df(spark, DAY_2)))
    assert rows(table(lake).read()) == rows(table(rebuilt_lake).read())


def test_resend_replaces_batch_revenue_across_all_sale_dates(spark, lake):
    def make_sale(day: int, **overrides) -> dict:
        return make_line(invoice_date=datetime(2024, 1, day, 9), **overrides)

    def upsert_resend(resend_no: int, *lines: dict) -> None:
        resent_df = make_lines_df(spark, lines).selectExpr(
            "*", f"{resend_no} AS resend_no"
        )
        daily_revenue.upsert_batches(lake, resent_df)

    initial_lines = [make_sale(28), make_sale(29), make_sale(29, batch_date=DAY_2)]
    daily_revenue.upsert_batches(lake, make_lines_df(spark, initial_lines))
    for _ in range(2):
        upsert_resend(2, make_sale(29, quantity=3), make_line(invoice_date=None))
    upsert_resend(1, make_sale(27))

    assert rows(daily_revenue.daily_revenue_table(lake).read()) == [
        (None, 1, 1, Decimal("2.50")),
        (date(2024, 1, 29), 2, 4, Decimal("10.00")),
    ]


def test_compaction_reduces_file_count_and_commits_only_if_reconciled(
    spark, lake, monkeypatch
):
    lines = [
        make_line(batch_date=DAY_1 + timedelta(days), quantity=days)
        for days in range(12)
    ]
    publish_typed_lines(lake, make_lines_df(spark, lines))
    for _ in range(2):
        history.compact_by_month(lake)
    compacted_files = history.monthly_table(lake).read().inputFiles()
    assert len(compacted_files) == 1

    monkeypatch.setattr(
        versioned_table, "cluster_for_write", lambda df, _: df.limit(11)
    )
    with pytest.raises(ReconciliationError):
        history.compact_by_month(lake)
    stored_df = history.monthly_table(lake).read()
    assert stored_df.inputFiles() == compacted_files
    assert rows(stored_df.drop("sale_month")) == rows(lake.silver.read())


def test_redelivered_lines_are_marked_removed_and_reference_first_batch(spark, lake):
    guest_fields = {"customer_id": None, "country": None}
    lines = [
        make_line(**guest_fields, batch_date=day)
        for day in (DAY_3, DAY_1, DAY_1, DAY_2)
    ]
    history.remove_redeliveries(
        lake, make_lines_df(spark, [*lines, make_line(batch_date=DAY_2)])
    )

    stored_df = history.deduplicated_table(lake).read()
    assert rows(stored_df, "outcome", "batch_date", "first_batch") == [
        ("kept", DAY_1, DAY_1),
        ("kept", DAY_1, DAY_1),
        ("kept", DAY_2, DAY_2),
        ("removed", DAY_2, DAY_1),
        ("removed", DAY_3, DAY_1),
    ]
