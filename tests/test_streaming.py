"""Streaming tests for late data, restarts and replayed micro-batches."""

import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY_1,
    DAY_2,
    HEADER,
    RECORD,
    Outage,
    make_lines_df,
    land,
    make_line,
    record,
    rows,
)
from tillroll.cluster import create_small_df
from tillroll.operators.records import filter_data_records
from tillroll.sources.landing import COMPLETE_MARKER, format_upload_name
from tillroll.sources.tables import UPLOAD_SCHEMA
from tillroll.streaming import (
    hourly_revenue,
    invoices,
    runner,
    uploads,
    violations,
    visits,
)
from tillroll.streaming.arrivals import watch_landing
from tillroll.streaming.replay import replay

NOON = datetime(2024, 1, 30, 12)
LONG_AGO = datetime(2020, 1, 1, 9)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def crash_before_commit():
    """Make streams started in this context fail after writing a micro-batch, before its commit."""
    original_start = runner.start

    def start_with_crash(stream_df, lake, name, apply, **options):
        def apply_then_crash(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise Outage

        return original_start(stream_df, lake, name, apply_then_crash, **options)

    return mock.patch.object(runner, "start", start_with_crash)


def stream(lake, job, first_df, retried_df, last_df) -> None:
    """Run the job over three micro-batches, failing the second before commit to force a retry."""
    replay([first_df], lake, job)
    with crash_before_commit(), pytest.raises(StreamingQueryException, match="Outage"):
        replay([retried_df], lake, job)
    replay([last_df], lake, job)


def stream_lines(lake, job, *batches: list[dict]) -> None:
    stream(lake, job, *(make_lines_df(lake.spark, lines) for lines in batches))


def test_watcher_ingests_each_dated_file_once(landing, lake):
    query = watch_landing(landing, lake, through_gold=True, every="100 milliseconds")
    try:
        query.processAllAvailable()
        land(landing, DAY_2, RECORD, RECORD)
        Path(landing.path, "notes.txt").write_text("not a batch\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert lake.sales.read().count() == 2

    land(landing, DAY_2, record(quantity="2"))
    land(landing, DAY_1, record(quantity="1"))
    with crash_before_commit(), pytest.raises(StreamingQueryException, match="Outage"):
        watch_landing(landing, lake).awaitTermination()
    watch_landing(landing, lake, through_gold=True).awaitTermination()

    assert filter_data_records(lake.bronze.read()).count() == 3
    assert rows(lake.sales.read(), "batch_date", "quantity") == [
        (DAY_1, 1),
        (DAY_2, 6),
        (DAY_2, 6),
    ]


def test_watcher_waits_for_multipart_upload_to_complete(landing, lake):
    upload_dir = Path(landing.path, format_upload_name(DAY_1))
    upload_dir.mkdir()
    (upload_dir / "part-0").write_text(f"{HEADER}\n{RECORD}\n")
    watch_landing(landing, lake).awaitTermination()
    assert lake.bronze.partitions() == []

    (upload_dir / "part-1").write_text(f"{HEADER}\n{RECORD}\n")
    (upload_dir / COMPLETE_MARKER).write_text("\n")
    watch_landing(landing, lake).awaitTermination()
    assert (
        rows(filter_data_records(lake.bronze.read()), "header_line", "raw_line")
        == [(HEADER, RECORD)] * 2
    )


def test_publishes_latest_upload_regardless_of_notification_order(
    spark, lake, tmp_path
):
    batch_dates = {1: DAY_1, 2: DAY_1, 3: DAY_1, 4: DAY_2, 5: DAY_2}
    lines = [
        (upload_id, upload_id, record(quantity=str(upload_id)))
        for upload_id in (1, 2, 3, 4)
    ]
    schema = {"line_id": "bigint", "upload_id": "bigint", "raw_line": "string"}
    create_small_df(spark, lines, schema).write.parquet(
        str(tmp_path / "landing_lines.parquet")
    )

    def make_notifications_df(*upload_ids: int):
        notifications = [
            (
                upload_id,
                format_upload_name(batch_dates[upload_id]),
                minutes_after_noon(upload_id),
                HEADER,
            )
            for upload_id in upload_ids
        ]
        return create_small_df(spark, notifications, UPLOAD_SCHEMA)

    def start_job(stream_df, lake):
        return uploads.publish_uploads(stream_df, lake, str(tmp_path))

    stream(
        lake,
        start_job,
        make_notifications_df(1, 4),
        make_notifications_df(3),
        make_notifications_df(2, 1, 5, 5),
    )

    assert rows(uploads.published_table(lake).read(), "upload_id") == [3, 5]
    assert rows(lake.sales.read(), "batch_date", "quantity") == [(DAY_1, 3)]
    assert rows(filter_data_records(lake.bronze.read()), "batch_date") == [DAY_1]


def test_hourly_revenue_counts_each_line_once_including_late_data(lake):
    stream_lines(
        lake,
        hourly_revenue.maintain_hourly_revenue,
        [make_line(invoice_date=NOON), make_line(invoice_date=None)],
        [
            make_line(invoice_date=minutes_after_noon(59.99)),
            make_line(invoice_date=NOON, country=None),
        ],
        [
            make_line(invoice_date=LONG_AGO),
            make_line(invoice_date=NOON, country=None, quantity=None),
        ],
    )
    assert rows(hourly_revenue.hourly_revenue_table(lake).read()) == [
        (LONG_AGO, "France", 1, Decimal("2.50")),
        (NOON, None, 2, Decimal("2.50")),
        (NOON, "France", 2, Decimal("5.00")),
    ]


def test_file_with_old_modification_time_is_processed_once(spark, lake):
    job = hourly_revenue.maintain_hourly_revenue
    replay([make_lines_df(spark, [make_line()])], lake, job)
    make_lines_df(spark, [make_line(), make_line()]).write.parquet(
        lake.path("feed/restored")
    )
    old_mtime = time.time() - timedelta(days=30).total_seconds()
    for path in Path(lake.path("feed/restored")).iterdir():
        os.utime(path, (old_mtime, old_mtime))
    for _ in range(2):
        job(
            runner.read_parquet_stream(spark, lake.path("feed")), lake
        ).awaitTermination()
        assert rows(hourly_revenue.hourly_revenue_table(lake).read(), "line_count") == [
            3
        ]


def test_invoices_are_deduplicated_across_micro_batches(lake):
    null_invoice_line = make_line(invoice_number=None, invoice_date=None)
    stream_lines(
        lake,
        invoices.append_new_invoices,
        [make_line(invoice_date=NOON)] * 2,
        [make_line(invoice_date=NOON), null_invoice_line],
        [null_invoice_line, make_line(invoice_date=LONG_AGO)],
    )
    assert rows(invoices.all_invoices_table(lake).read()) == [
        (None, None, None, 1),
        ("700001", LONG_AGO, 4, 2),
        ("700001", NOON, 3, 0),
    ]


def test_violations_are_opened_and_resolved_across_days(lake):
    stream_lines(
        lake,
        violations.track_violations,
        [
            make_line(detail=None),
            make_line(invoice_number=None, invoice_date=None, stock_code="B"),
        ],
        [make_line(invoice_date=NOON), make_line(stock_code="B", detail="")],
        [make_line(invoice_date=NOON), make_line(stock_code="B", detail=" ")],
    )
    assert rows(violations.open_violations_table(lake).read()) == [
        ("invoice_date", None, 0),
        ("invoice_date", "700001", 2),
        ("stock_detail", "B", 3),
    ]


def test_late_line_merges_two_visit_sessions(lake):
    def make_lines_at(*minutes: float) -> list[dict]:
        return [
            make_line(invoice_date=minutes_after_noon(minute)) for minute in minutes
        ]

    stream_lines(
        lake,
        visits.maintain_visits,
        make_lines_at(0, 60, 200),
        make_lines_at(30, 170),
        make_lines_at(90.001, -30, 60),
    )
    assert rows(
        visits.visits_table(lake).read(), "started_at", "ended_at", "line_count"
    ) == [
        (minutes_after_noon(-30), minutes_after_noon(60), 5),
        (minutes_after_noon(90.001), minutes_after_noon(90.001), 1),
        (minutes_after_noon(170), minutes_after_noon(200), 2),
    ]
