"""Tests for CSV I/O, gold file delivery and archive restores. Edge-case strings are synthetic."""

import csv
from decimal import Decimal
from itertools import count, product
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_tables import EDGE_CASE_VALUES
from tests.support import (
    DAY_1,
    DAY_2,
    HEADER,
    RECORD,
    assert_same_table,
    read_files,
    make_lines_df,
    land,
    make_line,
    outage,
    physical_plan,
    random_lines,
    record,
    rows,
)
from tillroll.cluster import create_small_df
from tillroll.operators import exports
from tillroll.operators.records import filter_data_records
from tillroll.plans.daily import run_batches
from tillroll.plans.delivery import deliver
from tillroll.plans.silver import export_silver
from tillroll.scratch import materialize
from tillroll.sources import headed_files
from tillroll.sources.archive import (
    UploadArchive,
    filter_daily_uploads,
    collect_in_arrival_order,
    get_latest_uploads,
    restore_exports,
)
from tillroll.sources.csv_files import (
    read_inferred,
    read_lossless,
    write_csv,
    write_lossless,
)
from tillroll.sources.export_folder import read_export_lines
from tillroll.sources.storage import Storage


@pytest.mark.parametrize("single_file", [False, True])
def test_lossless_export_overwrites_directory_and_preserves_values(
    spark, tmp_path, single_file
):
    texts = map("".join, product(['"', ",", "\\", "N", "\n", "\r", " ", ""], repeat=3))
    edge_cases = random_lines(300, 1, **EDGE_CASE_VALUES) + [
        make_line(detail=text, country=text) for text in texts
    ]
    lines_df = make_lines_df(spark, edge_cases).repartition(3)
    export_dir = tmp_path / "export"
    write_csv(spark.range(5), str(export_dir))
    write_lossless(lines_df, str(export_dir), single_file=single_file)

    assert_same_table(
        read_lossless(spark, str(export_dir), lines_df.schema).toArrow(),
        lines_df.toArrow(),
    )
    header_lines = [
        path.read_text().partition("\n")[0] for path in export_dir.glob("part*")
    ]
    assert list(csv.reader(header_lines)) == [lines_df.columns] * (
        1 if single_file else 3
    )


def test_read_inferred_infers_schema_and_supports_both_escape_characters(
    spark, tmp_path
):
    path = tmp_path / "guess.csv"
    path.write_text(
        ',code,id,at,text\n0,00123,17850.0,1/7/2024 8:26,"7"" FRAME, OAK"\n'
    )
    inferred_df = read_inferred(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "int",
        "double",
        "string",
        "string",
    ]
    assert rows(inferred_df, "_c0", "code", "text") == [(0, 123, '7" FRAME, OAK')]

    path.write_text('text\n"7\\" FRAME, OAK"\n')
    assert rows(read_inferred(spark, str(path), escape="\\")) == ['7" FRAME, OAK']


@pytest.mark.parametrize("can_splice", [False, True])
def test_delivery_writes_each_named_file_atomically(
    landing, lake, tmp_path, monkeypatch, can_splice
):
    monkeypatch.setattr(Storage, "can_splice", lambda *_: can_splice)
    delivery_dir = tmp_path / "for consumers"

    def read_delivered_csv(name: str) -> list[list[str]]:
        return list(csv.reader((delivery_dir / "gold" / name).read_text().splitlines()))

    land(
        landing,
        DAY_1,
        record(detail='" 7"" FRAME, OAK"') + ",web",
        header=HEADER + ',"a,b"',
    )
    land(landing, DAY_2)
    run_batches(landing, lake, [DAY_1, DAY_2])
    deliver(lake, [DAY_1, DAY_2], str(delivery_dir))
    initial_files = read_files(delivery_dir)

    assert len(initial_files) == 6
    assert read_delivered_csv("customers_31012024.csv") == [["customer_id", "country"]]
    header, sale = read_delivered_csv("sales_30012024.csv")
    assert header[-2:] == ["a,b", "total_amount"]
    assert sale[1:] == [
        "700001",
        "10001A",
        ' 7" FRAME, OAK',
        "6",
        "2.550",
        "101",
        "web",
        "15.30",
    ]

    land(landing, DAY_2, RECORD)
    run_batches(landing, lake, [DAY_2])
    with outage(Storage, "move_over", lambda *_: True):
        deliver(lake, [DAY_2], str(delivery_dir))
    assert read_files(delivery_dir) == initial_files

    deliver(lake, [DAY_2], str(delivery_dir))
    changed_files = {
        path.name
        for path, data in read_files(delivery_dir).items()
        if initial_files[path] != data
    }
    assert changed_files == {f"{table}_31012024.csv" for table in lake.gold}


@pytest.fixture
def shrinking_cluster(monkeypatch):
    """Simulate a cluster scaling down: each shuffle_width call returns fewer tasks, down to 1."""
    task_counts = count(8, -4)
    monkeypatch.setattr(
        headed_files, "shuffle_width", lambda _: max(next(task_counts), 1)
    )


@pytest.mark.parametrize("part_bytes", [1000, 10**12])
def test_restored_uploads_preserve_line_order(
    spark, sample_data, shrinking_cluster, part_bytes
):
    source_archive = UploadArchive.open(spark, str(sample_data / "sf0.001"))
    archive = UploadArchive(source_archive.uploads, source_archive.lines, part_bytes)
    latest_df = filter_daily_uploads(get_latest_uploads(archive.uploads))
    uploads = collect_in_arrival_order(latest_df)
    lines = rows(archive.lines)
    unpacked = archive.unpack(uploads)
    unpacked.land(uploads, announce=True)

    landing = unpacked.landing
    all_parts = list(Path(landing.path).glob("*/part*"))
    assert (len(all_parts) > len(uploads)) == (part_bytes == 1000)
    for upload in uploads:
        parts = sorted(Path(landing.path, upload.file_name).glob("part*"))
        actual = [
            text for part in parts for text in part.read_text("utf-8").split("\n")[1:-1]
        ]
        assert actual == [
            text for _, upload_id, text in lines if upload_id == upload.upload_id
        ]
    landed_df = landing.read_lines(landing.uploads(landing.batch_dates()))
    archived_df = archive.read_lines(latest_df).drop("upload_id")
    assert rows(landed_df.filter("header_of IS NULL")) == rows(
        archived_df.filter("header_of IS NULL")
    )
    assert rows(filter_data_records(landed_df)) == rows(
        filter_data_records(archived_df)
    )


@pytest.mark.parametrize("part_bytes", [100, 10**12])
def test_rejected_export_reports_first_error_for_any_part_size(
    spark, tiny_splits, part_bytes
):
    raw_lines = [
        HEADER,
        *[RECORD] * 90,
        *(record(quantity="x" * size) for size in range(1, 400)),
    ]
    schema = {"line_id": "bigint", "export_name": "string", "raw_line": "string"}
    lines_df = create_small_df(
        spark, ((n, "a.csv", text) for n, text in enumerate(raw_lines)), schema
    )
    restored_df = read_export_lines(
        spark, restore_exports(materialize(lines_df), part_bytes)
    )
    marked_df = exports.mark_records(
        materialize(exports.parse_exports(restored_df)), "part"
    )
    rejected_df = exports.find_rejected_exports(marked_df).drop("export_name")
    assert rows(rejected_df) == [(399, "quantity", record(quantity="x"))]


def test_single_files_are_written_by_separate_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Storage, "can_splice", lambda *_: False)
    lines_df = spark.range(90).selectExpr(
        "int(id % 18) AS file_no", "string(id) AS raw_line"
    )
    headers = dict.fromkeys(range(18), "n")
    paths = headed_files.write_single_files(headers, lines_df, str(tmp_path / "files"))
    assert len({Path(path).name.split("-")[1] for path in paths.values()}) == 18


@pytest.mark.parametrize("is_mounted", [False, True])
def test_single_large_file_is_written_without_shuffle(
    spark, tmp_path, monkeypatch, is_mounted
):
    plans, original_write = [], DataFrameWriter.text

    def capture_plan_and_write(writer, *args, **options):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "text", capture_plan_and_write)
    if is_mounted:
        monkeypatch.delattr(Storage, "splice")
    else:
        monkeypatch.setattr(Storage, "mounted_path", lambda *_: None)
    lines_df = spark.range(0, 5000, 1, 7).selectExpr(
        "3 AS file_no", "concat('é', id) AS raw_line"
    )
    paths = headed_files.write_single_files(
        {3: "größe"}, lines_df, str(tmp_path / "100% mine")
    )

    body = "".join(f"é{number}\n" for number in range(5000))
    assert Path(paths[3]).read_text("utf-8") == f"größe\n{body}"
    assert plans and "Exchange" not in "".join(plans)
    assert not is_mounted or list(read_files(tmp_path)) == [Path(paths[3])]


def test_overwriting_file_clears_stale_checksum(spark, tmp_path):
    for name in ("draft", "sales.csv", ".sales.csv.crc"):
        (tmp_path / name).write_text(name)
    Storage(spark, str(tmp_path)).move_over(
        str(tmp_path / "draft"), str(tmp_path / "sales.csv")
    )
    actual = {path.name: data for path, data in read_files(tmp_path).items()}
    assert actual == {"sales.csv": b"draft", ".sales.csv.crc": b""}


def test_silver_export_round_trips_with_totals_and_weekdays(spark, tmp_path):
    lines = [
        make_line(quantity=3, unit_price=Decimal("0.075"), detail=""),
        make_line(invoice_date=None),
    ]
    exported_df = export_silver(make_lines_df(spark, lines), str(tmp_path / "silver"))
    assert rows(exported_df, "detail", "total_amount", "day_of_week") == [
        ("", Decimal("0.23"), 3),
        ("BLUE MUG", Decimal("2.50"), None),
    ]
