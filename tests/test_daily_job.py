"""Test the daily pipeline from landing through bronze, silver and gold. All data is synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    RECORD,
    read_files,
    make_lines_df,
    land,
    make_line,
    outage,
    record,
    rows,
)
from tillroll.errors import MissingBatchError
from tillroll.operators import star
from tillroll.operators.records import filter_data_records
from tillroll.plans.backfill import backfill, get_completed_dates
from tillroll.plans.bronze import ingest, scan_batches
from tillroll.plans.daily import run_batch, run_batches
from tillroll.plans.gold import build_gold
from tillroll.plans.inferred import run_batch_inferred, write_gold_csv, write_silver_csv
from tillroll.plans.silver import publish_typed_lines
from tillroll.quality import checks
from tillroll.sources.csv_files import read_inferred
from tillroll.sources.landing import format_upload_name
from tillroll.sources.partitioned_table import PartitionedTable

INDEXED_RECORDS = """\
0,700001,10001A,BLUE MUG,6,2024-01-07 08:26:00,2.550,101,United Kingdom
1,700001,10001A,BLUE MUG,6,2024-01-07 08:26:00,2.550,101,United Kingdom
2,700001,10002,"FRAME, OAK",3,2024-01-07 08:27:00,0.075,101,United Kingdom
3,700002,10001A,blue mug,1,2024-01-08 23:59:00,1.005,102,France
4,700002,10002,,2,2024-01-09 00:01:00,4.000,102,France
5,C700003,10003,TIN BOX,-1,2024-01-13 12:00:00,0.125,102,Belgium
6,700004,10004,,5,2024-01-10 09:00:00,0.000,,United Kingdom
7,700005,00123,RIBBON,,2024-01-11 09:00:00,1.250,,France
8,700006,10003,TIN BOX,2,,1.500,103,Spain
""".splitlines()


def read_partition_files(lake, batch_date) -> dict:
    files = read_files(lake.root)
    return {path: data for path, data in files.items() if f"={batch_date}" in str(path)}


def test_daily_batch_matches_hand_computed_results(spark, landing, lake):
    land(landing, DAY_1, *INDEXED_RECORDS, header="," + HEADER)
    landing_snapshot = read_files(landing.path)
    run_batch(spark, landing.path, lake.root, DAY_1)

    assert read_files(landing.path) == landing_snapshot
    assert rows(filter_data_records(lake.bronze.read()), "raw_line") == INDEXED_RECORDS
    silver_df = lake.silver.read()
    _, totals, weekdays = zip(
        *rows(silver_df, "row_index", "total_amount", "day_of_week")
    )
    assert (
        " ".join(map(str, totals)) == "15.30 15.30 0.23 1.01 8.00 -0.13 0.00 None 3.00"
    )
    assert weekdays == (1, 1, 1, 2, 3, 7, 4, 5, None)
    assert len(set(rows(lake.sales.read(), "id"))) == 9
    assert [table.read().count() for table in lake.gold.values()] == [9, 8, 6]
    assert dict(rows(checks.invoices_with_several_times(silver_df))) == {
        "700001": 2,
        "700002": 2,
        "700006": 0,
    }
    assert rows(checks.invoices_on_several_days(silver_df), "invoice_number") == [
        "700002",
        "700006",
    ]
    assert rows(checks.codes_with_several_details(silver_df)) == [
        ("10001A", 2),
        ("10004", 0),
    ]


def test_inferred_batch_writes_floating_point_csv_and_rerun_overwrites_it(
    spark, landing, lake
):
    land(landing, DAY_1, RECORD)
    run_batch_inferred(spark, landing.path, lake.root, DAY_1)
    land(
        landing,
        DAY_1,
        *(f"{text},web" for text in INDEXED_RECORDS),
        header=f",{HEADER},channel",
    )
    run_batch_inferred(spark, landing.path, lake.root, DAY_1, single_file=True)

    silver_df = read_inferred(
        spark, lake.path(f"silver/csv/{format_upload_name(DAY_1)}")
    )
    assert (
        ",".join(silver_df.columns) == f"_c0,{HEADER},channel,total_amount,day_of_week"
    )
    assert rows(silver_df.filter("_c0 IN (2, 3)"), "total_amount") == [0.22, 1.01]
    row_counts_by_header = {}
    for table in lake.gold:
        (path,) = Path(lake.path(f"gold/csv/{table}_30012024.csv")).glob("part*")
        header, *lines = path.read_text().splitlines()
        row_counts_by_header[header] = len(lines)
    assert row_counts_by_header == {
        "id,invoice_number,stock_code,detail,quantity,unit_price,customer_id"
        ",channel,total_amount": 9,
        "invoice_number,invoice_date,day_of_week": 8,
        "customer_id,country": 6,
    }


def test_inferred_silver_reads_bronze_parses_numbers_strictly_and_preserves_timestamps(
    landing, lake
):
    # The first timestamp falls in the test time zone's daylight saving gap.
    timestamps = ["2024-03-10 02:30:00", "2024-03-10 03:30:00", "2024-03-10 04:30:00"]
    quantity_price_pairs = [
        ("5d", "2.55"),
        ("0x1p3", "2.55"),
        ("2", "2.5f"),
        ("1e2", " .5 "),
    ]
    lines = (
        record(quantity=quantity, unit_price=price, invoice_date=timestamps[i % 3])
        for i, (quantity, price) in enumerate(quantity_price_pairs)
    )
    land(landing, DAY_1, *lines)
    ingest(landing, lake, [DAY_1])
    land(landing, DAY_1, "overwritten since")

    silver_df = write_silver_csv(lake, [DAY_1])[DAY_1]
    assert rows(silver_df, "total_amount") == [None, None, None, 50.0]
    assert rows(silver_df, "quantity", "unit_price") == sorted(quantity_price_pairs)
    invoices_df = write_gold_csv(lake, DAY_1, silver_df)["invoices"]
    assert list(map(str, rows(invoices_df, "invoice_date"))) == timestamps


def test_inferred_silver_supports_backslash_escape_option(spark, landing, lake):
    land(landing, DAY_1, record(stock_code=r"A\\B", detail=r'"7\" FRAME, \x OAK\\"'))
    run_batch_inferred(spark, landing.path, lake.root, DAY_1, escape="\\")
    silver_df = read_inferred(
        spark, lake.path(f"silver/csv/{format_upload_name(DAY_1)}")
    )
    assert rows(silver_df, "stock_code", "detail", "quantity") == [
        (r"A\\B", '7" FRAME, \\x OAK\\', 6)
    ]


def test_rerun_overwrites_only_its_own_partitions_in_every_layer(spark, landing, lake):
    for day in (DAY_1, DAY_2, DAY_3):
        land(landing, day, RECORD, RECORD)
    run_batches(landing, lake, [DAY_1, DAY_2, DAY_3])
    day_1_snapshot = read_partition_files(lake, DAY_1)

    land(landing, DAY_2, record(invoice_number="2", customer_id="2"))
    land(landing, DAY_3)
    run_batches(landing, lake, [DAY_2, DAY_3])

    assert read_partition_files(lake, DAY_1) == day_1_snapshot
    assert rows(filter_data_records(lake.bronze.read()), "batch_date") == [
        DAY_1,
        DAY_1,
        DAY_2,
    ]
    for table in (lake.silver, lake.sales, lake.customers):
        assert rows(table.read([DAY_2, DAY_3]), "customer_id") == [2]
    assert rows(lake.invoices.read([DAY_2, DAY_3]), "invoice_number") == ["2"]


@pytest.mark.parametrize("job", [run_batch, run_batch_inferred])
def test_missing_batch_file_raises_and_writes_nothing(spark, landing, lake, job):
    land(landing, DAY_1, RECORD)
    with pytest.raises(MissingBatchError, match=str(DAY_2)):
        job(spark, landing.path, lake.root, DAY_2)
    assert not Path(lake.root).exists()


def test_columns_resolve_by_each_batch_header_and_only_sales_keeps_extras(
    landing, lake
):
    def reverse_fields(text: str) -> str:
        return ",".join(reversed(text.split(",")))

    land(landing, DAY_1, f"5,{RECORD},web", header=f",{HEADER},channel")
    land(landing, DAY_2, reverse_fields(RECORD), header=reverse_fields(HEADER))
    run_batches(landing, lake, [DAY_1, DAY_2])

    assert len(set(rows(lake.silver.read(), *HEADER.split(",")))) == 1
    sales_df = lake.sales.read()
    assert rows(sales_df, "batch_date", "extras") == [
        (DAY_1, {"channel": "web"}),
        (DAY_2, None),
    ]
    for name, table in lake.gold.items():
        stored_columns = lake.spark.read.parquet(table.path).columns
        assert "row_index" not in stored_columns
        assert ("extras" in stored_columns) == (name == "sales")


def test_scan_handles_byte_order_mark_and_crlf(landing):
    text = f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n{RECORD}\r\n\r\n{RECORD}"
    Path(landing.path, format_upload_name(DAY_1)).write_bytes(text.encode())
    assert rows(scan_batches(landing, DAY_1)) == [(DAY_1, *RECORD.split(","))] * 2


def test_scan_reads_only_the_requested_batch_file(landing):
    paths = {day: land(landing, day, RECORD) for day in (DAY_3, DAY_1, DAY_2)}
    Path(landing.path, "user_purchase1000_31022024.csv").touch()

    assert landing.batch_dates() == [DAY_1, DAY_2, DAY_3]
    input_files = scan_batches(landing, DAY_3).inputFiles()
    assert [Path(path).name for path in input_files] == [paths[DAY_3].name]


def test_only_first_header_is_dropped_across_input_splits(landing, lake, tiny_splits):
    lines = [HEADER if i % 7 == 0 else record(quantity=str(i)) for i in range(300)]
    land(landing, DAY_1, *lines)
    ingest(landing, lake, [DAY_1])

    assert len(lake.bronze.read().inputFiles()) > 3
    assert rows(filter_data_records(lake.bronze.read()), "raw_line") == sorted(lines)


def test_gold_rejects_unenriched_lines(spark):
    with pytest.raises(ValueError, match="total_amount, day_of_week"):
        star.build_star_schema(make_lines_df(spark, [make_line()]))


def test_rerun_after_partial_failure_completes_all_gold_tables(spark, lake):
    publish_typed_lines(lake, make_lines_df(spark, [make_line(), make_line()]))
    with outage(PartitionedTable, "replace", lambda table, *_: table == lake.customers):
        build_gold(lake)
    build_gold(lake)
    assert [table.read().count() for table in lake.gold.values()] == [2, 1, 1]


def test_stable_ids_are_unchanged_by_reordering_and_new_rows(spark):
    def collect_sales(lines: list[dict], num_partitions: int) -> set[tuple]:
        silver_df = star.enrich(make_lines_df(spark, lines).repartition(num_partitions))
        return set(rows(star.sales(silver_df, "stable")))

    later_line = make_line(invoice_date=datetime(2024, 1, 30, 9))
    lines = [
        make_line(),
        make_line(),
        later_line,
        make_line(detail=None),
        make_line(detail=""),
    ]
    original_sales = collect_sales(lines, 1)
    extended_sales = collect_sales(
        [
            make_line(batch_date=DAY_2),
            make_line(),
            make_line(quantity=0),
            *reversed(lines),
        ],
        5,
    )

    assert len({sale[0] for sale in original_sales}) == 5
    assert len({sale[0] for sale in extended_sales}) == 8
    assert original_sales < extended_sales


def test_resumed_backfill_skips_completed_dates_and_reprocesses_the_rest(landing, lake):
    land(landing, DAY_1, RECORD)
    land(landing, DAY_3, RECORD, RECORD)

    def is_day_3_invoices_write(table, _df, partitions) -> bool:
        return table == lake.invoices and DAY_3 in partitions

    with outage(PartitionedTable, "replace", is_day_3_invoices_write):
        backfill(landing, lake, DAY_1, DAY_3, dates_per_step=1)
    assert get_completed_dates(lake) == [DAY_1]
    assert DAY_3 in lake.sales.partitions()
    day_1_snapshot = read_partition_files(lake, DAY_1)

    assert rows(backfill(landing, lake, DAY_1, DAY_3)) == [
        (DAY_1, "published", 1, 1, 1, 1, 1, Decimal("15.30")),
        (DAY_2, "missing", 0, 0, 0, 0, 0, 0),
        (DAY_3, "published", 2, 2, 2, 1, 1, Decimal("30.60")),
    ]
    assert read_partition_files(lake, DAY_1) == day_1_snapshot
