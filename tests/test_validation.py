"""Tests for bulk loads, quarantine and validated publishing, using synthetic invalid records."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import DAY_1, DAY_2, HEADER, RECORD, read_files, land, record, rows
from tillroll.cluster import create_small_df
from tillroll.errors import ReconciliationError, TableConflictError
from tillroll.operators.records import filter_data_records
from tillroll.plans import screening
from tillroll.plans.bulk_load import (
    PURCHASE_TABLE,
    create_purchase_table,
    load_exports,
    typed_bulk_load,
)
from tillroll.sources.archive import UploadArchive
from tillroll.sources.landing import format_upload_name
from tillroll.sources.partitioned_table import PartitionedTable
from tillroll.sources.tables import UPLOAD_SCHEMA

BAD_RECORDS = {
    "field_count": RECORD + ",",
    "invoice_number": record(invoice_number="12345678901", quantity="many"),
    "invoice_date": record(invoice_date="2023-02-29 10:00:00"),
    "unit_price": record(unit_price="100000"),
    "customer_id": record(customer_id="17850.0"),
}


def test_invalid_record_rejects_only_its_own_file(spark, tmp_path, tiny_splits):
    coercible_record = record(
        stock_code="00123", invoice_date="1/7/2024 8:26", unit_price="1.2345"
    )
    files = {
        f"{fault}.csv": [*[RECORD] * 150, raw_line]
        for fault, raw_line in BAD_RECORDS.items()
    }
    files |= {
        "good + 100%.csv": [coercible_record, "  "] * 150,
        "only a header.csv": [],
    }
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, lines in files.items():
        (export_dir / name).write_text("\n".join(["whatever it says", *lines]))

    create_purchase_table(spark, str(tmp_path / "table"), "shop.purchases")
    rejected_df = load_exports(spark, str(export_dir), "shop.purchases")

    expected = [
        (f"{fault}.csv", 1, fault, raw_line) for fault, raw_line in BAD_RECORDS.items()
    ]
    assert rows(rejected_df) == sorted(expected)
    loaded_rows = rows(
        spark.table("shop.purchases"), "stock_code", "invoice_date", "unit_price"
    )
    assert (
        loaded_rows == [("00123", datetime(2024, 1, 7, 8, 26), Decimal("1.235"))] * 150
    )
    column_types = dict(
        rows(spark.sql("DESCRIBE shop.purchases"), "col_name", "data_type")
    )
    assert (column_types["invoice_number"], column_types["detail"]) == (
        "varchar(10)",
        "varchar(1000)",
    )


def test_load_after_trial_run_writes_each_file_once_to_target_location(
    spark, tmp_path, sample_data
):
    export_dir = tmp_path / "exports"
    table_dir = tmp_path / "real 100% table"
    export_dir.mkdir()
    (export_dir / "first.csv").write_text(f"{HEADER}\n{RECORD}\n")
    typed_bulk_load(spark, str(sample_data / "sf0.001"))
    try:
        with pytest.raises(TableConflictError, match="trial"):
            load_exports(spark, str(export_dir))
        create_purchase_table(spark, str(table_dir))
        assert rows(load_exports(spark, str(export_dir))) == []

        (export_dir / "second.csv").write_text(f"{HEADER}\n{RECORD}\n")
        create_purchase_table(spark, f"{table_dir}/")
        rejected_df = load_exports(spark, str(export_dir))
        assert rows(rejected_df, "export_name", "fault") == [
            ("first.csv", "already_loaded")
        ]
        with pytest.raises(TableConflictError, match="is stored in"):
            typed_bulk_load(spark, str(sample_data / "sf0.001"))
        assert (
            spark.table(PURCHASE_TABLE).count()
            == spark.read.parquet(str(table_dir)).count()
            == 2
        )
    finally:
        spark.sql(f"DROP TABLE {PURCHASE_TABLE}")


def test_records_are_accepted_or_quarantined_and_rerun_overwrites_both(landing, lake):
    land(landing, DAY_1, RECORD, ",,,,,,,", *BAD_RECORDS.values())
    land(landing, DAY_2, RECORD, header=HEADER.replace("country", "Country"))
    screening.screen_records(landing, lake, [DAY_1, DAY_2])
    accepted = screening.accepted_table(lake)
    quarantine = screening.quarantine_table(lake)

    assert rows(accepted.read(), "quantity") == [None, 6]
    assert dict(rows(quarantine.read(), "fault", "raw_line")) == BAD_RECORDS | {
        "header": RECORD
    }

    land(landing, DAY_1, record(quantity="9"))
    screening.screen_records(landing, lake, [DAY_1])
    assert rows(accepted.read(), "quantity") == [9]
    assert rows(quarantine.read(), "fault") == ["header"]


def test_reconciliation_fails_when_write_drops_records(landing, lake, monkeypatch):
    original_replace = PartitionedTable.replace

    def drop_rows_and_replace(table, df, partitions, **options):
        original_replace(table, df.filter("quantity != 9"), partitions, **options)

    monkeypatch.setattr(PartitionedTable, "replace", drop_rows_and_replace)
    land(landing, DAY_1, RECORD, record(quantity="9"))
    with pytest.raises(ReconciliationError, match="read 2, accepted 1"):
        screening.screen_records(landing, lake, [DAY_1])


def test_partition_keeps_latest_valid_upload(spark, lake):
    def publish(upload_id: int, *lines: str) -> None:
        upload_row = (
            upload_id,
            format_upload_name(DAY_1),
            datetime(2024, 2, upload_id),
            HEADER,
        )
        line_rows = [
            (line_id, upload_id, raw_line) for line_id, raw_line in enumerate(lines)
        ]
        schema = {"line_id": "bigint", "upload_id": "bigint", "raw_line": "string"}
        uploads_df = create_small_df(spark, [upload_row], UPLOAD_SCHEMA)
        screening.publish_valid_uploads(
            lake, UploadArchive(uploads_df, create_small_df(spark, line_rows, schema))
        )

    def read_published_files() -> dict:
        return read_files(lake.path("silver")) | read_files(lake.path("gold"))

    publish(2, record(quantity="2"))
    expected_files = read_published_files()
    publish(3, RECORD, BAD_RECORDS["unit_price"])
    publish(1, record(quantity="1"))

    assert read_published_files() == expected_files
    assert rows(lake.sales.read(), "quantity") == [2]
    assert filter_data_records(screening.uploads_table(lake).read([3])).count() == 2
    validation_results = rows(
        screening.validation_results_table(lake).read(), "upload_id", "fault"
    )
    assert validation_results == [(1, None), (2, None), (3, "unit_price")]

    publish(4)
    assert rows(lake.sales.read()) == []
    assert rows(screening.get_publication_state(lake)) == [(DAY_1, 4, 1)]
