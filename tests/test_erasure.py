"""Test customer erasure on a persisted data lake. All data is synthetic."""

import pytest

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    RECORD,
    read_files,
    land,
    outage,
    record,
    rows,
    settings,
)
from tillroll.operators.records import filter_data_records
from tillroll.plans.daily import run_batches
from tillroll.plans.erasure import erase_customers, find_inactive_customers
from tillroll.plans.silver import build_silver
from tillroll.sources.storage import Storage

LOOKALIKE_FIELDS = {"invoice_number": "101", "detail": '"101,""101"",101"'}
CUSTOMER_ID_VARIANTS = ("101", " 101 ", '"101.0"', "+0101")


@pytest.fixture
def built(spark, landing, lake):
    land(
        landing,
        DAY_1,
        *(
            record(customer_id=raw_id, **LOOKALIKE_FIELDS)
            for raw_id in CUSTOMER_ID_VARIANTS
        ),
        *(
            record(customer_id=raw_id, country="Spain")
            for raw_id in ("101", "102", "1010")
        ),
        record(customer_id=""),
    )
    land(landing, DAY_2, "101", "102,Spain", header="customer_id,country")
    land(landing, DAY_3, record(customer_id="7"))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        run_batches(landing, lake, [DAY_1, DAY_2, DAY_3])
    return lake


def test_interrupted_erasure_loses_no_data_and_completes_on_rerun(
    spark, landing, built
):
    def read_unaffected_files() -> dict:
        files = read_files(built.root).items()
        day_3_files = {path: data for path, data in files if str(DAY_3) in str(path)}
        return day_3_files | read_files(landing.path)

    customer_ids_df = spark.range(101, 103).toDF("customer_id")
    files_before = read_unaffected_files()
    sales_before = rows(built.sales.read().drop("customer_id"))
    with outage(
        Storage, "move_over", lambda _storage, source, _target: "file_no=2" in source
    ):
        erase_customers(built, customer_ids_df)
    assert rows(built.sales.read().drop("customer_id")) == sales_before
    erase_customers(built, customer_ids_df)

    assert (
        read_unaffected_files() == files_before
        and rows(built.sales.read().drop("customer_id")) == sales_before
    )
    assert rows(
        filter_data_records(built.bronze.read([DAY_1, DAY_2])), "raw_line"
    ) == sorted(
        [
            *[record(customer_id="", **LOOKALIKE_FIELDS)] * len(CUSTOMER_ID_VARIANTS),
            *(
                record(customer_id=raw_id, country="Spain")
                for raw_id in ("", "", "1010")
            ),
            *(record(customer_id=""), "", ",Spain"),
        ]
    )
    assert rows(built.customers.read([DAY_1]), "customer_id", "country") == [
        (None, "France"),
        (None, "Spain"),
        (1010, "Spain"),
    ]
    files_after_erasure = read_files(built.root)
    erase_customers(built, customer_ids_df)
    assert read_files(built.root) == files_after_erasure

    silver_rows = rows(built.silver.read())
    build_silver(built, built.bronze.partitions())
    assert rows(built.silver.read()) == silver_rows
    assert rows(built.sales.read(), "customer_id") == [None] * 9 + [7, 1010]


def test_inactivity_is_measured_from_latest_batch_even_if_empty(landing, lake):
    land(landing, DAY_1, RECORD, record(customer_id="102"), record(customer_id=""))
    land(landing, DAY_2, RECORD)
    land(landing, DAY_3)
    run_batches(landing, lake, [DAY_1, DAY_2, DAY_3])
    assert rows(find_inactive_customers(lake, days=1)) == [102]
