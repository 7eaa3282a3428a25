"""Unified history tests for all three sources, with synthetic data and hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    RECORD,
    make_lines_df,
    make_line,
    record,
    make_resends_df,
    rows,
)
from tillroll.cluster import create_small_df
from tillroll.plans import history
from tillroll.sources.landing import format_upload_name
from tillroll.sources.tables import UPLOAD_SCHEMA

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_file_lines_df(spark, file_key_schema: dict[str, str], lines_by_file: dict):
    """Build a DataFrame of raw lines, each with its file key and an ID sequential across files."""
    keyed_lines = [
        (key, raw_line) for key, lines in lines_by_file.items() for raw_line in lines
    ]
    schema = {"line_id": "bigint", **file_key_schema, "raw_line": "string"}
    return create_small_df(
        spark, [(line_id, *row) for line_id, row in enumerate(keyed_lines)], schema
    )


def test_history_includes_only_current_accepted_data_from_each_source(spark, tmp_path):
    exports = {
        "whole": [HEADER, RECORD, RECORD, record(customer_id="", unit_price="")],
        "refused": [HEADER, RECORD, record(quantity="many")],
    }
    uploads = [
        (1, format_upload_name(DAY_3), datetime(2024, 2, 2, 9), HEADER),
        (2, format_upload_name(DAY_3), datetime(2024, 2, 2, 8), HEADER),
        (3, "stray.csv", datetime(2024, 2, 2, 10), HEADER),
    ]
    lines_by_upload = {
        1: [
            RECORD,
            record(customer_id="102.0"),
            " ",
            record(invoice_date="soon", quantity="?"),
        ],
        2: [record(quantity="1000")],
        3: [record(quantity="1000")],
    }
    february_line = make_line(batch_date=DAY_2, invoice_date=datetime(2024, 2, 1))
    half_cent_line = make_line(unit_price=Decimal("0.005"))
    tables = {
        "export_lines": make_file_lines_df(spark, {"export_name": "string"}, exports),
        "landing_files": create_small_df(spark, uploads, UPLOAD_SCHEMA),
        "landing_lines": make_file_lines_df(
            spark, {"upload_id": "bigint"}, lines_by_upload
        ),
        "user_purchase": make_lines_df(
            spark, [make_line(batch_date=DAY_1, quantity=1000), february_line]
        ),
        "purchase_resends": make_resends_df(
            spark, [make_line(quantity=500)], [half_cent_line, half_cent_line]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    assert rows(history.unified_purchase_history(spark, str(tmp_path))) == [
        ("batch", JANUARY, 2, 1, Decimal("0.02")),
        ("batch", FEBRUARY, 1, 1, Decimal("2.50")),
        ("export", JANUARY, 3, 1, Decimal("30.60")),
        ("landing", None, 1, 1, Decimal("0.00")),
        ("landing", JANUARY, 2, 2, Decimal("30.60")),
    ]


def test_rerun_overwrites_history_and_drops_missing_sources(spark, lake):
    history.rebuild_unified_history(
        lake,
        export=make_lines_df(spark, [make_line()]),
        batch=make_lines_df(spark, [make_line()]),
    )
    history.rebuild_unified_history(
        lake, batch=make_lines_df(spark, [make_line(quantity=3)])
    )
    history_df = history.unified_table(lake).read()
    assert rows(history_df, "origin", "sale_month", "total_amount") == [
        ("batch", JANUARY, Decimal("7.50"))
    ]
