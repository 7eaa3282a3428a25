"""Boundary tests for the audits, using small synthetic inputs and hand-computed results."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    RECORD,
    make_lines_df,
    land,
    make_line,
    record,
    make_resends_df,
    rows,
)
from tillroll.cluster import create_small_df
from tillroll.plans.bulk_load import bulk_load_report
from tillroll.quality import (
    checks,
    numbering,
    profile,
    reconciliation,
    schema_drift,
    timeliness,
)
from tillroll.sources.archive import UploadArchive
from tillroll.sources.landing import format_upload_name
from tillroll.sources.tables import UPLOAD_SCHEMA


def make_archive(spark, *uploads: tuple[str, int, list[str]]) -> UploadArchive:
    """Build an archive from (file name, January arrival day, lines) tuples, with IDs from 1."""
    numbered_uploads = list(enumerate(uploads, 1))
    upload_rows = [
        (n, name, datetime(2024, 1, day, 23), HEADER)
        for n, (name, day, _) in numbered_uploads
    ]
    line_rows = [(n, text) for n, (*_, lines) in numbered_uploads for text in lines]
    schema = {"line_id": "bigint", "upload_id": "bigint", "raw_line": "string"}
    lines_df = create_small_df(
        spark, [(line_id, *row) for line_id, row in enumerate(line_rows)], schema
    )
    return UploadArchive(create_small_df(spark, upload_rows, UPLOAD_SCHEMA), lines_df)


def test_dry_run_reports_first_error_of_first_invalid_line(spark, tmp_path):
    lines = [
        (9, "bad", "1,2"),
        (1, "bad", "any header"),
        (2, "bad", record(country="é" * 20)),
        (3, "bad", "  "),
        (4, "bad", record(stock_code="x" * 21, quantity="many")),
        (5, "bad", HEADER),
        (6, "empty", "1,2"),
    ]
    schema = {"line_id": "bigint", "export_name": "string", "raw_line": "string"}
    create_small_df(spark, lines, schema).write.parquet(
        str(tmp_path / "export_lines.parquet")
    )
    assert rows(bulk_load_report(spark, str(tmp_path))) == [
        ("bad", 4, 3, 4, "stock_code", False),
        ("empty", 0, 0, None, None, True),
    ]


def test_infers_narrowest_type_that_fits_each_column(landing):
    columns = {
        "": ("007", "2147483647", "int"),
        "wide": ("1", "2147483648", "bigint"),
        "point": ("1", "2.0", "double"),
        "time": ("2024-03-10 02:30:00", "", "timestamp"),
        "unreal": ("2023-02-29 10:00:00", "", "string"),
        "month first": ("1/7/2024 8:26", "", "string"),
        "mixed": ("1", "2024-01-07 08:26:00", "string"),
        "empty": ("", '""', "string"),
    }
    *lines, expected_types = zip(*columns.values())
    land(landing, DAY_1, " ", *map(",".join, lines), header=",".join(columns))
    land(landing, DAY_2, "1", "repeated", header="repeated")
    result_df = schema_drift.infer_columns(landing, [DAY_1, DAY_2])
    assert rows(result_df) == [
        *(
            (DAY_1, i, name or "_c0", expected_types[i])
            for i, name in enumerate(columns)
        ),
        (DAY_2, 0, "repeated", "string"),
    ]


def test_highest_upload_id_is_current_when_arrival_times_tie(spark):
    file_name = format_upload_name(DAY_1)
    archive = make_archive(
        spark,
        (file_name, 31, ["a", "a", "A", " ", "\t"]),
        (file_name, 31, []),
        (file_name, 29, ["a"]),
        (file_name.upper(), 31, ["a"]),
    )
    assert rows(timeliness.audit_uploads(archive).drop("file_name")) == [
        (1, DAY_1, "superseded", 4, 3, 1),
        (2, DAY_1, "current", 0, 0, 1),
        (3, DAY_1, "superseded", 1, 1, -1),
        (4, None, "stray", 1, 1, None),
    ]


def test_upload_comparison_counts_value_changes_and_ignores_formatting(spark):
    file_name = format_upload_name(DAY_1)
    reformatted = record(customer_id="101.0", invoice_date="1/7/2024 8:26")
    archive = make_archive(
        spark,
        (file_name, 29, [RECORD, RECORD]),
        (file_name, 30, [reformatted, record(quantity="7")]),
        (file_name, 31, []),
        (format_upload_name(DAY_2), 31, [RECORD]),
    )
    assert rows(reconciliation.compare_uploads(archive)) == [
        (2, DAY_1, 1, 1, 1, Decimal("2.55")),
        (3, DAY_1, 2, 0, 2, Decimal("-33.15")),
    ]


def test_delays_use_calendar_days_and_shares_exclude_null_dates(spark):
    midnight = datetime(2024, 1, 30)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        None,
        midnight + timedelta(1),
        midnight,
        midnight,
        midnight - microsecond,
    ]
    result_df = timeliness.delivery_delays(
        make_lines_df(spark, [make_line(invoice_date=ts) for ts in timestamps])
    )
    assert rows(result_df) == [
        (None, 1, 2.5, None),
        (-1, 1, 2.5, 0.25),
        (0, 2, 5, 0.75),
        (1, 1, 2.5, 1),
    ]


def test_exactly_twice_or_half_the_median_volume_raises_no_alert(spark):
    weekly_sizes = enumerate([4, 8, 3, 9, 2, 0, 5])
    lines = [
        make_line(batch_date=DAY_1 + timedelta(weeks=n))
        for n, size in weekly_sizes
        for _ in range(size)
    ]
    actual = rows(timeliness.volume_alerts(make_lines_df(spark, lines)))
    assert len(actual) == 43
    assert [row[1:] for row in actual[::7]] == [
        (4, None, "ok"),
        (8, 4, "ok"),
        (3, 6, "ok"),
        (9, 4, "high"),
        (2, 6, "low"),
        (0, 5.5, "missing"),
        (5, 2.5, "ok"),
    ]


def test_profile_distinguishes_empty_from_null_and_uses_numeric_ordering(spark):
    details = ["", "", "\N{GRINNING FACE}é", None]
    quantities = [9, 10, -1, None]
    lines = [
        make_line(detail=d, quantity=q, country=None)
        for d, q in zip(details, quantities)
    ]
    stats = {
        row[0]: row[1:]
        for row in rows(profile.profile_columns(make_lines_df(spark, lines)))
    }
    assert len(stats) == 8
    assert stats["detail"] == (1, 2, 2, "", "\N{GRINNING FACE}é", 2)
    assert stats["quantity"] == (1, 3, 1, "-1", "10", None)
    assert stats["country"] == (4, 0, 0, None, None, None)
    assert stats["unit_price"] == (0, 1, 4, "2.500", "2.500", None)
    assert stats["invoice_date"][3] == "2024-01-30 08:00:00.000000"


def test_edit_distance_two_is_typo_and_three_is_different(spark):
    details = [
        "BLUE MUG",
        "BLUE MUG",
        "blue  mug ",
        "blue  mug ",
        "BLUE JUGS",
        "GLUE JUGS",
        None,
    ]
    lines = [
        make_line(detail=detail, stock_code=code)
        for detail in details
        for code in ("A", None)
    ]
    assert rows(checks.triage_details(make_lines_df(spark, [*lines, make_line()]))) == [
        ("A", "BLUE JUGS", "BLUE MUG", 1, "typo"),
        ("A", "GLUE JUGS", "BLUE MUG", 1, "different"),
        ("A", "blue  mug ", "BLUE MUG", 2, "format"),
    ]


def test_resend_comparison_uses_latest_resend_and_counts_duplicates(spark):
    guest_line = make_line(customer_id=None, quantity=None)
    original_df = make_lines_df(
        spark,
        [
            guest_line,
            make_line(),
            make_line(),
            make_line(quantity=2),
            make_line(batch_date=DAY_2),
        ],
    )
    latest_resend = [
        guest_line,
        make_line(),
        make_line(quantity=3),
        make_line(batch_date=DAY_3),
    ]
    result_df = reconciliation.compare_resends(
        original_df, make_resends_df(spark, [make_line(quantity=9)], latest_resend)
    )
    assert rows(result_df, "batch_date", "quantity", "old_count", "new_count") == [
        (DAY_1, 1, 2, 1),
        (DAY_1, 2, 1, 0),
        (DAY_1, 3, 0, 1),
        (DAY_3, 1, 0, 1),
    ]


def test_null_join_key_drops_sale_and_null_attribute_causes_fan_out(spark):
    lines = [
        make_line(),
        make_line(invoice_date=None, country=None),
        make_line(customer_id=None),
    ]
    lines += [make_line(invoice_number="2", customer_id=2), make_line(batch_date=DAY_2)]
    result_df = reconciliation.audit_star_joins(make_lines_df(spark, lines))
    assert rows(result_df) == [(DAY_1, 4, 9, 1, 2, 1, 1), (DAY_2, 1, 1, 0, 0, 0, 0)]


def test_floating_point_rounds_some_halves_down_and_others_up(spark):
    lines = [
        make_line(quantity=3, unit_price=Decimal("0.075")),
        make_line(unit_price=Decimal("1.005")),
    ]
    lines.append(make_line(quantity=None, batch_date=DAY_2))
    assert rows(reconciliation.compare_line_totals(make_lines_df(spark, lines))) == [
        (DAY_1, 2, 1, Decimal("1.24"), Decimal("1.23")),
        (DAY_2, 0, 0, 0, 0),
    ]


def test_numbering_gaps_count_credit_notes_and_ignore_other_prefixes(spark):
    arrivals = [
        ("8", DAY_1),
        ("C9", DAY_2),
        ("11", DAY_3),
        ("11", DAY_1),
        ("15", DAY_3),
    ]
    arrivals += [("A12", DAY_1), (None, DAY_1)]
    lines = [
        make_line(invoice_number=number, batch_date=day) for number, day in arrivals
    ]
    result_df = numbering.numbering_gaps(make_lines_df(spark, lines))
    assert rows(result_df) == [(10, 10, 1, DAY_2, DAY_1), (12, 14, 3, DAY_1, DAY_3)]
