"""Tests for column expressions. Malformed inputs are synthetic."""

import csv
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, rows, settings
from tillroll.cluster import create_small_df
from tillroll.functions import dates, values
from tillroll.functions.csv_fields import (
    header_line,
    parse_header,
    join_fields,
    split_fields,
)
from tillroll.functions.keys import content_digest
from tillroll.functions.money import line_total
from tillroll.sources.landing import batch_date_of, parse_upload_name


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def test_split_fields_matches_stdlib_csv_on_short_lines(spark):
    lines = generate_all_strings('",a \\$', 5) + generate_all_strings('",é', 8)
    assert evaluate(spark, split_fields, lines) == [
        next(csv.reader([text])) for text in lines
    ]


def test_split_fields_preserves_long_quoted_field(spark):
    (fields,) = evaluate(spark, split_fields, ['1,"' + 'a,""' * 200_000 + '",2'])
    assert fields == ["1", 'a,"' * 200_000, "2"]


def test_join_and_split_fields_round_trip(spark):
    texts = ["", *generate_all_strings('",a ', 4)]
    actual = evaluate(spark, lambda col: split_fields(join_fields([col, col])), texts)
    assert actual == [[text, text] for text in texts]


def test_join_fields_quotes_only_when_needed(spark):
    expected = {
        None: "",
        "": '""',
        " a\\": " a\\",
        "a\n": '"a\n"',
        "\ra": '"\ra"',
        '7"': '"7"""',
    }
    assert evaluate(spark, lambda col: join_fields([col]), expected) == list(
        expected.values()
    )


def test_header_names_round_trip():
    names = ["", "a,b", 'say "no"', " padded "]
    assert parse_header(header_line(names)) == names
    assert parse_header("") == []


PARSER_CASES = {
    "whole number": (
        values.whole_number,
        {" +3 ": 3, "007": 7, "-2147483648": -(2**31)},
        [
            "2147483648",
            "3.0",
            "\t3",
            "1e3",
            "3\n",
            "\N{ARABIC-INDIC DIGIT THREE}",
            " ",
            None,
        ],
    ),
    "loose whole number": (
        partial(values.whole_number, loose=True),
        {"20417.0": 20417, "-1.0 ": -1},
        ["1.5", "1.00", "1.", ".0"],
    ),
    "price": (
        values.price,
        {
            "1.2345": Decimal("1.235"),
            "-0.0005": Decimal("-0.001"),
            ".5": Decimal("0.5"),
            "5.": 5,
        },
        ["100000", "99999.9995", "1,25", "1e2", "NaN", "."],
    ),
    "local time": (
        values.local_time,
        {
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
            " 2024-01-07 08:26:00.000001": datetime(2024, 1, 7, 8, 26, 0, 1),
            "1/7/2024 8:26": datetime(2024, 1, 7, 8, 26),
        },
        ["2023-02-29 10:00:00", "13/1/2024 8:26", "2024-01-07", "2024-01-07 24:00:00"],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", PARSER_CASES)
def test_parsers_accept_only_supported_formats(spark, kind, ansi):
    parser, valid_cases, invalid_inputs = PARSER_CASES[kind]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parser, expected) == list(expected.values())


def test_line_total_rounds_half_away_from_zero_using_price_type(spark):
    lines = [
        (3, Decimal("0.075")),
        (1, Decimal("1.005")),
        (-1, Decimal("0.125")),
        (None, 1),
    ]
    lines_df = create_small_df(
        spark, lines, {"quantity": "int", "unit_price": "decimal(8,3)"}
    )
    total_as_double = line_total(unit_price=F.col("unit_price").cast("double"))

    assert rows(lines_df, line_total(), total_as_double) == [
        (None, None),
        (Decimal("-0.13"), -0.13),
        (Decimal("0.23"), 0.22),
        (Decimal("1.01"), 1.01),
    ]


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (dates.day_of_week, 1),
        (dates.hour_start, datetime(2024, 3, 10, 2)),
        (dates.week_start, date(2024, 3, 4)),
        (dates.month_start, date(2024, 3, 1)),
    ],
)
def test_timestamp_in_session_dst_gap_is_not_shifted(spark, part, expected):
    timestamps = [datetime(2024, 3, 10, 2, 30), None]
    assert evaluate(spark, part, timestamps, "timestamp_ntz") == [expected, None]


def test_content_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    texts = [None, "", "a", "aa", "|", "a|b:1:a", "b:0:"]
    pairs_df = create_small_df(
        spark, product(texts, texts), {"a": "string", "b": "string"}
    )
    assert len(set(rows(pairs_df, content_digest(pairs_df.schema)))) == len(texts) ** 2


def test_daily_upload_name_requires_exact_pattern_and_valid_date(spark):
    dates_by_name = {
        "user_purchase1000_29022024.csv": date(2024, 2, 29),
        "user_purchase1000_29022023.csv": None,
        "user_purchase1000_20240229.csv": None,
        "user_purchase1000_29022024.CSV": None,
        "user_purchase1000_29022024.csv.tmp": None,
        "user_purchase1000_29022024.csv\n": None,
        "old_user_purchase1000_29022024.csv": None,
    }
    assert [parse_upload_name(name) for name in dates_by_name] == list(
        dates_by_name.values()
    )
    assert evaluate(spark, batch_date_of, dates_by_name) == list(dates_by_name.values())
