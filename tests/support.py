"""Helpers for building small test inputs and comparing results."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.cluster import create_small_df
from tillroll.schema import DELIVERED_LINE_SCHEMA, PURCHASE_SCHEMA
from tillroll.sources.landing import format_upload_name

TABLES = (
    "user_purchase",
    "purchase_resends",
    "landing_files",
    "landing_lines",
    "export_lines",
)
HEADER = ",".join(PURCHASE_SCHEMA)
RECORD = "700001,10001A,BLUE MUG,6,2024-01-07 08:26:00,2.55,101,France"
DAY_1 = date(2024, 1, 30)
DAY_2 = date(2024, 1, 31)
DAY_3 = date(2024, 2, 1)


def make_line(**overrides) -> dict:
    """Build a delivered purchase line from default values and the given overrides."""
    defaults = {
        "invoice_number": "700001",
        "stock_code": "10001A",
        "detail": "BLUE MUG",
        "quantity": 1,
        "invoice_date": datetime(2024, 1, 30, 8, 0),
        "unit_price": Decimal("2.500"),
        "customer_id": 101,
        "country": "France",
        "batch_date": DAY_1,
    }
    return defaults | overrides


def make_lines_df(spark, lines):
    values = ([row[name] for name in DELIVERED_LINE_SCHEMA] for row in lines)
    return create_small_df(spark, values, DELIVERED_LINE_SCHEMA)


def make_resends_df(spark, *deliveries):
    """Build a resends DataFrame from lists of lines, with ``resend_no`` starting at 1."""
    values = (
        [*(row[name] for name in DELIVERED_LINE_SCHEMA), resend_no]
        for resend_no, lines in enumerate(deliveries, 1)
        for row in lines
    )
    return create_small_df(spark, values, {**DELIVERED_LINE_SCHEMA, "resend_no": "int"})


def record(**overrides) -> str:
    """Build a CSV record in schema order from default values and the given overrides."""
    return ",".join(
        (
            dict(zip(PURCHASE_SCHEMA, RECORD.split(","), strict=True)) | overrides
        ).values()
    )


def land(landing, batch_date, *records, header=HEADER) -> Path:
    """Atomically write the file for a batch date to the landing directory."""
    path = Path(landing.path, format_upload_name(batch_date))
    temp_path = path.with_name("_draft")
    temp_path.write_text(
        "".join(f"{text}\n" for text in (header, *records)), encoding="utf-8"
    )
    return temp_path.replace(path)


def rows(result, *columns) -> list:
    """Collect a DataFrame as sorted tuples, or scalars if it has one column. Nulls sort first."""
    collected = [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in collected]


def evaluate(spark, column_fn, values, data_type: str = "string") -> list:
    """Apply a single-column function to the values and return the results in input order."""
    input_df = create_small_df(
        spark, enumerate(values), {"place": "int", "value": data_type}
    )
    results = input_df.select(
        "place", column_fn(F.col("value")).alias("result")
    ).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def random_lines(count: int, seed: int, **choices) -> list[dict]:
    """Generate purchase lines, sampling each named column from its given choices."""
    rng = random.Random(seed)
    return [
        make_line(**{name: rng.choice(values) for name, values in choices.items()})
        for _ in range(count)
    ]


def physical_plan(result) -> str:
    explain = result.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(result._jdf.queryExecution(), "formatted")


class Outage(Exception):
    """A failure injected by a test."""


@contextmanager
def outage(target, method_name: str, should_fail):
    """Inject and expect an ``Outage`` on the first call whose arguments satisfy ``should_fail``."""
    original = getattr(target, method_name)

    def maybe_fail(*args, **kwargs):
        if should_fail(*args):
            raise Outage
        return original(*args, **kwargs)

    with mock.patch.object(target, method_name, maybe_fail), pytest.raises(Outage):
        yield


def read_files(directory) -> dict:
    """Recursively read all files in a directory into a mapping of path to bytes."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and unordered rows (floats to nine digits)."""
    assert actual.column_names == expected.column_names
    for actual_type, expected_type in zip(
        actual.schema.types, expected.schema.types, strict=True
    ):
        assert getattr(actual_type, "value_type", actual_type) == getattr(
            expected_type, "value_type", expected_type
        )
    actual_rows = _multiset(actual)
    expected_rows = _multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (list(unexpected)[:5], list(missing)[:5])


def _multiset(table: pa.Table) -> Counter:
    def normalize(value):
        if isinstance(value, float):
            return round(float(f"{value:.9g}"), 9)
        return tuple(value) if isinstance(value, list) else value

    columns = (map(normalize, column.to_pylist()) for column in table.columns)
    return Counter(zip(*columns, strict=True))
