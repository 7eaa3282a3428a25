"""Tests for star schema loads, dump loads and gold file imports. All records are synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    RECORD,
    assert_same_table,
    read_files,
    make_lines_df,
    make_line,
    outage,
    physical_plan,
    record,
    rows,
    run_sql,
    settings,
)
from tillroll.errors import MissingBatchError, ReconciliationError
from tillroll.operators import skew
from tillroll.plans import keyed_star
from tillroll.plans.bulk_load import create_purchase_table
from tillroll.plans.dump_load import load_dump
from tillroll.plans.gold_import import import_gold_files
from tillroll.sources.versioned_table import VersionedTable
from tillroll.sql_text import load_statement

SALES_HEADER = (
    "id,invoice_number,stock_code,detail,quantity,unit_price,customer_id,total_amount"
)


def test_star_join_returns_all_lines_with_one_surrogate_per_natural_key(
    spark, awkward_dir
):
    joined = keyed_star.keyed_star_load(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, load_statement("plans/enriched_lines"))
    assert_same_table(joined.drop_columns(list(keyed_star.NATURAL_KEYS)), expected)
    for key, natural_key in keyed_star.NATURAL_KEYS.items():
        counts = {
            len(joined.group_by(cols).aggregate([]))
            for cols in ([key], natural_key, [key, *natural_key])
        }
        assert len(counts) == 1 and joined[key].null_count == 0


def test_surrogate_keys_are_stable_and_dimensions_load_before_facts(spark, lake):
    def read_products() -> list:
        return rows(
            keyed_star.dimension_table(lake, "product_key").read(),
            "product_key",
            "detail",
        )

    keyed_star.load_star(
        lake, make_lines_df(spark, [make_line(detail="b"), make_line(detail=None)])
    )
    day_2_df = make_lines_df(
        spark,
        [make_line(detail=text, batch_date=DAY_2) for text in ("a", None, "b", "b")],
    )
    with outage(
        VersionedTable, "merge", lambda table, *_: table.path.endswith("products")
    ):
        keyed_star.load_star(lake, day_2_df)
    assert keyed_star.fact_table(lake).partitions() == [DAY_1]

    keyed_star.load_star(lake, day_2_df)
    keyed_star.load_star(lake, day_2_df, [DAY_1])
    assert read_products() == [(1, None), (2, "b"), (3, "a")]
    assert rows(keyed_star.read_star(lake), "product_key") == [1, 2, 2, 3]


def test_star_hot_key_detection_runs_no_joins(spark, lake, no_broadcast):
    with mock.patch.object(skew, "_is_hot_key", wraps=skew._is_hot_key) as hot_key_spy:
        keyed_star.load_star(
            lake, make_lines_df(spark, [make_line(), make_line(customer_id=None)])
        )
        assert rows(keyed_star.read_star(lake), "customer_id") == [None, 101]
    plans = [physical_plan(call.args[0]) for call in hot_key_spy.call_args_list]
    assert len(plans) == 6 and "Join" not in "".join(plans)


@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_join_broadcasts_hot_keys_and_matches_remaining_keys(spark, match_nulls):
    lookup_df = spark.range(0, 5000, 1, 1).selectExpr(
        "nullif(id, 0) AS code", "id AS product"
    )
    skewed_key_expr = "nullif(if(id < 6000, id, id % 5), 0) AS code"
    sales_df = spark.range(20_000).selectExpr("id AS sale", skewed_key_expr)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        joined_df = skew.popular_first_join(
            sales_df, lookup_df, ["code"], match_nulls=match_nulls
        )
        assert "BroadcastHashJoin LeftAnti" in physical_plan(joined_df)
        actual = rows(joined_df, "sale", "product")
    sale_product_pairs = (
        (sale, sale if sale < 6000 else sale % 5) for sale in range(20_000)
    )
    assert actual == [
        pair
        for pair in sale_product_pairs
        if pair[1] < 5000 and (match_nulls or pair[1])
    ]


@pytest.fixture
def table(spark, tmp_path) -> str:
    name = f"dumps.{tmp_path.name}"
    create_purchase_table(spark, str(tmp_path / "the table"), name)
    return name


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_load_dump_preserves_text_across_input_splits(
    spark, tmp_path, table, tiny_splits, ending
):
    texts = [
        *map("".join, product(['"', ",", "\\", "\n", "\r", " ", ""], repeat=3)),
        "NULL",
    ]
    texts += [f"\n{HEADER}\n\n{RECORD}\n" * 5] * 20 + ["\n" * 1000]
    quoted = ('"' + text.replace('"', '""') + '"' for text in texts)
    path = tmp_path / "history.csv"
    lines = ['"a\nheader"', "", *(record(detail=text) for text in ("", *quoted))]
    path.write_bytes(ending.join(lines).encode())

    assert rows(load_dump(spark, str(path), table)) == []
    assert rows(spark.table(table), "detail", "country") == [
        (text, "France") for text in (None, *sorted(texts))
    ]


@pytest.mark.parametrize(
    ("fault", "text"),
    [
        ("quotes", record(detail='"never closed')),
        ("field_count", record(detail='"a\nb",c')),
        ("country", record(country='"twenty-one\ncharacters"')),
        ("customer_id", record(customer_id="2147483648")),
    ],
)
def test_load_dump_rejects_entire_file_on_invalid_record(
    spark, tmp_path, table, fault, text
):
    path = tmp_path / "history.csv"
    path.write_text(
        "\n".join([HEADER, RECORD, text, *[RECORD] * 1100, record(detail='"a\nb"')])
    )
    assert rows(load_dump(spark, str(path), table), "fault", "raw_line") == [
        (fault, text)
    ]
    assert spark.table(table).count() == 0


def write_files(directory, **files: list[str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("".join(f"{text}\n" for text in lines))
    return str(directory)


def test_import_preserves_published_values_and_overwrites_only_requested_dates(
    lake, tmp_path
):
    source_dir = write_files(
        tmp_path / "old gold",
        sales_30012024=[
            f"{SALES_HEADER},channel",
            r'u1,007,A\B,"7\" \\, x",3,0.075,1.25E7,0.22,web',
        ],
        sales_31012024=[SALES_HEADER, "u2,8,A,,1,2.5,101,2.5"],
        invoices_30012024=[
            "invoice_date,invoice_number,day_of_week",
            "2024-03-10T02:30:00.120Z,7,1",
        ],
        customers_30012024=["customer_id,country", "101.0,France", ",", ","],
        sales_31022024=["not a date"],
    )
    files_before = read_files(source_dir)
    import_gold_files(source_dir, lake)

    assert read_files(source_dir) == files_before
    price = Decimal("0.075")
    total = Decimal("0.22")
    extras = {"channel": "web"}
    assert rows(lake.sales.read([DAY_1])) == [
        ("u1", "007", "A\\B", '7" \\, x', 3, price, 12_500_000, extras, total, DAY_1)
    ]
    assert rows(lake.invoices.read()) == [
        ("7", datetime(2024, 3, 10, 2, 30, 0, 120_000), 1, DAY_1)
    ]
    assert rows(lake.customers.read(), "customer_id") == [None, None, 101]

    write_files(
        tmp_path / "old gold",
        sales_30012024=[SALES_HEADER],
        sales_31012024=[SALES_HEADER],
    )
    import_gold_files(source_dir, lake, [DAY_1])
    assert rows(lake.sales.read(), "id") == ["u2"]
    with pytest.raises(MissingBatchError):
        import_gold_files(source_dir, lake, [DAY_3])


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("101.5,France", "cannot keep"),
        ("101", "cannot keep"),
        ("customer_id,country", "0 stored"),
    ],
)
def test_import_raises_on_data_loss(lake, tmp_path, text, message):
    source_dir = write_files(
        tmp_path / "gold", customers_30012024=["customer_id,country", text]
    )
    with pytest.raises(ReconciliationError, match=message):
        import_gold_files(source_dir, lake)


def test_import_writes_each_record_once_regardless_of_numeric_format(lake, tmp_path):
    numeric_variants = [
        "-3,2.5,7.0,-7.5",
        "-3.0,2.500,7,-7.50",
        " -3e0 ,2.50000,+7.00,-.75E1",
    ]
    sales = [SALES_HEADER, *(f"u,1,A,,{text}" for text in numeric_variants)]
    source_dir = write_files(tmp_path / "gold", sales_01022024=sales)
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        import_gold_files(source_dir, lake)

    assert [call.args[1] for call in write_spy.call_args_list] == [lake.sales.path]
    columns = ("quantity", "unit_price", "customer_id", "total_amount", "batch_date")
    assert rows(lake.sales.read(), *columns) == [(-3, 2.5, 7, -7.5, DAY_3)] * 3


@pytest.mark.parametrize(
    ("sale", "customer"),
    [
        ("1,0.0755,7,1", "8,"),
        ("1,100000,7,1", "8,"),
        ("2147483648,1,7,1", "8,"),
        ("1,1,7,1", "x,"),
    ],
)
def test_invalid_record_in_any_file_leaves_all_tables_unchanged(
    lake, tmp_path, sale, customer
):
    lake.sales.replace(make_lines_df(lake.spark, [make_line()]))
    files_before = read_files(lake.root)
    source_dir = write_files(
        tmp_path / "gold",
        sales_30012024=[SALES_HEADER, "u1,1,A,,1,1,7,1"],
        sales_31012024=[SALES_HEADER, f"u2,1,A,,{sale}"],
        customers_30012024=["customer_id,country", customer],
    )
    with pytest.raises(ReconciliationError, match="cannot keep"):
        import_gold_files(source_dir, lake)
    assert read_files(lake.root) == files_before
