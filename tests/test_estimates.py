"""Compare estimates with exact results, on enough data to make every sketch lossy."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import DAY_1, DAY_3, make_lines_df, make_line, rows
from tillroll.functions.dates import month_start
from tillroll.functions.money import line_total
from tillroll.reports import estimates
from tillroll.sources.tables import user_purchase


@pytest.fixture(scope="module")
def lines(spark, sample_data, awkward_dir):
    return user_purchase(spark, str(sample_data / "sf0.1")).union(
        user_purchase(spark, awkward_dir)
    )


def test_distinct_counts_are_within_five_percent(lake, lines):
    keys = ("customer_id", "invoice_number", "stock_code")
    monthly_rollup = lines.rollup(month_start("batch_date"))
    exact_counts = rows(monthly_rollup.agg(F.count("*"), *map(F.count_distinct, keys)))
    estimates.store_sketches(lake, lines)

    for actual, expected in zip(
        rows(estimates.distinct_counts_by_month(lake)), exact_counts, strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_sketches_count_empty_strings_ignore_nulls_and_are_overwritten_per_batch(
    spark, lake
):
    estimates.store_sketches(
        lake,
        make_lines_df(spark, [make_line(), make_line(), make_line(batch_date=DAY_3)]),
    )
    estimates.store_sketches(
        lake, make_lines_df(spark, [make_line(customer_id=None, stock_code="")])
    )
    assert rows(estimates.distinct_counts_by_month(lake)) == [
        (None, 2, 1, 1, 2),
        (DAY_1.replace(day=1), 1, 0, 1, 1),
        (DAY_3, 1, 1, 1, 1),
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(lines):
    invoices_df = lines.groupBy("country", "invoice_number").agg(
        F.sum(line_total()).alias("value")
    )
    values_by_country = defaultdict(list)
    for country, invoice_number, value in invoices_df.collect():
        if invoice_number is not None and value is not None:
            values_by_country[country].append(value)

    actual = rows(estimates.invoice_value_quantiles(lines))
    assert len(actual) == len(values_by_country)
    for country, count, *quantiles in actual:
        values = sorted(values_by_country[country])
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.005) * count
            assert upper_rank >= (probability - 0.005) * count


def test_quantiles_preserve_digits_beyond_double_precision(spark):
    large_value_df = make_lines_df(
        spark, [make_line(quantity=2**31 - 1, unit_price=Decimal("99999.999"))]
    )
    value = Decimal("214748362552516.35")
    assert rows(estimates.invoice_value_quantiles(large_value_df)) == [
        ("France", 1, value, value, value)
    ]


def test_detects_frequent_products_in_long_tailed_data(spark, lines):
    long_tail_df = spark.range(200_000).select(F.concat(F.lit("rare "), "id"))
    stock_codes_df = lines.select("stock_code").union(long_tail_df)
    exact_counts = Counter(stock_codes_df.dropna().toArrow()["stock_code"].to_pylist())
    total = exact_counts.total()
    actual = rows(estimates.frequent_products(stock_codes_df))

    required_codes = {
        code for code, count in exact_counts.items() if count >= 0.002 * total
    }
    assert required_codes
    assert required_codes <= {code for code, _, _ in actual}
    for code, estimate, total_lines in actual:
        assert total_lines == total
        assert exact_counts[code] >= 0.001 * total
        assert abs(estimate - exact_counts[code]) <= 0.0005 * total
