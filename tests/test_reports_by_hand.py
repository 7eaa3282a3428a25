"""Report tests on small synthetic datasets, with hand-calculated results for boundary cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import log

import pytest

from tests.support import DAY_2, DAY_3, make_lines_df, make_line, make_resends_df, rows
from tillroll.models import demand
from tillroll.operators import star
from tillroll.reports import customers, products, revenue

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def make_line_with_amount(amount: int, **overrides) -> dict:
    return make_line(quantity=amount, unit_price=Decimal(1), **overrides)


def test_revenue_cube_uses_min_date_and_country_per_batch(spark):
    lines = [
        make_line_with_amount(1, country="Spain"),
        make_line_with_amount(2, invoice_date=datetime(2024, 2, 1)),
        make_line_with_amount(
            4, invoice_date=datetime(2024, 2, 1), country="Spain", batch_date=DAY_3
        ),
        make_line_with_amount(8, customer_id=None, invoice_number=None),
    ]
    assert rows(
        revenue.revenue_cube(
            **star.build_star_schema(star.enrich(make_lines_df(spark, lines)))
        )
    ) == [
        ("all", None, None, 4, 15),
        ("country", None, None, 1, 8),
        ("country", "France", None, 2, 3),
        ("country", "Spain", None, 1, 4),
        ("country_month", None, None, 1, 8),
        ("country_month", "France", JANUARY, 2, 3),
        ("country_month", "Spain", FEBRUARY, 1, 4),
        ("month", None, None, 1, 8),
        ("month", None, JANUARY, 2, 3),
        ("month", None, FEBRUARY, 1, 4),
    ]


def test_trading_hours_counts_invoice_in_each_hour_with_lines(spark):
    # The test time zone skips the 02:00 hour on this Sunday (DST transition).
    before_3am = datetime(2024, 3, 10, 2, 59, 59, 999999)
    at_3am = datetime(2024, 3, 10, 3)
    lines = [
        make_line_with_amount(1, invoice_date=ts)
        for ts in (before_3am, before_3am, at_3am, None)
    ]
    lines.append(make_line(invoice_date=at_3am, invoice_number=None, quantity=None))
    assert rows(revenue.trading_hours(make_lines_df(spark, lines))) == [
        (None, None, 1, 1, 1),
        (1, 2, 2, 1, 2),
        (1, 3, 2, 1, 1),
    ]


def test_rolling_revenue_windows_span_exactly_7_and_28_days(spark):
    lines = [
        make_line_with_amount(day, invoice_date=datetime(2024, 1, day))
        for day in (1, 29)
    ]
    lines += [
        make_line_with_amount(100, country=None),
        make_line_with_amount(100, invoice_date=None),
    ]
    totals_by_day = {
        row[1].day: row[2:]
        for row in rows(revenue.rolling_revenue(make_lines_df(spark, lines)))
    }
    assert list(totals_by_day) == list(range(1, 30))
    assert [totals_by_day[day] for day in (7, 8, 28, 29)] == [
        (0, 1, 1),
        (0, 0, 1),
        (0, 0, 1),
        (29, 29, 29),
    ]


def test_restatements_close_month_with_last_day_batch(spark):
    original_lines = [
        make_line_with_amount(1, batch_date=DAY_2),
        make_line_with_amount(2, batch_date=DAY_3),
        make_line_with_amount(4, invoice_date=None),
    ]
    resends_df = make_resends_df(
        spark,
        [make_line_with_amount(50, batch_date=DAY_2)],
        [make_line_with_amount(9, batch_date=DAY_2)],
    )
    result_df = revenue.restatements(make_lines_df(spark, original_lines), resends_df)
    assert rows(result_df) == [(None, 4, 0, 0, 4), (JANUARY, 1, 2, 8, 11)]


def test_best_sellers_breaks_tenth_place_tie_by_lowest_stock_code(spark):
    lines = [
        make_line_with_amount(amount, stock_code=str(amount)) for amount in range(1, 10)
    ]
    lines += [make_line_with_amount(-1, stock_code=code) for code in ("a", "B")]
    lines += [
        make_line_with_amount(99, **{column: None})
        for column in ("stock_code", "country", "invoice_date")
    ]
    actual = rows(
        products.best_sellers(make_lines_df(spark, lines)),
        "revenue_rank",
        "stock_code",
        "units",
    )
    assert actual == [
        *((rank, str(10 - rank), 10 - rank) for rank in range(1, 10)),
        (10, "B", -1),
    ]


def test_abc_class_changes_when_preceding_share_reaches_80_or_95_percent(spark):
    amounts = {
        "a": 50,
        "b": 30,
        "c": 10,
        "d": 5,
        "e": 5,
        "zero": 0,
        "loss": -3,
        None: 70,
    }
    lines = [
        make_line_with_amount(amount, stock_code=code)
        for code, amount in amounts.items()
    ]
    assert rows(products.abc_classes(make_lines_df(spark, lines))) == [
        ("a", 50, 1, 0.5, "A"),
        ("b", 30, 2, 0.8, "A"),
        ("c", 10, 3, 0.9, "B"),
        ("d", 5, 4, 0.95, "B"),
        ("e", 5, 5, 1.0, "C"),
    ]


def test_price_at_exactly_five_times_lower_median_is_not_an_outlier(spark):
    prices = ["0", "-9", "0.999", "1", "5", "6", "25", "25.001"]
    lines = [
        make_line(unit_price=Decimal(p), stock_code=code)
        for p in prices
        for code in ("A", None)
    ]
    result_df = products.mispriced_lines(make_lines_df(spark, lines))
    assert rows(result_df, "unit_price", "usual_price", "direction") == [
        (Decimal("0.999"), 5, "low"),
        (Decimal("25.001"), 5, "high"),
    ]


def test_product_families_link_priced_lines_transitively_by_description(spark):
    descriptions = [
        ("c", " Mug"),
        ("b", "MUG "),
        ("b", "jug"),
        ("Z", "Jug"),
        ("d", " "),
        ("e", ""),
    ]
    lines = [
        make_line(stock_code=code, detail=detail)
        for code, detail in [*descriptions, (None, "jug")]
    ]
    lines.append(make_line(stock_code="f", detail="jug", unit_price=Decimal(0)))
    assert rows(products.product_families(make_lines_df(spark, lines))) == [
        *((code, "Z", 3) for code in "Zbc"),
        *((code, code, 1) for code in "def"),
    ]


def test_rfm_scores_count_only_strictly_lower_ranked_customers(spark):
    def make_purchase(customer_id, day: int, amount: int, invoice_number="1") -> dict:
        ts = datetime(2024, 1, day, 23)
        return make_line_with_amount(
            amount,
            customer_id=customer_id,
            invoice_date=ts,
            invoice_number=invoice_number,
        )

    lines = [
        make_purchase(1, 10, 1, None),
        make_purchase(2, 20, 2),
        make_purchase(3, 20, 2),
        make_purchase(4, 25, 4),
    ]
    lines += [
        make_purchase(5, 30, 2),
        make_purchase(5, 1, 3, "2"),
        make_purchase(None, 30, 9),
        make_purchase(6, 30, -1),
    ]
    assert rows(customers.score_customers(make_lines_df(spark, lines))) == [
        (1, 20, 0, 1, 1, 1, 1),
        (2, 10, 1, 2, 2, 2, 2),
        (3, 10, 1, 2, 2, 2, 2),
        (4, 5, 1, 4, 4, 2, 4),
        (5, 0, 2, 5, 5, 5, 5),
    ]


def test_retention_cohorts_use_calendar_months_of_valid_purchases(spark):
    purchases = [(1, datetime(2023, 12, 31, 23, 59)), (2, datetime(2023, 12, 1))]
    purchases += [(1, datetime(2024, 1, 1))] * 2 + [(2, datetime(2024, 3, 1))]
    lines = [
        make_line(customer_id=customer_id, invoice_date=ts)
        for customer_id, ts in purchases
    ]
    lines += [make_line(customer_id=None), make_line(customer_id=2, quantity=-1)]
    december = date(2023, 12, 1)
    assert rows(customers.retention(make_lines_df(spark, lines))) == [
        (december, 0, 2, 2, 1.0),
        (december, 1, 1, 2, 0.5),
        (december, 3, 1, 2, 0.5),
    ]


def test_return_matches_latest_purchase_as_of_return_time(spark):
    purchase_ts = datetime(2024, 1, 5, 23, 59, 59, 999999)
    microsecond = timedelta(microseconds=1)
    lines = [
        make_line(invoice_number=invoice, invoice_date=purchase_ts)
        for invoice in ("b", "a", None)
    ]
    lines += [
        make_line(invoice_number="later"),
        make_line(customer_id=None, invoice_date=purchase_ts),
    ]
    return_times = {
        "C1": purchase_ts - microsecond,
        "C2": purchase_ts,
        "C3": purchase_ts + microsecond,
        "C4": None,
    }
    lines += [
        make_line_with_amount(-1, invoice_number=invoice, invoice_date=ts)
        for invoice, ts in return_times.items()
    ]
    lines += [make_line_with_amount(-1, invoice_number="C5", customer_id=None)] * 2
    result_df = customers.match_returns(make_lines_df(spark, lines))
    assert rows(
        result_df, "invoice_number", "bought_invoice", "bought_at", "days_held"
    ) == [
        ("C1", None, None, None),
        ("C2", "a", purchase_ts, 0),
        ("C3", "a", purchase_ts, 1),
        *((invoice, None, None, None) for invoice in ("C4", "C5", "C5")),
    ]


def test_elasticity_requires_30_lines_and_two_distinct_prices(spark):
    def make_sales(code, count: int, price: int, quantity: int) -> list[dict]:
        return [
            make_line(stock_code=code, unit_price=Decimal(price), quantity=quantity)
        ] * count

    lines = (
        make_sales("steep", 15, 1, 8)
        + make_sales("steep", 15, 2, 2)
        + make_sales("one price", 30, 1, 1)
    )
    lines += make_sales("flat", 29, 1, 3) + make_sales("flat", 1, 2, 3)
    lines += make_sales(None, 20, 1, 1) + make_sales(None, 20, 2, 1)
    lines += (
        make_sales("rare", 28, 1, 1)
        + make_sales("rare", 1, 2, 2)
        + make_sales("rare", 5, 2, -1)
    )
    assert rows(demand.fit_elasticities(make_lines_df(spark, lines))) == [
        ("flat", 30, 0, pytest.approx(log(3))),
        ("steep", 30, pytest.approx(-2), pytest.approx(log(8))),
    ]
