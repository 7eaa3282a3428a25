"""Test models against simple baselines on holdout data and on small datasets with known results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import make_lines_df, make_line, rows, run_sql
from tillroll.cluster import create_small_df
from tillroll.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tillroll.plans.dimensions import build_product_dimension
from tillroll.sources.tables import user_purchase
from tillroll.sql_text import load_statement


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def purchases(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, load_statement("operators/purchases")).to_pandas()


@pytest.fixture(scope="module")
def cutoff(purchases) -> pd.Timestamp:
    return pd.Timestamp(purchases.batch_date.max() - timedelta(60))


def drop_sales_since(lines_df, cutoff_time):
    """Null out quantities unless the sale predates the cutoff, keeping all rows and batches."""
    is_before_cutoff = F.col("invoice_date") < F.lit(str(cutoff_time)).cast(
        "timestamp_ntz"
    )
    return lines_df.withColumn("quantity", F.when(is_before_cutoff, F.col("quantity")))


def test_segments_have_lower_inertia_than_spend_quintiles(spark, data_dir, purchases):
    result_pdf = (
        segments.customer_segments(spark, data_dir)
        .orderBy("spend", "customer_id")
        .toPandas()
    )
    log_rfm = np.log1p(result_pdf[["recency_days", "frequency", "spend"]].astype(float))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(result_pdf.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert sorted(result_pdf.customer_id) == sorted(set(purchases.customer_id))
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.9
    assert compute_inertia(result_pdf.segment) < compute_inertia(
        np.arange(len(result_pdf)) * 5 // len(result_pdf)
    )


def test_segments_are_independent_of_partitioning(spark, data_dir):
    lines_df = user_purchase(spark, data_dir)
    repartitioned_df = lines_df.repartition(5, "stock_code")
    assert rows(segments.segment_customers(repartitioned_df)) == rows(
        segments.segment_customers(lines_df)
    )


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    spark, data_dir, purchases, cutoff
):
    valid_pdf = purchases.dropna(subset="stock_code")
    train_pdf = valid_pdf[valid_pdf.invoice_date < cutoff]
    test_pdf = valid_pdf[valid_pdf.invoice_date >= cutoff]
    purchased = train_pdf.groupby("customer_id").stock_code.apply(set)
    holdout_pairs = set(zip(test_pdf.customer_id, test_pdf.stock_code))
    buyer_counts = train_pdf.groupby("stock_code").customer_id.nunique()
    best_sellers = buyer_counts.sort_values(ascending=False, kind="stable").index

    result_pdf = recommendations.product_recommendations(spark, data_dir).toPandas()
    assert set(result_pdf.customer_id) == set(purchased.index)
    hits = baseline_hits = 0
    for customer, offers_pdf in result_pdf.sort_values("offer_rank").groupby(
        "customer_id"
    ):
        baseline = list(
            islice(
                (code for code in best_sellers if code not in purchased[customer]), 10
            )
        )
        assert list(offers_pdf.offer_rank) == list(range(1, len(baseline) + 1))
        assert len(set(offers_pdf.stock_code) - purchased[customer]) == len(baseline)
        assert offers_pdf.score.is_monotonic_decreasing
        hits += sum((customer, code) in holdout_pairs for code in offers_pdf.stock_code)
        baseline_hits += sum((customer, code) in holdout_pairs for code in baseline)
    assert set(result_pdf.stock_code) <= set(best_sellers)
    assert hits >= 1.2 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    category_map = {f"code {number:02}": number % 5 for number in range(60)}
    purchase_counts = Counter(
        (customer, code)
        for customer in range(40)
        for code in rng.choices(
            list(category_map), range(1, 61), k=1 + customer**2 // 4
        )
    )
    sales = Counter(code for _, code in purchase_counts.elements())
    category_sales = Counter(category_map[code] for code in sales.elements())
    customer_category_counts = Counter(
        (customer, category_map[code]) for customer, code in purchase_counts.elements()
    )

    def score(customer: int, code: str) -> float:
        category_score = customer_category_counts[customer, category_map[code]] * (
            sales[code] / category_sales[category_map[code]]
        )
        return max(category_score, sales[code] / sales.total())

    expected = []
    for customer in range(40):
        candidates = sorted(
            (-score(customer, code), code)
            for code in sales
            if not purchase_counts[customer, code]
        )
        expected += [
            (customer, rank, code) for rank, (_, code) in enumerate(candidates[:3], 1)
        ]

    schema = {"customer_id": "bigint", "stock_code": "string", "line_count": "bigint"}
    counts_df = create_small_df(
        spark, [(*key, count) for key, count in purchase_counts.items()], schema
    )
    categories_df = create_small_df(
        spark, category_map.items(), {"stock_code": "string", "category": "int"}
    )
    assert (
        rows(
            recommendations.recommend_from_counts(counts_df, categories_df, 3).drop(
                "score"
            )
        )
        == expected
    )


def test_recommends_all_unpurchased_products_for_small_catalogue(spark):
    purchased = {1: "A", 2: "AB", 3: "ABC"}
    lines = [
        make_line(customer_id=customer, stock_code=code)
        for customer in purchased
        for code in purchased[customer]
    ]
    offers_df = recommendations.recommend(
        make_lines_df(spark, [*lines, make_line(stock_code=None, quantity=0)])
    )
    assert rows(offers_df, "customer_id", "stock_code") == [
        (1, "B"),
        (1, "C"),
        (2, "C"),
    ]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_repeat_purchase_model_predicts_without_data_leakage(
    spark, data_dir, purchases, cutoff
):
    result_pdf = (
        repeat_purchase.repeat_purchase_model(spark, data_dir)
        .orderBy("customer_id")
        .toPandas()
    )
    last_purchase = (
        purchases[purchases.invoice_date < cutoff]
        .groupby("customer_id")
        .invoice_date.max()
    )
    in_holdout = purchases.invoice_date.between(
        cutoff, cutoff + timedelta(60), inclusive="left"
    )

    assert list(result_pdf.recency_days) == list(
        (cutoff - last_purchase.dt.normalize()).dt.days
    )
    assert list(result_pdf.bought_again) == list(
        last_purchase.index.isin(purchases[in_holdout].customer_id)
    )
    assert result_pdf.probability.between(0, 1).all()
    baseline_auc = roc_auc(-result_pdf.recency_days, result_pdf.bought_again)
    assert (
        roc_auc(result_pdf.probability, result_pdf.bought_again) >= baseline_auc - 0.02
    )

    masked_df = drop_sales_since(user_purchase(spark, data_dir), cutoff)
    masked_result_pdf = (
        repeat_purchase.backtest_repeat_purchases(masked_df)
        .orderBy("customer_id")
        .toPandas()
    )
    assert list(masked_result_pdf.probability) == pytest.approx(
        list(result_pdf.probability)
    )


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    sql = """
        SELECT stock_code, date_trunc('week', invoice_date)::DATE, sum(quantity)::BIGINT
        FROM user_purchase
        WHERE quantity > 0 AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
        GROUP BY ALL
    """
    units = {
        (code, week): n
        for code, week, n in run_sql(data_dir, sql).to_pandas().to_numpy()
    }
    holdout_weeks = [date(2024, 1, 22) + timedelta(weeks=offset) for offset in range(4)]
    codes = sorted({code for code, week in units if week < holdout_weeks[0]})

    result = rows(demand.weekly_demand_forecast(spark, data_dir))
    expected = [
        (code, week, units.get((code, week), 0))
        for code in codes
        for week in holdout_weeks
    ]
    assert [row[:3] for row in result] == expected
    assert all(forecast >= 0 for *_, forecast in result)
    last_train_week = holdout_weeks[0] - timedelta(weeks=1)
    baseline_error = sum(
        abs(units.get((code, last_train_week), 0) - n) for code, _, n in expected
    )
    assert (
        sum(abs(forecast - n) for _, _, n, forecast in result) <= 0.95 * baseline_error
    )

    masked_df = drop_sales_since(user_purchase(spark, data_dir), holdout_weeks[0])
    masked_result = rows(demand.backtest_weekly_demand(masked_df))
    assert [row[3] for row in masked_result] == [row[3] for row in result]


def test_categories_group_products_by_shared_buyers_and_description_terms(spark):
    rng = random.Random(8)
    category_names = ["garden", "kitchen", "toy"]
    lines = [
        make_line(
            customer_id=customer,
            stock_code=f"{category_names[customer % 3]} {number}",
            detail=f"{category_names[customer % 3]} thing" if number % 2 else None,
        )
        for customer in range(60)
        for number in rng.sample(range(20), 8)
    ]
    result_df = categories.categorise_products(make_lines_df(spark, lines), 3)

    first_words = (
        F.substring_index(name, " ", 1) for name in ("stock_code", "category_label")
    )
    assert set(rows(result_df, *first_words, "category_size")) == {
        (name, name, 20) for name in category_names
    }


def test_categories_include_products_without_paid_sales(spark):
    lines_df = make_lines_df(
        spark,
        [
            make_line(stock_code="sold", detail=None),
            make_line(stock_code="returned", quantity=-1),
            make_line(stock_code="free", unit_price=Decimal(0)),
            make_line(stock_code="unknown", detail=None, customer_id=None),
            make_line(stock_code=None),
        ],
    )
    category_map = dict(
        rows(categories.categorise_products(lines_df), "stock_code", "category")
    )
    assert list(category_map) == rows(build_product_dimension(lines_df), "stock_code")
    assert category_map["returned"] == category_map["free"] != category_map["sold"]
    assert [
        code for code in category_map if category_map[code] == categories.UNCATEGORISED
    ] == ["unknown"]


def test_oversized_invoice_is_top_anomaly_among_random_invoices(spark):
    rng = random.Random(12)

    def make_invoice(number: str, line_count: int, **overrides) -> list[dict]:
        timestamp = datetime(2024, 1, 30, rng.randint(8, 17))
        header = {
            "invoice_number": number,
            "invoice_date": timestamp,
            "customer_id": rng.randrange(20),
        }
        return [
            make_line(quantity=rng.choice([1, 2, 6, 24]), **header) | overrides
            for _ in range(line_count)
        ]

    lines = [
        row
        for n in range(600)
        for row in make_invoice(str(n), 1 + int(rng.expovariate(1 / 6)))
    ]
    lines += make_invoice("oversized", 148, quantity=1) + make_invoice(
        "oversized", 1, customer_id=None
    )
    scored_df = anomalies.score_invoices(make_lines_df(spark, lines))
    assert scored_df.count() == 601
    top_anomaly, *others = (
        scored_df.where("is_unusual").orderBy(F.desc("score")).collect()
    )
    assert (
        top_anomaly.invoice_number,
        top_anomaly.line_count,
        top_anomaly.main_reason,
    ) == ("oversized", 149, "size")
    # The sampled sizes are long-tailed, so other large invoices may also be flagged.
    assert all(other.line_count > 40 for other in others)


def test_invoices_are_scored_against_per_customer_baselines(spark):
    def make_invoice(
        number, customer: int, line_count: int = 1, hour: int = 10, **overrides
    ) -> list[dict]:
        overrides["invoice_date"] = datetime(2024, 1, 30, hour)
        return [
            make_line(invoice_number=number, customer_id=customer, **overrides)
        ] * line_count

    lines = [
        row
        for number in range(200)
        for row in (
            *make_invoice(f"shopper {number}", 1, 1 + number % 2, 10 + number % 3),
            *make_invoice(f"wholesaler {number}", 2, 8 + number % 3, 10 + number % 3),
        )
    ]
    lines += make_invoice("at night", 1, hour=2)
    lines += make_invoice(
        "slipped point", 2, 9, quantity=100, unit_price=Decimal("0.025")
    )
    lines += make_invoice("sent back", 2, 9, quantity=-1)
    lines += make_invoice("too large for a shopper", 1, 10, quantity=2)

    scored_df = anomalies.score_invoices(make_lines_df(spark, lines))
    assert dict(
        rows(scored_df.where("is_unusual"), "invoice_number", "main_reason")
    ) == {
        "at night": "timing",
        "slipped point": "prices",
        "sent back": "returns",
        "too large for a shopper": "value",
    }


@pytest.mark.parametrize(
    ("model", "key", "outcome"),
    [
        (segments.customer_segments, ["customer_id"], "segment"),
        (categories.product_categories, ["stock_code"], "category"),
        (
            recommendations.product_recommendations,
            ["customer_id", "stock_code"],
            "score",
        ),
        (repeat_purchase.repeat_purchase_model, ["customer_id"], "probability"),
        (demand.weekly_demand_forecast, ["stock_code", "week_start"], "forecast_units"),
        (anomalies.unusual_invoices, ["invoice_number"], "score"),
    ],
)
def test_models_return_one_finite_value_per_key_on_edge_cases(
    spark, awkward_dir, model, key, outcome
):
    result_pdf = model(spark, awkward_dir).toPandas()
    assert len(result_pdf) > 0
    assert not result_pdf.duplicated(key).any()
    assert np.isfinite(result_pdf[outcome]).all()
