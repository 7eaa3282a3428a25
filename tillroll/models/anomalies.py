"""Per-customer invoice anomaly detection, to flag invoices for review before publishing."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import line_total, revenue
from tillroll.operators.prices import compute_median_prices
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase


class AnomalyFeature(NamedTuple):
    """A feature's z-score threshold and the lower bound on its estimated spread."""

    threshold: float
    smallest_spread: float
    in_both_directions: bool = False


# Timing is in hours. The other features are log-scaled, so a spread of 0.4 is a factor of 1.5.
ANOMALY_FEATURES = {
    "size": AnomalyFeature(3.0, 0.4),
    "value": AnomalyFeature(3.0, 0.4),
    "prices": AnomalyFeature(4.0, 0.4),
    "timing": AnomalyFeature(3.0, 1.5, in_both_directions=True),
    "returns": AnomalyFeature(3.0, 1.0),
}

# Pseudo-count of invoices used to shrink each customer's baseline towards the global baseline.
_PRIOR_INVOICES = 10
# Z-score of the 90th percentile of a normal distribution.
_DECILE_Z_SCORE = 1.2816


def score_invoices(lines: DataFrame) -> DataFrame:
    """Score each invoice against the baseline of the customer with the most lines on it.

    ``<feature>_z`` is a robust z-score: the deviation from the customer's median, divided by a
    spread estimated from deciles so that outliers do not inflate it. ``score`` is the largest ratio
    of a z-score to its feature's threshold; invoices are not flagged just for being small. The fewer
    invoices a customer has, the more their baseline shrinks towards the global one. Guests are
    treated as a single customer.
    """
    invoices = materialize(_compute_invoice_features(lines))
    baseline_aggs = [
        _baseline_stats(name, feature).alias(f"{name}_habit")
        for name, feature in ANOMALY_FEATURES.items()
    ]
    global_baseline = invoices.agg(*baseline_aggs).first()

    def z_score(name: str) -> Column:
        customer_stats = F.col(f"{name}_habit")
        global_stats = global_baseline[f"{name}_habit"]
        weight = (customer_stats["invoices"] - 1) / (
            customer_stats["invoices"] - 1 + _PRIOR_INVOICES
        )
        median, spread = (
            weight * customer_stats[stat] + (1 - weight) * (global_stats[stat] or 0.0)
            for stat in ("median", "spread")
        )
        spread = F.greatest(spread, F.lit(ANOMALY_FEATURES[name].smallest_spread))
        return F.coalesce((F.col(name) - median) / spread, F.lit(0.0)).alias(
            f"{name}_z"
        )

    def score_feature(name: str) -> Column:
        deviation = F.col(f"{name}_z")
        feature = ANOMALY_FEATURES[name]
        deviation = F.abs(deviation) if feature.in_both_directions else deviation
        return F.struct(
            (deviation / feature.threshold).alias("score"), F.lit(name).alias("reason")
        )

    customer_baselines = invoices.groupBy("customer_id").agg(*baseline_aggs)
    scored = lookup_join(
        invoices, customer_baselines, ["customer_id"], match_nulls=True
    ).select(
        "invoice_number",
        "customer_id",
        "opened_at",
        "line_count",
        "revenue",
        *map(z_score, ANOMALY_FEATURES),
    )
    worst = F.greatest(*map(score_feature, ANOMALY_FEATURES))
    return scored.withColumns(
        {
            "score": worst["score"],
            "main_reason": worst["reason"],
            "is_unusual": worst["score"] > 1,
        }
    )


def _baseline_stats(name: str, feature: AnomalyFeature) -> Column:
    deciles = F.percentile_approx(name, [0.1, 0.5, 0.9], 1000)
    p10, median, p90 = (deciles[i] for i in range(3))
    half_width = (p90 - p10) / 2 if feature.in_both_directions else p90 - median
    return F.struct(
        F.count(name).alias("invoices"),
        median.alias("median"),
        (half_width / _DECILE_Z_SCORE).alias("spread"),
    )


def _compute_invoice_features(lines: DataFrame) -> DataFrame:
    """Compute each invoice's size, value, maximum price deviation, hour and value of returns."""
    invoice_lines = lines.dropna(subset=["invoice_number"])
    with_prices = lookup_join(
        invoice_lines, compute_median_prices(lines), ["stock_code"], "left"
    )
    amount = F.abs(line_total()).cast("double")
    log_price_ratio = F.ln("unit_price") - F.ln("usual_price")
    opened_at = F.min("invoice_date")
    return with_prices.groupBy("invoice_number").agg(
        F.mode("customer_id", deterministic=True).alias("customer_id"),
        opened_at.alias("opened_at"),
        F.count("*").alias("line_count"),
        revenue().alias("revenue"),
        F.ln(F.count("*")).alias("size"),
        F.log1p(F.sum(amount)).alias("value"),
        F.max(F.abs(log_price_ratio)).alias("prices"),
        (F.hour(opened_at) + F.minute(opened_at) / 60).alias("timing"),
        F.log1p(F.sum(F.when(F.col("quantity") < 0, amount).otherwise(0))).alias(
            "returns"
        ),
    )


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ingested invoice with its anomaly score and the main reason for it."""
    return score_invoices(user_purchase(spark, data_dir))
