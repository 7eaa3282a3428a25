"""Repeat-purchase propensity model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_day
from tillroll.functions.money import revenue
from tillroll.operators.purchases import latest_batch_date, filter_purchases
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase

_FEATURES = (
    "recency_days",
    "tenure_days",
    "buying_days",
    "recent_buying_days",
    "spend",
)


def backtest_repeat_purchases(lines: DataFrame, horizon_days: int = 60) -> DataFrame:
    """Predict who buys in the last ``horizon_days`` from earlier data, alongside the actuals.

    A logistic regression is trained on the preceding period of the same length, so no data from
    the cutoff onwards leaks into ``probability``. If the history is too short to contain both
    classes, the probability falls back to a heuristic that decays with days since last purchase.
    """
    snapshots = materialize(_build_customer_snapshots(lines, horizon_days))
    features = array_to_vector(F.array(*(F.log1p(name) for name in _FEATURES)))
    examples = snapshots.withColumns(
        {"features": features, "label": F.col("bought_again").cast("double")}
    )
    train_df = examples.filter("periods_back = 2")
    test_df = examples.filter("periods_back = 1")

    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        scored = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        scored = test_df
        probability = horizon_days / (horizon_days + F.col("recency_days"))
    return scored.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )


def _build_customer_snapshots(lines: DataFrame, horizon_days: int) -> DataFrame:
    """Build buyer features as of one and two periods ago, labelled by next-period purchase."""
    age = F.datediff(latest_batch_date(lines), calendar_day("invoice_date")).alias(
        "age"
    )
    daily_spend = (
        filter_purchases(lines)
        .groupBy("customer_id", age)
        .agg(revenue().alias("spend"))
    )
    daily_spend = daily_spend.withColumn("periods_back", F.explode(F.lit([1, 2])))

    days_before_cutoff = F.col("age") - F.col("periods_back") * horizon_days
    is_before_cutoff = days_before_cutoff > 0
    snapshots = daily_spend.groupBy("customer_id", "periods_back").agg(
        F.min(F.when(is_before_cutoff, days_before_cutoff)).alias("recency_days"),
        F.max(days_before_cutoff).alias("tenure_days"),
        F.count_if(is_before_cutoff).alias("buying_days"),
        F.count_if(days_before_cutoff.between(1, horizon_days)).alias(
            "recent_buying_days"
        ),
        F.sum(F.when(is_before_cutoff, F.col("spend"))).alias("spend"),
        F.bool_or(days_before_cutoff.between(1 - horizon_days, 0)).alias(
            "bought_again"
        ),
    )
    return snapshots.filter("buying_days > 0")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's repeat-purchase probability and actual outcome for the last 60 days."""
    return backtest_repeat_purchases(user_purchase(spark, data_dir))
