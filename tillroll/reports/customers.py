"""Customer reports: RFM scores, cohort retention and returns matching."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_day, month_start
from tillroll.operators.ordered import with_nearest_value, with_running_totals
from tillroll.operators.purchases import filter_purchases, compute_rfm
from tillroll.operators.skew import lookup_join, expand_row_counts
from tillroll.schema import MONEY_TYPE
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase


def score_customers(lines: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score every buyer from 1 to ``num_bins`` on recency, frequency and spend.

    Scores are exact quantile bins based on the share of buyers who rank strictly lower, so ties
    get the same score. Only the bin boundaries are computed, avoiding a global sort of buyers.
    """
    rfm = materialize(compute_rfm(lines))
    metrics = {
        "recency_score": (-F.col("recency_days")).cast(MONEY_TYPE),
        "frequency_score": F.col("frequency").cast(MONEY_TYPE),
        "spend_score": F.col("spend"),
    }
    counts = rfm.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    counts = counts.groupBy("measure", "merit").count()
    ranked = with_running_totals(
        counts, [F.asc("measure"), F.asc("merit")], upto=F.col("count")
    )

    # Each metric counts every buyer once, so each earlier metric adds num_buyers to the total.
    num_buyers = F.expr(f"upto_overall div {len(metrics)}")
    cum_count = F.col("upto") - F.col("measure") * num_buyers

    def get_bound(metric_idx: int, bin_no: int) -> Column:
        reached = (F.col("measure") == metric_idx) & (
            cum_count * num_bins >= num_buyers * bin_no
        )
        return F.min(F.when(reached, F.col("merit")))

    upper_bounds = ranked.agg(
        *(
            F.array(*(get_bound(m, b) for b in range(1, num_bins)))
            for m in range(len(metrics))
        )
    ).first()
    scores = {
        name: sum(((metric > F.lit(bound)).cast("int") for bound in bounds), F.lit(1))
        for (name, metric), bounds in zip(metrics.items(), upper_bounds, strict=True)
    }
    return rfm.withColumns(scores)


def retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by first purchase month."""
    active = filter_purchases(lines).select(
        "customer_id", month_start("invoice_date").alias("month")
    )
    # The window partitions below hold only one row per month for each customer or cohort.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    customer_months = active.distinct().withColumn("cohort_month", cohort_month)
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    counts = customer_months.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = counts.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return time.

    Timestamp ties are broken by the smallest invoice number. Returns with no customer, stock code
    or timestamp, or with no prior purchase, are kept unmatched.
    """
    keys = ["customer_id", "stock_code"]
    asof_keys = [*keys, "invoice_date"]
    output_cols = ["invoice_number", *asof_keys, "quantity"]
    returns = materialize(lines.filter("quantity < 0").groupBy(*output_cols).count())
    return_events = returns.select(*asof_keys).dropna().distinct()

    sold = (
        lines.filter("quantity > 0")
        .dropna(subset=asof_keys)
        .select(*asof_keys, "invoice_number")
    )
    sold = lookup_join(sold, return_events.select(*keys).distinct(), keys, "left_semi")
    sale = F.struct(
        F.min("invoice_number").alias("bought_invoice"),
        F.col("invoice_date").alias("bought_at"),
    )
    sale_events = sold.groupBy(*asof_keys).agg(sale.alias("sale"))

    timeline = materialize(
        sale_events.unionByName(return_events, allowMissingColumns=True)
    )
    filled = with_nearest_value(timeline, keys, "invoice_date", "sale", "match")
    matches = filled.filter(F.col("sale").isNull()).select(*asof_keys, "match.*")
    days_held = F.datediff(calendar_day("invoice_date"), calendar_day("bought_at"))
    joined = expand_row_counts(lookup_join(returns, matches, asof_keys, "left"))
    return joined.select(
        *output_cols, "bought_invoice", "bought_at", days_held.alias("days_held")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every buyer's recency, frequency and spend, each scored from 1 to 5."""
    return score_customers(user_purchase(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for every cohort of buyers."""
    return retention(user_purchase(spark, data_dir))


def returns_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every returned line with its most likely original purchase."""
    return match_returns(user_purchase(spark, data_dir))
