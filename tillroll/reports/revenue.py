"""Revenue reports by country and time period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.functions.dates import calendar_day, day_of_week, month_start
from tillroll.functions.money import revenue
from tillroll.operators.skew import lookup_join
from tillroll.operators.star import enrich, build_star_schema
from tillroll.schema import MONEY_TYPE
from tillroll.scratch import materialize
from tillroll.sources.tables import purchase_resends, user_purchase

# Indexed by grouping_id: the high bit is set when country is rolled up, the low bit when month is.
_GRAINS = ["country_month", "country", "month", "all"]


def revenue_cube(
    sales: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build a cube of line counts and revenue by country and month from the three gold tables.

    Dimension keys can be duplicated or missing. Each dimension is deduplicated by key (earliest
    timestamp, smallest country) and then left-joined, so every sale is counted exactly once.
    """
    inv_keys = ["batch_date", "invoice_number"]
    cust_keys = ["batch_date", "customer_id"]
    months = invoices.groupBy(*inv_keys).agg(
        month_start(F.min("invoice_date")).alias("sale_month")
    )
    countries = customers.groupBy(*cust_keys).agg(F.min("country").alias("country"))
    aggs = [
        F.sum("line_count").alias("line_count"),
        revenue("revenue").alias("revenue"),
    ]

    orders = sales.groupBy(*inv_keys, "customer_id").agg(
        F.count("*").alias("line_count"), F.sum("total_amount").alias("revenue")
    )
    dfs = [orders, months, countries]
    orders, months, countries = run_concurrently(sales.sparkSession, materialize, dfs)
    with_month = lookup_join(orders, months, inv_keys, "left")
    # Re-aggregate to avoid join skew: each customer has at most one row per month and batch.
    customer_totals = with_month.groupBy(*cust_keys, "sale_month").agg(*aggs)
    with_country = customer_totals.join(countries, cust_keys, "left")
    cube = with_country.cube("country", "sale_month").agg(
        F.grouping_id().alias("grain"), *aggs
    )
    grain = F.lit(_GRAINS)[F.col("grain").cast("int")].alias("grain")
    return cube.select(grain, "country", "sale_month", "line_count", "revenue")


def trading_hours(lines: DataFrame) -> DataFrame:
    """Return line count, distinct invoice count and revenue by weekday and hour of sale."""
    group_keys = (
        day_of_week("invoice_date").alias("day_of_week"),
        F.hour("invoice_date").alias("hour_of_day"),
    )
    return lines.groupBy(*group_keys).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_number").alias("invoice_count"),
        revenue().alias("revenue"),
    )


def rolling_revenue(lines: DataFrame, spans: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Return each country's revenue and rolling totals for every day from first to last sale.

    Windows run over daily totals, so even the largest country has at most one row per day.
    """
    daily = (
        lines.dropna(subset=["country", "invoice_date"])
        .groupBy("country", calendar_day("invoice_date").alias("trading_day"))
        .agg(revenue().alias("takings"))
    )
    window = Window.partitionBy("country")
    day_before_next = F.date_sub(
        F.lead("trading_day").over(window.orderBy("trading_day")), 1
    )
    date_ranges = daily.withColumn("until", F.coalesce(day_before_next, "trading_day"))
    days = date_ranges.withColumn(
        "sale_day", F.explode(F.sequence("trading_day", "until"))
    )
    daily_revenue = F.when(
        F.col("sale_day") == F.col("trading_day"), F.col("takings")
    ).otherwise(0)
    series = days.select(
        "country", "sale_day", daily_revenue.cast(MONEY_TYPE).alias("revenue")
    )
    ordered_window = window.orderBy("sale_day")
    return series.withColumns(
        {
            f"revenue_{span}d": F.sum("revenue").over(
                ordered_window.rowsBetween(1 - span, 0)
            )
            for span in spans
        }
    )


def restatements(first_deliveries: DataFrame, resends: DataFrame) -> DataFrame:
    """Return each sale month's revenue at month-end close and its later adjustments.

    ``closing_revenue`` was delivered by the month's last day and ``late_revenue`` after it.
    ``resend_change`` is the adjustment from the latest resends, and ``current_revenue`` is the sum
    of all three. Undated lines are grouped under a null month and are never counted as late.
    """
    deliveries = first_deliveries.unionByName(resends, allowMissingColumns=True)
    sale_month = month_start("invoice_date").alias("sale_month")
    totals = deliveries.groupBy("batch_date", "resend_no", sale_month).agg(
        revenue().alias("part")
    )
    latest_resend_no = F.max("resend_no").over(Window.partitionBy("batch_date"))
    totals = totals.withColumn(
        "in_force", F.col("resend_no").eqNullSafe(latest_resend_no)
    )

    def sum_revenue_if(condition: Column) -> Column:
        return revenue(F.when(condition, F.col("part")))

    is_first = F.col("resend_no").isNull()
    is_current = F.col("in_force")
    is_late = (F.col("batch_date") > F.last_day("sale_month")).eqNullSafe(True)
    return totals.groupBy("sale_month").agg(
        sum_revenue_if(is_first & ~is_late).alias("closing_revenue"),
        sum_revenue_if(is_first & is_late).alias("late_revenue"),
        (sum_revenue_if(is_current) - sum_revenue_if(is_first)).alias("resend_change"),
        sum_revenue_if(is_current).alias("current_revenue"),
    )


def star_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from all delivered batches and report revenue by country and month."""
    return revenue_cube(**build_star_schema(enrich(user_purchase(spark, data_dir))))


def weekday_hour_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by weekday and hour across all delivered lines."""
    return trading_hours(user_purchase(spark, data_dir))


def rolling_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue for each country, with 7-day and 28-day rolling totals."""
    return rolling_revenue(user_purchase(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving lines and resends changed each month's revenue after close."""
    return restatements(
        user_purchase(spark, data_dir), purchase_resends(spark, data_dir)
    )
