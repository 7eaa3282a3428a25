"""Weekly demand forecasts and price elasticity for each product."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.operators.purchases import latest_batch_date
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase

# Candidate lookback windows, in weeks. Ties are broken in favour of the longest.
_LOOKBACK_WEEKS = (52, 26, 13, 8, 4)


def backtest_weekly_demand(lines: DataFrame, weeks: int = 4) -> DataFrame:
    """Return each product's out-of-sample forecast and actual units for the last full ``weeks``.

    Weekly demand is lumpy, so the forecast is the product's trailing median, which minimises
    absolute error. The lookback window is selected by validating each candidate on the period
    before the test weeks.
    """
    first_test_week = F.date_sub(week_start(latest_batch_date(lines)), 7 * weeks)
    week = (F.datediff(week_start("invoice_date"), first_test_week) / 7).cast("int")
    # Collapse weeks older than any lookback window into one bucket to bound each product's map.
    week = F.greatest(week, F.lit(-max(_LOOKBACK_WEEKS) - weeks - 1))
    sales = lines.dropna(subset=["stock_code", "invoice_date"]).filter("quantity > 0")
    weekly = sales.groupBy("stock_code", week.alias("week")).agg(
        F.sum("quantity").alias("units")
    )
    products = materialize(
        weekly.filter(F.col("week") < weeks)
        .groupBy("stock_code")
        .agg(
            F.min("week").alias("first_week"),
            F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias(
                "units"
            ),
        )
        .filter("first_week < 0")
    )

    def validation_error(lookback: int) -> Column:
        forecasts = F.array_repeat(_trailing_median(-weeks, lookback), weeks)
        errors = F.transform(
            forecasts, lambda units, i: F.abs(units - _units_in_week(i - weeks))
        )
        return F.sum(
            F.aggregate(errors, F.lit(0.0), lambda total, error: total + error)
        )

    validation_products = products.filter(F.col("first_week") < -weeks)
    errors = validation_products.agg(*map(validation_error, _LOOKBACK_WEEKS)).first()
    best_lookback = min(
        _LOOKBACK_WEEKS,
        key=lambda lookback: errors[_LOOKBACK_WEEKS.index(lookback)] or 0,
    )

    forecasts = products.withColumn(
        "forecast_units", _trailing_median(0, best_lookback)
    )
    return forecasts.withColumn("week", F.explode(F.lit(list(range(weeks))))).select(
        "stock_code",
        F.date_add(first_test_week, F.col("week") * 7).alias("week_start"),
        _units_in_week(F.col("week")).alias("actual_units"),
        "forecast_units",
    )


def _units_in_week(week: Column) -> Column:
    return F.coalesce(F.try_element_at("units", week), F.lit(0))


def _trailing_median(week: int, lookback: int) -> Column:
    """Return the median units over the ``lookback`` weeks before ``week``.

    Weeks before the product's first sale are excluded.
    """
    past_weeks = F.sequence(
        F.greatest("first_week", F.lit(week - lookback)), F.lit(week - 1)
    )
    sorted_units = F.sort_array(F.transform(past_weeks, _units_in_week))
    return F.get(sorted_units, F.shiftright(F.size(past_weeks) - 1, 1)).cast("double")


def fit_elasticities(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Regress ln(quantity) on ln(price) for each product sold at more than one price."""
    sales = lines.dropna(subset=["stock_code"]).filter(
        "quantity > 0 AND unit_price > 0"
    )
    log_qty = F.ln("quantity")
    log_price = F.ln("unit_price")
    qty_varies = F.min("quantity") < F.max("quantity")
    fits = sales.groupBy("stock_code").agg(
        F.count("*").alias("line_count"),
        F.when(qty_varies, F.regr_slope(log_qty, log_price))
        .otherwise(0.0)
        .alias("elasticity"),
        F.regr_intercept(log_qty, log_price).alias("intercept"),
        (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
    )
    is_valid_fit = (F.col("line_count") >= min_lines) & F.col("price_varies")
    return fits.filter(is_valid_fit).drop("price_varies")


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for each of the last four full weeks."""
    return backtest_weekly_demand(user_purchase(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of line quantity for products with at least 30 lines."""
    return fit_elasticities(user_purchase(spark, data_dir))
