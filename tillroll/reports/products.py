"""Product reports: revenue rankings, price outliers and families of relisted stock codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import revenue, sum_or_zero
from tillroll.operators.components import connected_components
from tillroll.operators.ordered import with_running_totals
from tillroll.operators.prices import filter_priced_lines, compute_median_prices
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase


def best_sellers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by net revenue for each country and month.

    Spark limits each group to ``top_n`` rows both before and after the window's shuffle.
    """
    products = (
        lines.dropna(subset=["country", "stock_code", "invoice_date"])
        .groupBy(
            "country", month_start("invoice_date").alias("sale_month"), "stock_code"
        )
        .agg(revenue().alias("revenue"), sum_or_zero("quantity").alias("units"))
    )
    window = Window.partitionBy("country", "sale_month").orderBy(
        F.desc("revenue"), "stock_code"
    )
    ranked = products.withColumn("revenue_rank", F.row_number().over(window))
    return ranked.filter(F.col("revenue_rank") <= top_n).select(
        "country", "sale_month", "revenue_rank", "stock_code", "revenue", "units"
    )


def abc_classes(
    lines: DataFrame, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by cumulative share.

    A product is in class A if higher-ranked products total less than ``a_percent`` of revenue.
    """
    by_product = lines.dropna(subset=["stock_code"]).groupBy("stock_code")
    revenues = by_product.agg(revenue().alias("revenue")).filter("revenue > 0")
    ranked = with_running_totals(
        revenues,
        [F.desc("revenue"), F.asc("stock_code")],
        rank=F.lit(1),
        so_far=F.col("revenue"),
    )
    preceding_revenue = F.col("so_far") - F.col("revenue")
    total_revenue = F.col("so_far_overall")
    abc_class = (
        F.when(preceding_revenue * 100 < total_revenue * a_percent, "A")
        .when(preceding_revenue * 100 < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stock_code",
        "revenue",
        F.col("rank").alias("revenue_rank"),
        (F.col("so_far").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def mispriced_lines(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the product's median price."""
    price = F.col("unit_price")
    median = F.col("usual_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    joined = lookup_join(
        filter_priced_lines(lines), compute_median_prices(lines), ["stock_code"]
    )
    return joined.filter(direction.isNotNull()).select(
        "batch_date",
        "invoice_number",
        "stock_code",
        "invoice_date",
        "unit_price",
        "usual_price",
        direction.alias("direction"),
    )


def product_families(lines: DataFrame) -> DataFrame:
    """Group stock codes linked by a shared description, directly or transitively.

    Descriptions are lowercased and trimmed. Only priced lines are compared, since stock
    adjustments carry remarks that many products share. A family's ID is its smallest stock code.
    """
    description = F.when(F.col("unit_price") > 0, F.col("detail")).alias("name")
    listings = (
        lines.dropna(subset=["stock_code"]).select("stock_code", description).distinct()
    )
    listings = materialize(listings.withColumn("name", F.trim(F.lower("name"))))

    # Linking each code to one anchor per description gives the same components as all pairs would.
    named_listings = listings.filter(F.col("name") != "")
    anchors = named_listings.groupBy("name").agg(F.min("stock_code").alias("anchor"))
    edges = lookup_join(named_listings, anchors, ["name"]).select(
        "stock_code", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "stock_code")

    codes = (
        listings.select("stock_code").distinct().join(components, "stock_code", "left")
    )
    codes = materialize(
        codes.withColumn("component", F.coalesce("component", "stock_code"))
    )
    families = codes.groupBy("component").agg(
        F.min("stock_code").alias("family_code"), F.count("*").alias("family_size")
    )
    return lookup_join(codes, families, ["component"]).drop("component")


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue for each country and month."""
    return best_sellers(user_purchase(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ABC classes for products with positive revenue, split at 80% and 95% of revenue."""
    return abc_classes(user_purchase(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered lines whose price suggests a misplaced decimal point."""
    return mispriced_lines(user_purchase(spark, data_dir))


def stock_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every stock code to its family of relisted codes."""
    return product_families(user_purchase(spark, data_dir))
