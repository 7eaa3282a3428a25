"""Market basket analysis. A basket is the set of distinct products sold on one invoice."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import itemsets
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase


def _basket_contents(lines: DataFrame) -> DataFrame:
    """Return one row per basket and product."""
    sales = lines.filter("quantity > 0").select("invoice_number", "stock_code").dropna()
    return materialize(sales.toDF("basket", "stock_code").distinct())


def _count_baskets(contents: DataFrame) -> int:
    return contents.select("basket").distinct().count()


def _find_frequent_products(
    contents: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the products in at least ``min_baskets`` baskets, and the contents filtered to them.

    Each product gets a numeric ``item`` ID, as integer pairs are cheaper to count than strings.
    """
    counts = contents.groupBy("stock_code").agg(F.count("*").alias("baskets"))
    frequent = counts.filter(F.col("baskets") >= min_baskets)
    products = materialize(frequent.withColumn("item", F.monotonically_increasing_id()))
    return products, lookup_join(contents, products, ["stock_code"]).select(
        "basket", "item"
    )


def product_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    contents = _basket_contents(lines)
    products, basket_items = _find_frequent_products(contents, min_baskets)
    pairs = materialize(
        itemsets.find_frequent_pairs(materialize(basket_items), min_baskets)
    )
    for side in ("a", "b"):
        product_lookup = products.select("item", F.struct("stock_code", "baskets"))
        pairs = lookup_join(pairs, product_lookup.toDF(side, f"product_{side}"), [side])

    first = F.least("product_a", "product_b")
    second = F.greatest("product_a", "product_b")
    pair_count = F.col("basket_count")
    lift_denominator = first["baskets"].cast("double") * second["baskets"]
    return pairs.select(
        first["stock_code"].alias("code_a"),
        second["stock_code"].alias("code_b"),
        pair_count,
        (pair_count / first["baskets"]).alias("confidence_a"),
        (pair_count / second["baskets"]).alias("confidence_b"),
        (pair_count.cast("double") * _count_baskets(contents) / lift_denominator).alias(
            "lift"
        ),
    )


def product_sets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of two or more products meeting both ``min_baskets`` and ``min_support``."""
    contents = _basket_contents(lines)
    total_baskets = _count_baskets(contents)
    min_count = max(min_baskets, ceil(min_support * total_baskets))
    products, basket_items = _find_frequent_products(contents, min_count)
    frequent_sets = itemsets.find_frequent_itemsets(
        materialize(basket_items), min_count
    )

    members = lookup_join(
        frequent_sets.withColumn("item", F.explode("items")), products, ["item"]
    )
    codes = F.sort_array(F.collect_list("stock_code")).alias("stock_codes")
    sets_with_codes = members.groupBy("items", "basket_count").agg(codes)
    return sets_with_codes.select(
        "stock_codes",
        F.size("items").alias("set_size"),
        "basket_count",
        (F.col("basket_count") / total_baskets).alias("support"),
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that were bought together at least five times."""
    return product_pairs(user_purchase(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report itemsets that appear in at least ten baskets and have at least 0.1% support."""
    return product_sets(user_purchase(spark, data_dir))
