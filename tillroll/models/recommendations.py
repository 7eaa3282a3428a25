"""Top-k recommendations of products that each customer has not yet purchased.

The model assumes a customer chooses a product group (the ``shelf`` column) in proportion to their
past purchases, then a product in proportion to its overall popularity. The groups are the inferred
categories plus the whole catalogue, which is weighted as a single purchase. A product's score is
its highest likelihood across the groups that contain it.

Within a group, the ranking is the same for every customer. If a customer has purchased ``n`` of a
group's products, their top ``k`` new ones are among its first ``n + k``. The recommendations are
therefore exact under the model without scoring every customer-product pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_day
from tillroll.models.categories import cluster_products, build_product_edges
from tillroll.operators.ordered import with_running_totals
from tillroll.operators.purchases import latest_batch_date, filter_purchases
from tillroll.operators.skew import lookup_join, expand_row_counts
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase

HELD_OUT_DAYS = 60
_WHOLE_CATALOGUE = -1


def recommend(lines: DataFrame, offers: int = 10) -> DataFrame:
    """Return each buyer's top ``offers`` products among those only other customers have bought."""
    purchases, words = build_product_edges(filter_purchases(lines))
    return recommend_from_counts(purchases, cluster_products(purchases, words), offers)


def recommend_from_counts(
    purchases: DataFrame, categories: DataFrame, offers: int
) -> DataFrame:
    """Recommend products given ``line_count`` per buyer and product, and ``category`` per product."""
    scored = (
        _generate_candidates(
            purchases, _rank_by_popularity(purchases, categories), offers
        )
        .join(purchases, ["customer_id", "stock_code"], "left_anti")
        .groupBy("customer_id", "stock_code")
        .agg(F.max("score").alias("score"))
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "stock_code"
    )
    ranked = scored.withColumn("offer_rank", F.row_number().over(rank_window))
    top_offers = ranked.filter(F.col("offer_rank") <= offers)
    return top_offers.select("customer_id", "offer_rank", "stock_code", "score")


def _rank_by_popularity(purchases: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank each product within its category and within the whole catalogue.

    ``slot`` is a global row number, ordered by group and then by descending sales.
    """
    sales = purchases.groupBy("stock_code").agg(F.sum("line_count").alias("sales"))
    group = F.explode(F.array("category", F.lit(_WHOLE_CATALOGUE))).alias("shelf")
    group_sales = sales.join(categories, "stock_code").select(
        "stock_code", "sales", group
    )
    sort_order = [F.asc("shelf"), F.desc("sales"), F.asc("stock_code")]
    return materialize(with_running_totals(group_sales, sort_order, slot=F.lit(1)))


def _generate_candidates(
    purchases: DataFrame, rankings: DataFrame, offers: int
) -> DataFrame:
    """Return scored candidates guaranteed to include each customer's top unpurchased products."""
    group_stats = rankings.groupBy("shelf").agg(
        F.min("slot").alias("first_slot"),
        F.count("*").alias("shelf_size"),
        F.sum("sales").alias("shelf_sales"),
        F.max("sales").alias("top_sales"),
    )
    group_purchases = lookup_join(
        purchases, rankings.select("stock_code", "shelf"), ["stock_code"]
    )
    group_weight = F.when(F.col("shelf") == _WHOLE_CATALOGUE, 1).otherwise(
        F.sum("line_count")
    )
    affinities = group_purchases.groupBy("customer_id", "shelf").agg(
        (F.count("*") + offers).alias("depth"), group_weight.alias("picks")
    )

    def join_product_at_rank(df: DataFrame, rank_col: str) -> DataFrame:
        slot = F.col("first_slot") + F.col(rank_col) - 1
        products = rankings.select("shelf", "slot", "stock_code", "sales")
        return lookup_join(
            df.withColumn("slot", slot), products, ["shelf", "slot"], "left"
        )

    def score(sales_col: str) -> Column:
        return F.col("picks") * (F.col(sales_col) / F.col("shelf_sales"))

    # A group with at least `depth` products can fill every offer, so its score at that rank is a
    # lower bound. Prune groups whose top product scores below the bound.
    affinities = join_product_at_rank(
        lookup_join(affinities, group_stats, ["shelf"]), "depth"
    )
    lower_bound = F.coalesce(
        F.max(score("sales")).over(Window.partitionBy("customer_id")), F.lit(0)
    )
    eligible = affinities.withColumn(
        "promising", score("top_sales") >= lower_bound
    ).filter("promising")
    with_counts = eligible.withColumn("count", F.least("depth", "shelf_size"))
    candidates = join_product_at_rank(
        expand_row_counts(materialize(with_counts.drop("stock_code", "sales"))), "copy"
    )
    return candidates.select("customer_id", "stock_code", score("sales").alias("score"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommendations per buyer, holding out the last 60 days for evaluation."""
    lines = user_purchase(spark, data_dir)
    cutoff = F.date_sub(latest_batch_date(lines), HELD_OUT_DAYS)
    return recommend(lines.filter(calendar_day("invoice_date") < cutoff))
