"""Product categories, inferred by clustering because the source has no product hierarchy.

A bipartite graph connects products to their buyers and description words. Product embeddings are
initialised pseudo-randomly and repeatedly averaged over the edges, so products that share buyers
and words get similar embeddings (power iteration clustering; Lin and Cohen, ICML 2010). The cost is
linear in the number of edges, with no pairwise product comparisons.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.cluster import run_concurrently
from tillroll.models.clustering import with_clusters
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.tables import user_purchase

_EMBEDDING_COLUMNS = [f"axis_{i}" for i in range(16)]
_AVERAGING_PASSES = 2
_WORDS_PER_LABEL = 3

UNCATEGORISED = -1


def build_product_edges(lines: DataFrame) -> list[DataFrame]:
    """Materialize two edge tables: product to paying buyer (with ``line_count``) and to word."""
    product_lines = lines.dropna(subset=["stock_code"])
    sales = product_lines.filter(
        "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
    )
    buyers = sales.groupBy("customer_id", "stock_code")
    word = F.explode(
        F.regexp_extract_all(F.lower("detail"), F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    )
    words = (
        product_lines.select("stock_code", "detail")
        .distinct()
        .select("stock_code", word.alias("word"))
    )
    edge_tables = [buyers.agg(F.count("*").alias("line_count")), words.distinct()]
    return run_concurrently(sales.sparkSession, materialize, edge_tables)


def cluster_products(
    buyers: DataFrame, words: DataFrame, categories: int = 16
) -> DataFrame:
    """Assign a ``category`` to every stock code in either table from ``build_product_edges``."""
    edges = buyers.select(
        "stock_code", F.xxhash64("customer_id").alias("context")
    ).union(words.select("stock_code", F.xxhash64("word")))
    random_signs = {
        dim: F.signum(F.xxhash64("stock_code", F.lit(dim)))
        for dim in _EMBEDDING_COLUMNS
    }
    means = [F.avg(dim).alias(dim) for dim in _EMBEDDING_COLUMNS]

    def propagate_embeddings(edge_embeddings: DataFrame) -> DataFrame:
        context_means = lookup_join(
            edges, edge_embeddings.groupBy("context").agg(*means), ["context"]
        )
        return materialize(context_means.groupBy("stock_code").agg(*means))

    embeddings = propagate_embeddings(edges.withColumns(random_signs))
    for _ in range(_AVERAGING_PASSES - 1):
        embeddings = propagate_embeddings(
            lookup_join(edges, embeddings, ["stock_code"])
        )

    # Averaging makes all embeddings converge towards the centroid, so cluster on direction from it.
    centroid = embeddings.agg(*means).fillna(0).first()
    centred = embeddings.withColumns(
        {dim: F.col(dim) - centroid[dim] for dim in _EMBEDDING_COLUMNS}
    )
    centred = centred.withColumn(
        "length", F.sqrt(sum(F.col(dim) ** 2 for dim in _EMBEDDING_COLUMNS))
    )
    unit_vector = [
        F.coalesce(F.try_divide(dim, "length"), F.lit(0.0))
        for dim in _EMBEDDING_COLUMNS
    ]
    clustered = with_clusters(centred, unit_vector, categories, "category")
    return clustered.select("stock_code", "category")


def label_categories(words: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add each category's size and a label built from its most distinctive words."""
    word_counts = (
        lookup_join(words, assignments, ["stock_code"])
        .groupBy("word", "category")
        .count()
    )
    category_share = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    weighted = word_counts.withColumn("weight", F.col("count") * category_share**2)
    rank_window = Window.partitionBy("category").orderBy(F.desc("weight"), "word")
    ranked = weighted.withColumn("place", F.row_number().over(rank_window))
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = (
        ranked.filter(F.col("place") <= _WORDS_PER_LABEL)
        .groupBy("category")
        .agg(F.array_join(sorted_words, " / ").alias("category_label"))
    )
    sizes = assignments.groupBy("category").agg(F.count("*").alias("category_size"))
    return lookup_join(
        assignments, sizes.join(labels, "category", "left"), ["category"]
    )


def categorise_products(lines: DataFrame, categories: int = 16) -> DataFrame:
    """Assign every stock code to a labelled category.

    Codes with no known buyer and no description words are ``UNCATEGORISED``.
    """
    buyers, words = build_product_edges(lines)
    codes = lines.select("stock_code").dropna().distinct()
    assignments = codes.join(
        cluster_products(buyers, words, categories), "stock_code", "left"
    )
    return label_categories(words, materialize(assignments.fillna(UNCATEGORISED)))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its inferred category and that category's size and label."""
    return categorise_products(user_purchase(spark, data_dir))
