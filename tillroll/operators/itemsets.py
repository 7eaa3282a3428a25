"""Exact frequent pair and frequent itemset mining, without sampling or truncating baskets.

The input has one row per distinct ``basket`` and ``item``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cluster import shuffle_width
from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize

TILE_SIZE = 500


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``a < b`` in at least ``min_support`` baskets, with their ``basket_count``.

    Each task holds at most about ``tile_size`` items of a basket. Larger baskets are also pruned
    with prefix filtering, as in set-similarity joins: a pair that occurs in ``min_support`` baskets
    must occur in one outside the ``min_support - 1`` largest of either item. An item therefore
    generates no candidates in those baskets, which are only probed for candidates found elsewhere.
    An invoice containing the whole catalogue costs one lookup per candidate and generates no pairs.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_sizes = materialize(sizes.filter(F.col("size") > tile_size))
    large_count = large_sizes.count()
    if not large_count:
        return _count_pairs(_pairs_in_tiles(basket_items, F.lit(1))).filter(
            _meets_min_support(min_support)
        )

    small_baskets = lookup_join(basket_items, large_sizes, ["basket"], "left_anti")
    large_baskets = materialize(lookup_join(basket_items, large_sizes, ["basket"]))
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked = large_baskets.withColumn("place", F.row_number().over(largest_first))
    deferred = materialize(
        ranked.filter(F.col("place") < min_support).select("basket", "item")
    )

    prefix_rows = small_baskets.unionByName(
        large_baskets.join(deferred, ["basket", "item"], "left_anti"), True
    )
    num_tiles = F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1))
    prefix_counts = _count_pairs(_pairs_in_tiles(prefix_rows, num_tiles))
    candidates = materialize(
        prefix_counts.filter(_meets_min_support(min_support - large_count))
    )

    def probe_deferred(deferred_col: str, other_col: str) -> DataFrame:
        probes = lookup_join(
            candidates.select("a", "b"),
            deferred.toDF("basket", deferred_col),
            [deferred_col],
        )
        other_items = large_baskets.select("basket", F.col("item").alias(other_col))
        return lookup_join(probes, other_items, ["basket", other_col], "left_semi")

    deferred_counts = _count_pairs(
        probe_deferred("a", "b").union(probe_deferred("b", "a")).distinct()
    )
    pairs = candidates.union(deferred_counts).groupBy("a", "b")
    return pairs.agg(F.sum("basket_count").alias("basket_count")).filter(
        _meets_min_support(min_support)
    )


def _pairs_in_tiles(basket_items: DataFrame, num_tiles: Column) -> DataFrame:
    """Generate each basket's item pairs by hashing items into tiles and grouping by tile pair."""
    tile_id = F.pmod(F.xxhash64("item"), num_tiles)
    replicated = basket_items.select(
        "basket",
        "item",
        tile_id.alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("met"),
    )
    group_keys = ["basket", "low", "high"]
    replicated = replicated.withColumns(
        {"low": F.least("own", "met"), "high": F.greatest("own", "met")}
    )
    # Fix the partition count: based on input size, Spark would use far too few tasks for pairing.
    groups = replicated.repartition(
        shuffle_width(basket_items.sparkSession), *group_keys
    ).groupBy(*group_keys)
    tile_items = groups.agg(
        *(
            F.collect_list(F.when(F.col("own") == F.col(side), F.col("item"))).alias(
                f"{side}s"
            )
            for side in ("low", "high")
        )
    )
    all_pairs = tile_items.withColumn("one", F.explode("lows")).withColumn(
        "other", F.explode("highs")
    )
    unique_pairs = all_pairs.filter("low != high OR one < other")
    return unique_pairs.select(
        F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("basket_count"))


def _meets_min_support(min_support: int) -> Column:
    return F.col("basket_count") >= min_support


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return all sorted sets of two or more ``items`` found in at least ``min_support`` baskets.

    ``basket_items`` should contain only frequent items. For a relative support threshold ``s``
    there are at most ``mean basket size / s`` of them, which bounds the size of every array here
    regardless of data volume.

    Itemsets grow by one item per level. Each projected row holds a frequent prefix and the later
    items of one basket known to extend it, so even huge baskets only expand frequent itemsets.
    """
    pairs = find_frequent_pairs(basket_items, min_support)
    level = materialize(
        pairs.select(
            F.array("a").alias("prefix"), F.col("b").alias("item"), "basket_count"
        )
    )
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("later")
    )
    projected = baskets.select(F.slice("later", 1, 0).alias("prefix"), "later")

    levels = [level]
    while not level.isEmpty():
        extensions = level.groupBy("prefix").agg(
            F.collect_list("item").alias("extensions")
        )
        extendable = lookup_join(_advance(projected), extensions, ["prefix"])
        pruned = extendable.select(
            "prefix", F.array_intersect("later", "extensions").alias("later")
        )
        projected = materialize(pruned.filter(F.size("later") > 1))
        occurrences = _advance(projected).select(
            "prefix", F.explode("later").alias("item")
        )
        counts = occurrences.groupBy("prefix", "item").agg(
            F.count("*").alias("basket_count")
        )
        level = materialize(counts.filter(_meets_min_support(min_support)))
        levels.append(level)

    items = F.array_append("prefix", F.col("item")).alias("items")
    return reduce(DataFrame.union, levels).select(items, "basket_count")


def _advance(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each ``later`` item except the last, keeping the items after it."""
    exploded = projected.select(
        "prefix", "later", F.posexplode("later").alias("at", "next")
    )
    return exploded.filter(F.col("at") < F.size("later") - 1).select(
        F.array_append("prefix", F.col("next")).alias("prefix"),
        F.slice("later", F.col("at") + 2, F.size("later")).alias("later"),
    )
