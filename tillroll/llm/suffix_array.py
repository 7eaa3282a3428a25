"""Build a distributed suffix array with longest common prefixes (LCP) over integer sequences.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Each step is a range-partitioned
sort on the rank pair and the suffix's own position, so even a prefix shared by a third of all
suffixes is spread over many tasks. A suffix's ``place`` holds its partition id in the high bits and
its row index in the low bits, so it increases monotonically but has gaps between partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.skew import lookup_join
from tillroll.scratch import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array over the non-negative ``symbols`` of every ``sequence``.

    Each row has ``sequence``, ``offset``, its first ``symbol``, its ``place`` in sort order, and
    ``lcp``: the length of its common prefix with the previous suffix, which is in
    ``other_sequence``. Equal suffixes are ordered by sequence. The input is read more than once.
    """

    def build_suffix(symbol: Column, offset: Column) -> Column:
        return F.struct(
            offset.alias("offset"),
            (F.size("symbols") - offset).alias("length"),
            F.get("symbols", offset - 1).alias("before"),
            F.array(symbol).alias("ranks"),
        )

    suffixes = sequences.select(
        "sequence", F.inline(F.transform("symbols", build_suffix))
    )
    symbols = sequences.select(
        "sequence", F.posexplode("symbols").alias("at", "symbol")
    )
    return materialize(
        _with_lcp(_pair_adjacent_suffixes(_sort_suffixes(suffixes)), symbols)
    )


def _sort_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add each suffix's ``place`` and extend ``ranks`` for prefixes of 2, 4, 8, ... symbols."""
    prefix_len, rank = 1, F.element_at("ranks", -1)
    by_sequence = Window.partitionBy("sequence").orderBy("offset")
    while True:
        rank_pairs = suffixes.withColumns(
            {"head": rank, "tail": F.lead(rank, prefix_len, -1).over(by_sequence)}
        )
        ordered = materialize(
            rank_pairs.orderBy("head", "tail", "sequence", "offset").withColumn(
                "place", F.monotonically_increasing_id()
            )
        )
        ties = materialize(
            ordered.groupBy("head", "tail")
            .agg(
                F.min("place").alias("first"),
                F.max("length").alias("longest"),
                F.count("*"),
            )
            .filter(F.col("count(1)") > 1)
            .drop("count(1)")
        )
        suffixes = (
            lookup_join(ordered, ties, ["head", "tail"], "left")
            .withColumn("ranks", F.array_append("ranks", F.coalesce("first", "place")))
            .drop(*ties.columns)
        )
        prefix_len *= 2
        if ties.filter(F.col("longest") > prefix_len).isEmpty():
            return suffixes


def _pair_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor and derive bounds on their LCP from their ranks.

    ``implied`` marks pairs preceded by the same symbol. Their LCP is one less than that of the two
    longer suffixes, so they need no comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    partitions = suffixes.groupBy(_range_partition_id())
    bounds = partitions.agg(F.min("place").alias("place"), F.max("place").alias("end"))
    # One row per range partition, so the size is bounded by the number of shuffle partitions.
    previous_ends = bounds.select(
        "place", F.lag("end").over(Window.orderBy("range")).alias("jump")
    )
    linked = suffixes.join(F.broadcast(previous_ends), "place", "left")
    linked = linked.withColumn("other_place", F.coalesce("jump", F.col("place") - 1))
    predecessors = suffixes.toDF(*(f"other_{name}" for name in suffixes.columns))
    matching_ranks = F.filter(
        "ranks", lambda rank, level: rank == F.get("other_ranks", level)
    )
    mismatch_prefix_len = F.pow(2, F.size(matching_ranks)).cast("long")
    return materialize(
        linked.join(predecessors, "other_place", "left").select(
            "place",
            "sequence",
            "offset",
            F.col("ranks")[0].alias("symbol"),
            "other_sequence",
            "other_offset",
            F.shiftright(mismatch_prefix_len, 1).alias("at_least"),
            F.least(mismatch_prefix_len - 1, "length", "other_length").alias("at_most"),
            F.coalesce(F.col("before") == F.col("other_before"), F.lit(False)).alias(
                "implied"
            ),
        )
    )


def _with_lcp(suffix_pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    unresolved = suffix_pairs.filter("not implied and at_least < at_most").withColumn(
        "step", F.explode(F.sequence("at_least", F.col("at_most") - 1))
    )
    stack_expr = (
        "stack(2, sequence, offset + step, other_sequence, other_offset + step)"
    )
    mismatches = (
        unresolved.selectExpr("place", "step", f"{stack_expr} as (sequence, at)")
        .join(symbols, ["sequence", "at"])
        .repartition("place")
        .groupBy("place", "step")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("place")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.when(
        ~F.col("implied"), F.col("offset") + F.coalesce("mismatch", "at_most")
    )
    by_sequence = Window.partitionBy("sequence").orderBy("offset")
    lcp = F.last(match_end, ignorenulls=True).over(by_sequence) - F.col("offset")
    return suffix_pairs.join(mismatches, "place", "left").select(
        "sequence",
        "offset",
        "symbol",
        "place",
        lcp.cast("int").alias("lcp"),
        "other_sequence",
    )


def with_lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Add ``interval``: the lowest ``place`` of suffixes sharing a row's first ``depth`` symbols.

    A suffix may have rows for several depths, and entire intervals may be omitted. An interval
    starts where ``lcp`` is less than the depth and may span many range partitions.
    """
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("place"))
    marked = suffixes.select(
        "*", _range_partition_id(), interval_start.alias("opening")
    )
    last_starts = marked.groupBy("depth", "range").agg(
        F.max("opening").alias("opening")
    )
    by_depth = Window.partitionBy("depth").orderBy("range")
    preceding = by_depth.rowsBetween(Window.unboundedPreceding, -1)
    # One row per depth and range partition.
    prior_starts = last_starts.select(
        "depth", "range", F.max("opening").over(preceding).alias("carried")
    )
    local_start = F.max("opening").over(
        Window.partitionBy("depth", "range").orderBy("place")
    )
    joined = marked.join(F.broadcast(prior_starts), ["depth", "range"])
    return joined.select(
        *suffixes.columns, F.coalesce(local_start, "carried").alias("interval")
    )


def _range_partition_id() -> Column:
    return F.shiftright("place", _ROW_BITS).alias("range")
