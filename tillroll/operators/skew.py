"""Skew-aware joins and row expansion, for data where one key may hold a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.cluster import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    shuffle_width,
)
from tillroll.scratch import materialize

_MAX_HOT_KEYS = 2000
_ROWS_PER_SKETCHED_ROW = 16
_COPIES_PER_RUN = 100_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row, or a small bounded number of rows, per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Spark broadcasts a lookup within
    the session's broadcast threshold; one that may be larger is materialized first to measure its
    size. Above the threshold both sides are shuffled, and hot keys are salted across tasks, with
    their lookup rows replicated for each salt.

    If given, ``source`` is used for hot key detection. Pass the input as it was before upstream
    joins to avoid computing those joins twice.
    """
    if fits_broadcast(lookup):
        return _join_on_keys(df, lookup, keys, how, match_nulls)
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return _join_on_keys(df, lookup, keys, how, match_nulls)

    num_partitions = shuffle_width(df.sparkSession)
    is_hot = _is_hot_key(df if source is None else source, keys, num_partitions)
    if is_hot is None:
        return _join_on_keys(df, lookup, keys, how, match_nulls)
    # Salt by source partition ID: unlike a random number it is stable across task retries, and
    # unlike a row hash it also distributes identical rows.
    salt = F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    df = df.withColumn("_salt", salt)
    lookup = lookup.withColumn("_salt", F.explode(salts))
    return _join_on_keys(df, lookup, [*keys, "_salt"], how, match_nulls).drop("_salt")


def popular_first_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner ``lookup_join`` where a minority of keys, such as best sellers, has most rows.

    If the lookup exceeds the broadcast threshold, its most frequently used rows are broadcast, up
    to that threshold. Only rows with the remaining keys are shuffled.
    """
    spark, max_broadcast_rows = df.sparkSession, 0
    if get_broadcast_threshold(spark) > 0 and not fits_broadcast(lookup):
        lookup = materialize(lookup)
        max_broadcast_rows = (
            lookup.count()
            * get_broadcast_threshold(spark)
            // estimate_size_bytes(lookup)
        )
    # If every key that could overload a task fits in the broadcast, the rest need no salting.
    if max_broadcast_rows < 2 * shuffle_width(spark) or fits_broadcast(lookup):
        return lookup_join(df, lookup, keys, match_nulls=match_nulls, source=source)

    hot_keys = _find_hot_keys(
        df if source is None else source, keys, max_broadcast_rows
    )
    hot_lookup = F.broadcast(
        materialize(_join_on_keys(lookup, hot_keys, keys, "left_semi", match_nulls))
    )
    cold_rows = _join_on_keys(df, hot_lookup, keys, "left_anti", match_nulls)
    shuffled = _join_on_keys(cold_rows, lookup, keys, "inner", match_nulls)
    return _join_on_keys(df, hot_lookup, keys, "inner", match_nulls).unionByName(
        shuffled
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` per group as ``output_col``, treating null keys as equal.

    Non-skewed groups use a window, which costs one shuffle. Rows of the few hot groups are not
    shuffled: their minimum is aggregated separately and joined back.
    """
    # Putting the hash first lets the window sort on a single number instead of all the keys.
    minimum = F.min(value).over(Window.partitionBy(F.xxhash64(*keys), *keys))
    is_hot = _is_hot_key(df, keys, shuffle_width(df.sparkSession))
    if is_hot is None:
        return df.withColumn(output_col, minimum)
    hot_rows = df.filter(is_hot)
    minima = hot_rows.groupBy(*keys).agg(F.min(value).alias(output_col))
    cold_rows = df.filter(~is_hot).withColumn(output_col, minimum)
    return cold_rows.unionByName(lookup_join(hot_rows, minima, keys, match_nulls=True))


def _is_hot_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> Column | None:
    """Build a predicate for keys with over half a task's share of rows, or None if there are none.

    Uses one top-k sketch per task. A small sample suffices, and the result affects only the plan.
    """
    df = _sample_keys(df, keys)
    fingerprint = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in keys)
    )
    top_k_expr = F.expr(
        f"approx_top_k(fingerprint, {min(2 * num_partitions, _MAX_HOT_KEYS)})"
    )
    total, top_k = (
        df.select(fingerprint.alias("fingerprint"))
        .agg(F.count("*"), top_k_expr)
        .first()
    )
    hot_fingerprints = [
        item for item, count in top_k if count * 2 * num_partitions > total
    ]
    return fingerprint.isin(hot_fingerprints) if hot_fingerprints else None


def _find_hot_keys(df: DataFrame, keys: Sequence[str], max_keys: int) -> DataFrame:
    """Return up to about ``max_keys`` most frequent keys. The selection affects only the plan."""
    tie_break = F.pmod(F.xxhash64(*keys), F.lit(1024)) / 1024
    counts = _sample_keys(df, keys).groupBy(*keys).count()
    frequencies = materialize(
        counts.select(*keys, (F.col("count") + tie_break).alias("_uses"))
    )
    if (num_keys := frequencies.count()) > max_keys:
        (cutoff,) = frequencies.agg(
            F.percentile_approx("_uses", 1 - max_keys / num_keys)
        ).first()
        frequencies = frequencies.filter(F.col("_uses") > cutoff)
    return frequencies.select(*keys)


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_sampled = (
        F.xxhash64(F.monotonically_increasing_id()) % _ROWS_PER_SKETCHED_ROW == 0
    )
    return df.select(*keys).filter(is_sampled)


def _join_on_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def expand_row_counts(
    row_counts: DataFrame, chunk_size: int = _COPIES_PER_RUN
) -> DataFrame:
    """Invert ``groupBy(...).count()``: repeat each row ``count`` times, numbering ``copy`` from 1.

    Large counts are split into chunks that are expanded by different tasks.
    """
    count = F.col("count")
    small_counts = row_counts.filter(count.between(1, chunk_size)).withColumn(
        "_first", F.lit(1)
    )
    large_counts = (
        row_counts.filter(count > chunk_size)
        .withColumn("_first", F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size))))
        .repartition(shuffle_width(row_counts.sparkSession), "_first", "count")
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + chunk_size - 1, count)
    )
    return (
        small_counts.union(large_counts)
        .withColumn("copy", F.explode(copy_numbers))
        .drop("_first", "count")
    )
