"""Exact top-k maximum inner product search using tiled matrix multiplication.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, so
neither side is broadcast or collected. Each task multiplies a block by a shard and keeps the top k
per query. These partial results are then merged by tree aggregation.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus
from tillroll.llm.workers import sizes_to_offsets, ship_library

_QUERIES_PER_MATMUL = 128
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = "query_id long, shard long, hits array<struct<loss: long, vec_id: long>>"


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, each ``embedding`` quantized as ``floor(scale * x)``.

    Rows with a null id, a null embedding or a null or non-finite component are dropped.
    Components are clamped to the range of a long.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(values, lambda value: F.floor(value * scale)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    block_rows: int = 16_384,
    shard_rows: int = 16_384,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of ``quantize``; other columns are ignored. A query never
    matches its own id, and ties go to the smaller id. Queries are deduplicated by id, keeping the
    smallest vector; candidates are not deduplicated. Shorter vectors are zero-padded, and scores
    are clamped to the range of a long. Larger tiles reduce row replication but need more memory
    per task.
    """
    ship_library(queries.sparkSession)
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.select(
            "vec_id",
            "vector",
            F.lit(bucket_col == "block").alias("is_query"),
            F.pmod(F.xxhash64("vec_id", "vector"), n_buckets).alias(bucket_col),
        ).withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))),
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiles = assign_tiles(queries, "block", n_blocks, "shard", n_shards).unionByName(
        assign_tiles(candidates, "shard", n_shards, "block", n_blocks)
    )
    hit_lists = tiles.groupBy("block", "shard").applyInArrow(search, _HITS_SCHEMA)
    while n_shards > 1:
        top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        parent = F.floor(F.col("shard") / fan_in).alias("shard")
        hit_lists = hit_lists.groupBy("query_id", parent).agg(top_hits.alias("hits"))
        n_shards = math.ceil(n_shards / fan_in)
    return hit_lists.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.loss")).alias("score"),
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` in one tile as (negated score, id) pairs, sorted ascending."""
    tile = tile.sort_by([("is_query", "descending"), ("vec_id", "ascending")])
    n_queries = pc.sum(tile["is_query"]).as_py()
    query_ids, candidate_ids = np.split(tile["vec_id"].to_numpy(), [n_queries])
    queries, candidates = np.split(
        _to_matrix(tile["vector"].combine_chunks()), [n_queries]
    )

    hit_batches = [np.empty((3, 0), np.int64)]
    for start in range(0, n_queries if len(candidate_ids) else 0, _QUERIES_PER_MATMUL):
        batch = slice(start, start + _QUERIES_PER_MATMUL)
        scores = queries[batch] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-_INT64_INFO.max, _INT64_INFO.max)
        scores = scores.astype(np.int64)
        scores[query_ids[batch, None] == candidate_ids] = _INT64_INFO.min
        rows, columns = _top_k_indices(scores, k)
        hit_batches.append(
            np.stack([candidate_ids[columns], -scores[rows, columns], rows + start])
        )
    hits = np.concatenate(hit_batches, axis=1)
    hit_ids, negated_scores, rows = hits[:, np.lexsort(hits)]
    hit_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=n_queries)),
        pa.StructArray.from_arrays([negated_scores, hit_ids], ["loss", "vec_id"]),
    )
    return pa.table(
        {"query_id": query_ids, "shard": tile["shard"][:n_queries], "hits": hit_lists}
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as rows, using the fastest dtype that keeps all inner products exact."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    max_squared_norm = np.square(matrix, dtype=np.float64).sum(axis=1).max()
    if max_squared_norm < 2**24:
        return matrix.astype(np.float32)
    return matrix.astype(np.float64 if max_squared_norm < 2**52 else object)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores, leftmost on ties, without a full sort."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > cutoff
    tied = (scores == cutoff) & (cutoff > _INT64_INFO.min)
    n_remaining = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= n_remaining))
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches among all embeddings for each one whose id is a multiple of 20."""
    vectors = quantize(corpus.read_embeddings(spark, data_dir))
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors)
