import math
import random

import pytest

from tests.support import rows
from tillroll.cluster import create_small_df
from tillroll.llm.top_k import quantize, top_inner_products


def make_vectors_df(spark, embeddings):
    df = create_small_df(
        spark, embeddings, {"vec_id": "bigint", "embedding": "array<double>"}
    )
    return quantize(df.selectExpr("*", "1 as vector")).selectExpr("*", "1 as shard")


@pytest.mark.parametrize("scale", [1, 3_001, 9_000_001])
def test_tiled_search_with_tree_merge_matches_brute_force(spark, scale):
    rng = random.Random(9)
    components = [-0.51 * scale, -0.01, 0.0, 0.3, 1.0 * scale]
    embeddings = {vec_id: rng.choices(components, k=3) for vec_id in range(-20, 130)}
    quantized = {
        key: [math.floor(64 * x) for x in vector] for key, vector in embeddings.items()
    }
    expected = []
    for query_id in range(-20, 130, 10):
        ranked = sorted(
            (-math.sumprod(quantized[query_id], quantized[key]), key)
            for key in quantized
        )
        top_hits = [hit for hit in ranked if hit[1] != query_id][:20]
        expected += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(top_hits, 1)
        ]
    vectors_df = make_vectors_df(spark, embeddings.items())
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, block_rows=4, shard_rows=30, fan_in=2
    )
    assert rows(result_df) == expected


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        (None, [1.0]),
        (7, None),
        (8, [None]),
        (9, [math.nan]),
        (10, [-math.inf]),
    ]
    valid = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [1e30]),
    ]
    vectors_df = make_vectors_df(spark, invalid + valid)
    assert rows(
        top_inner_products(vectors_df.filter("vec_id % 10 = 0"), vectors_df)
    ) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 4096),
        (0, 3, 1, 4096),
        (0, 4, 2, 0),
    ]


def test_returns_empty_without_queries_or_other_candidates(spark):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    for queries_df, candidates_df in [
        (empty_df, empty_df),
        (single_df, empty_df),
        (empty_df, single_df),
        (single_df, single_df),
    ]:
        assert top_inner_products(queries_df, candidates_df).count() == 0
