import random

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df
from tests.support import physical_plan, rows
from tillroll.llm import sharding


def reference_shard_assignments(docs, limit: int) -> list[tuple]:
    """Return (hash, shard, depth, shard bytes) for each row, using in-memory extendible hashing."""

    def split(items, shard, depth):
        shard_bytes = sum(n_bytes for _, n_bytes in items)
        if shard_bytes <= limit or len({row_hash for row_hash, _ in items}) == 1:
            return [(row_hash, shard, depth, shard_bytes) for row_hash, _ in items]
        buckets = (
            [item for item in items if item[0] >> (63 - depth) & 1 == bit]
            for bit in (0, 1)
        )
        return sum(
            (
                split(bucket, 2 * shard + bit, depth + 1)
                for bit, bucket in enumerate(buckets)
            ),
            [],
        )

    sizes_df = docs.selectExpr(
        "xxhash64(doc_id, text)", "coalesce(octet_length(text), 0)"
    )
    return sorted(split(rows(sizes_df), 1, 0))


def collect_shard_assignments(docs, limit: int) -> list[tuple]:
    sharded_df = sharding.assign_shards(docs, limit)
    return rows(
        sharded_df.selectExpr("xxhash64(doc_id, text)", "shard", "depth", "shard_bytes")
    )


@pytest.fixture
def docs(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *("é" * rng.randrange(200) for _ in range(300)),
        *["y" * 400] * 4,
    ]
    ids = [None, None, *range(len(texts) - 6), 7, 7, 7, 8]
    return make_docs_df(spark, texts, ids, extra=["shard", "address", "row", "bytes"])


@pytest.mark.parametrize("limit", [400, 5_000, 10**9])
def test_only_oversized_buckets_split(docs, limit):
    assert collect_shard_assignments(docs, limit) == reference_shard_assignments(
        docs, limit
    )


def test_shards_match_reference_without_broadcast_join(docs, no_broadcast):
    assert collect_shard_assignments(docs, 40_000) == reference_shard_assignments(
        docs, 40_000
    )


def test_bucket_exactly_at_size_limit_is_not_split(spark):
    docs = make_docs_df(spark, ["ab", "cd"])
    assert rows(sharding.directory(docs, 4)) == [(1, 0, 4)]
    assert rows(sharding.directory(docs, 3), "shard_bytes") == [2, 2]


def test_writes_one_file_per_shard_and_preserves_rows(docs, tmp_path):
    written_df = sharding.write_shards(docs, str(tmp_path / "shards"), 40_000)
    assert rows(written_df, "doc_id", "text", "row") == rows(
        docs, "doc_id", "text", "row"
    )
    partition_dirs = [path.parent.name for path in tmp_path.rglob("*.parquet")]
    assert sorted(partition_dirs) == sorted(
        f"shard={n}" for n in rows(written_df.select("shard").distinct())
    )


def test_empty_input_has_no_shards_and_sharding_uses_no_python_udf(spark, tmp_path):
    assert (
        sharding.write_shards(make_docs_df(spark, []), str(tmp_path / "shards")).count()
        == 0
    )
    assert "Python" not in physical_plan(
        sharding.assign_shards(make_docs_df(spark, ["a"]))
    )
