import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_words,
    words_of,
)
from tests.support import rows
from tillroll.llm.jaccard_join import drop_near_duplicates, cluster_by_similarity
from tillroll.llm.minhash import Banding, hash_ngrams


def reference_jaccard_join(texts) -> dict:
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in map(words_of, texts)
    ]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            min_id, max_id = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return dict(enumerate(zip(cluster_ids, link_counts, strict=True)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base_doc = generate_words(rng, 120)
    long_doc = generate_words(rng, 50_000)
    numbers = list(map(str, range(900)))
    edited = [
        [w if rng.random() > 0.012 else "edit" for w in base_doc] for _ in range(90)
    ]
    chain = [numbers[start : start + 100] for start in range(0, 200, 8)]
    at_threshold = [
        numbers[400:454],
        numbers[400:444],
        numbers[500:554],
        numbers[500:543],
    ]
    same_prefix = [base_doc[:40] + generate_words(rng, 30) for _ in range(30)]
    word_lists = [
        *edited,
        *chain,
        *at_threshold,
        *same_prefix,
        long_doc,
        long_doc[900:],
        long_doc[:20_000],
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "two\twords",
        *map(" ".join, word_lists),
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    result_df = cluster_by_similarity(make_docs_df(spark, texts))
    assert collect_by_id(result_df, "class_id", "n_links") == reference_jaccard_join(
        texts
    )


def test_group_split_across_blocks_has_no_missing_or_duplicate_links(
    spark, texts, no_broadcast
):
    result_df = cluster_by_similarity(make_docs_df(spark, texts), block_texts=6)
    assert collect_by_id(result_df, "class_id", "n_links") == reference_jaccard_join(
        texts
    )


def test_banding_uses_fewest_bands_that_meet_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    pairs = [
        [f"{pair}-{word}" for word in range(size)]
        for pair in range(500)
        for size in (44, 54)
    ]
    hashes = Banding(31, 6).hashes(*hash_ngrams(pa.array(map(" ".join, pairs)), 5))
    assert np.mean(hashes[::2] == hashes[1::2]) == pytest.approx(0.8**6, abs=0.02)


def test_keeps_lowest_id_per_cluster_and_edge_case_rows(spark):
    texts = ["a b"] * 5 + [None, None]
    ids = [None, 1, 1, 2, 2, 3, 4]
    docs = make_docs_df(spark, texts, ids, extra=["class_id", "digest"])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows(deduped_df, "doc_id") == [
        None,
        1,
        1,
        3,
        4,
    ]
    assert cluster_by_similarity(make_docs_df(spark, [])).count() == 0
