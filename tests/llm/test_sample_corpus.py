"""Check full-table jobs on the sample corpus against SQL, labels and reference implementations."""

import zlib
from hashlib import sha256

import duckdb
import pytest

from tests.llm.support import collect_by_id
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_quality_rules import METRIC_COLUMNS, measure
from tests.llm.test_secret_scan import reference_secret_spans
from tests.support import assert_same_table
from tillroll.llm import (
    corpus,
    jaccard_join,
    line_dedup,
    quality_rules,
    secret_scan,
    sentence_pieces,
    sharding,
    substring_dedup,
    top_k,
    toxicity,
)
from tillroll.sql_text import load_statement

REFERENCE_QUERIES = {
    substring_dedup.repeated_passages: "llm/words_left_by_earlier_passages",
    top_k.nearest_vectors: "llm/highest_inner_products",
}


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict:
    return dict(
        sorted(collect_by_id(corpus.read_documents(spark, data_dir), "text").items())
    )


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_result_matches_reference_query(spark, data_dir, job):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(load_statement(REFERENCE_QUERIES[job])).to_arrow_table()
    assert_same_table(job(spark, data_dir).toArrow(), expected)


def test_toxicity_model_meets_precision_and_recall_on_held_out_set(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    actual = collect_by_id(
        toxicity.toxicity_scores(spark, data_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = collect_by_id(corpus.read_labels(spark, data_dir), "toxic")
    outcomes = [(toxic, actual[n][2]) for n, toxic in labels.items() if actual[n][0]]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives >= 9 * false_negatives and true_positives >= 19 * false_positives
    )


def test_quality_filter_agrees_with_labels(spark, data_dir, texts):
    actual = collect_by_id(
        quality_rules.quality_verdicts(spark, data_dir), *METRIC_COLUMNS, "kept"
    )
    assert {n: row[:-1] for n, row in actual.items()} == {
        n: measure(t) for n, t in texts.items()
    }
    labels = collect_by_id(corpus.read_labels(spark, data_dir), "quality")
    matches = [
        actual[n][-1] == label for n, label in labels.items() if not actual[n][-2]
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_secret_digests_match_known_patterns_with_no_false_positives(
    spark, data_dir, texts
):
    actual = collect_by_id(
        secret_scan.secret_spans(spark, data_dir), "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in texts.items():
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_secret_spans(text)
        )
        assert actual[doc_id] == (
            spans.count("hex"),
            sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_near_duplicate_clusters_and_link_counts_match_brute_force(
    spark, data_dir, texts
):
    result_df = jaccard_join.near_duplicate_classes(spark, data_dir)
    assert collect_by_id(result_df, "class_id", "n_links") == reference_jaccard_join(
        list(texts.values())
    )


def test_line_dedup_keeps_each_long_line_exactly_once(spark, data_dir, texts):
    def get_long_lines(texts: dict) -> list[str]:
        lines = (line.strip() for text in texts.values() for line in text.split("\n"))
        return sorted(line for line in lines if len(line) >= 20)

    deduped_texts = collect_by_id(line_dedup.repeated_lines(spark, data_dir), "text")
    assert get_long_lines(deduped_texts) == sorted(set(get_long_lines(texts)))


def test_sentencepiece_encoding_and_sharding_preserve_every_text(
    spark, data_dir, texts
):
    encoded_df = sentence_pieces.piece_ids(spark, data_dir)
    assert collect_by_id(encoded_df, "round_trip") == dict.fromkeys(texts, True)
    byte_counts = collect_by_id(sharding.shard_manifest(spark, data_dir), "n_bytes")
    assert byte_counts == {doc_id: len(text.encode()) for doc_id, text in texts.items()}
