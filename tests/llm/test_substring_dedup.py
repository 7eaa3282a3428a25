import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_words,
    words_of,
)
from tests.support import physical_plan, rows
from tillroll.llm.substring_dedup import remove_repeated_passages


def reference_substring_dedup(texts, window: int) -> dict:
    seen, results = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        seen.update(ngrams)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id] = (len(words), len(removed), deduped_text)
    return results


def test_keeps_duplicate_50_word_passages_only_in_first_document(spark, no_broadcast):
    rng = random.Random(8)
    source = generate_words(rng, 400)
    texts = [*EDGE_CASE_TEXTS, "a " * 300, "a b " * 200, "b a " * 40, "a " * 50]
    for _ in range(120):
        start = rng.randrange(300)
        size = rng.choice([0, 13, 25, 49, 50, 51, 100])
        words = generate_words(rng, rng.randrange(70)) + source[
            start : start + size
        ] * rng.randint(1, 2)
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                words + generate_words(rng, rng.randrange(3))
            )
        )
    texts += [texts[-1], " ".join(generate_words(rng, 400_000) + source)]
    result_df = remove_repeated_passages(make_docs_df(spark, texts))
    assert collect_by_id(
        result_df, "n_words", "n_removed", "text"
    ) == reference_substring_dedup(texts, 50)


@pytest.mark.parametrize(("window", "doublings"), [(1, 2), (9, 0), (12, 2), (13, 4)])
def test_finds_all_duplicates_when_probes_tie(spark, window, doublings):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    result_df = remove_repeated_passages(make_docs_df(spark, texts), window, doublings)
    assert collect_by_id(
        result_df, "n_words", "n_removed", "text"
    ) == reference_substring_dedup(texts, window)


def test_null_and_equal_ids_do_not_count_as_earlier_documents(spark):
    texts = ["a b c", "a b c", "a b c", "x a b c y a b c", "q r s", "q r s"]
    docs = make_docs_df(
        spark, texts, [None, 1, 1, 2, 2, 3], extra=["survivors", "removed"]
    )
    assert rows(
        remove_repeated_passages(docs, window=3), "doc_id", "text", "removed"
    ) == [
        (None, "a b c", []),
        (1, "a b c", []),
        (1, "a b c", []),
        (2, "q r s", []),
        (2, "x y", [[1, 4], [5, 8]]),
        (3, "", [[0, 3]]),
    ]


def test_all_levels_reuse_one_text_shuffle(spark, tmp_path, no_broadcast):
    make_docs_df(spark, ["a " * 60] * 2).write.parquet(str(tmp_path / "docs"))
    result_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    result_df.collect()
    assert physical_plan(result_df).count(") ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0
