import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_words,
    words_of,
)
from tests.support import physical_plan, rows
from tillroll.llm.quality_rules import clean_lines

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SENTENCE = "The harbour was quiet that morning, and the boats had not yet left."


def measure(text) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeat_indices),
        len(words) < 10 or 100 * len(repeat_indices) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(4)
    fragments = ["a", "a", "b", "#", "é|", " ", " ", " ", "\n", "\r", "\t"]
    at_threshold = [*"abcde", *map(str, range(40)), *"abcde"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)),
        *("a " * count for count in range(12)),
        " ".join(at_threshold),
        " ".join(at_threshold[:5] + at_threshold[6:]),
        " ".join(generate_words(rng, 60_000) + at_threshold * 400),
    ]
    actual = collect_by_id(clean_lines(make_docs_df(spark, texts)), *METRIC_COLUMNS)
    assert actual == dict(enumerate(map(measure, texts)))


def test_each_rule_removes_only_matching_lines(spark):
    cases = {
        "Home | Products | Contact": (1, 0, 0),
        "Shop > Garden > Tools": (1, 0, 0),
        " Read more… ": (1, 0, 0),
        "We use cookies to improve this site.": (0, 1, 0),
        "Example Ltd. All Rights Reserved.": (0, 1, 0),
        "Posted by J. Doe": (0, 0, 1),
        "cheap shoes best shoes buy shoes online discount shoes sale": (0, 0, 1),
        "WIN!! BIG!! NOW!! $$$ TODAY!!": (0, 0, 1),
        'She said: "Stay."\r': (0, 0, 0),
        "It was late. Nobody knew where the road would take them next and": (0, 0, 0),
        f"{SENTENCE * 3} They never read the terms of use.": (0, 0, 0),
        "  ": (0, 0, 0),
    }
    texts = [f"{SENTENCE}\n{line}" for line in cases]
    count_cols = ("n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines")
    assert collect_by_id(
        clean_lines(make_docs_df(spark, texts)), *count_cols, "clean_text"
    ) == {
        doc_id: (*removed_counts, SENTENCE if any(removed_counts) else texts[doc_id])
        for doc_id, removed_counts in enumerate(cases.values())
    }


def test_keeps_document_with_at_most_half_of_characters_removed(spark):
    n_chars = len(SENTENCE.replace(" ", ""))
    texts = [
        f"{SENTENCE}\n{'x' * n_chars}",
        f"{SENTENCE}\n{'x' * (n_chars + 1)}",
        "Too short.",
        None,
    ]
    assert collect_by_id(
        clean_lines(make_docs_df(spark, texts)), "kept", "lost_chars"
    ) == {
        0: (True, n_chars),
        1: (False, n_chars + 1),
        2: (False, 0),
        3: (False, 0),
    }


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs = make_docs_df(
        spark, [SENTENCE] * 3, [None, 1, 1], extra=["kept", "words", "lines", "row"]
    )
    assert rows(clean_lines(docs), "doc_id", "kept", "words", "row") == [
        (doc_id, True, "extra", "extra") for doc_id in (None, 1, 1)
    ]
    assert clean_lines(make_docs_df(spark, [])).count() == 0


def test_cleaning_uses_no_shuffle_or_python_udf(spark):
    plan = physical_plan(clean_lines(spark.range(1).selectExpr("string(id) as text")))
    assert "Exchange" not in plan and "Python" not in plan
