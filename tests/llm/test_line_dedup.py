import random
from os.path import commonprefix

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_docs_df
from tests.support import physical_plan, rows, settings
from tillroll.cluster import create_small_df
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.suffix_array import build_suffix_array

LONG = "exactly twenty chars"
SHORT = "just nineteen chars"


def reference_line_dedup(texts, min_lines: int) -> dict:
    documents = [
        list(filter(None, map(str.strip, (text or "").split("\n")))) for text in texts
    ]
    suffixes = {
        (n, i): doc[i:] for n, doc in enumerate(documents) for i in range(len(doc))
    }
    results = {}
    for doc_id, (text, lines) in enumerate(zip(texts, documents, strict=True)):
        removed, longest_repeat = set(), 0
        for i, line in enumerate(lines):
            for start, suffix in suffixes.items():
                lcp = (
                    len(commonprefix([lines[i:], suffix]))
                    if start != (doc_id, i)
                    else 0
                )
                longest_repeat = max(longest_repeat, lcp)
                if lcp and start < (doc_id, i):
                    removed.update(
                        range(i, i + (lcp if lcp >= min_lines else len(line) >= 20))
                    )
        indices = iter(range(len(lines)))
        retained = [
            s
            for s in (text or "").split("\n")
            if not s.strip() or next(indices) not in removed
        ]
        results[doc_id] = (
            text and "\n".join(retained),
            len(lines),
            len(removed),
            longest_repeat,
        )
    return results


@pytest.fixture
def many_ranges(spark):
    """Disable AQE coalescing so small tables sort in multiple range partitions, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_suffix_array_and_lcp_match_naive_sort(spark, many_ranges):
    rng = random.Random(10)
    sequences = [rng.choices([0, 0, 1, 7], k=rng.randint(1, 30)) for _ in range(30)]
    sequences += [
        [0] * 19,
        [0] * 16,
        sequences[0],
        [5, *sequences[1]],
        [*sequences[2], 5],
    ]
    sorted_suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(sequences) for i in range(len(s))
    )
    expected = [
        (sequence_id, offset, len(commonprefix([previous[0], suffix])))
        for previous, (suffix, sequence_id, offset) in zip(
            [([],), *sorted_suffixes], sorted_suffixes
        )
    ]
    df = create_small_df(
        spark, enumerate(sequences), {"sequence": "long", "symbols": "array<long>"}
    )
    result_df = (
        build_suffix_array(df).orderBy("place").select("sequence", "offset", "lcp")
    )
    assert list(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("min_lines", [2, 3])
def test_line_dedup_matches_brute_force(spark, many_ranges, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "a", " a\r", "b", "c", "d", "", " ", LONG, SHORT, None]
    texts = [
        "\n".join(
            str(rng.random()) if s is None else s
            for s in rng.choices(lines, k=count % 12)
        )
        for count in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *texts, *texts[5:12], *EDGE_CASE_TEXTS]
    result_df = remove_repeated_lines(make_docs_df(spark, texts), min_lines)
    columns = ("text", "n_lines", "n_removed", "longest_repeat")
    assert collect_by_id(result_df, *columns) == reference_line_dedup(texts, min_lines)


def test_handles_long_duplicate_run_and_edge_case_rows(spark, no_broadcast):
    large_text = "\n".join(map(str, range(30_000)))
    texts = [LONG, LONG, LONG, LONG, large_text, f"new\n{large_text}"]
    ids = [None, 1, 1, 2, 3, 4]
    docs = make_docs_df(
        spark, texts, ids, extra=["n_lines", "removed", "edition", "rest"]
    )
    result_df = remove_repeated_lines(docs)
    assert rows(result_df, "doc_id", "text", "n_removed", "removed") == [
        (None, LONG, 0, "extra"),
        (1, LONG, 0, "extra"),
        (1, LONG, 0, "extra"),
        (2, "", 1, "extra"),
        (3, large_text, 0, "extra"),
        (4, "new", 30_000, "extra"),
    ]
    assert "Python" not in physical_plan(result_df)


def test_identical_rows_count_as_one_document(spark):
    result_df = remove_repeated_lines(make_docs_df(spark, ["a\nb\nc"] * 2, [1, 1]))
    assert rows(result_df, "text", "longest_repeat") == [("a\nb\nc", 0)] * 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_docs_df(spark, [])).count() == 0
