"""Helpers for testing with small synthetic corpora."""

import random
import re

from pyspark.sql import functions as F

from tillroll.cluster import create_small_df

# Edge cases that break naive word splitting and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  leading and\ttrailing\r\n\r\n",
    "no\N{NO-BREAK SPACE}break and\N{EM SPACE}wide\x1fspaces\x85stay in words",
    "\N{GRINNING FACE} astral \N{MATHEMATICAL BOLD CAPITAL A}",
    "e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ 漢字\0",
    "x" * 30_000,
]


def make_docs_df(spark, texts, ids=None, extra=()):
    """Build a documents DataFrame. Ids default to 0..n-1; ``extra`` columns hold a placeholder."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    docs = create_small_df(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in extra})


def words_of(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    syllables = [
        "an",
        "ber",
        "con",
        "del",
        "en",
        "for",
        "ing",
        "la",
        "mo",
        "ter",
        "us",
        "vi",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def collect_by_id(df, *columns) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``: scalars for one column, else tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
