import random

import pyarrow as pa

from tests.llm.support import EDGE_CASE_TEXTS, generate_words, words_of
from tillroll.llm import word_memo
from tillroll.llm.words import TokenizedTexts


def make_recording_cache() -> tuple[word_memo.WordTokenCache, list[str]]:
    """Return a cache that encodes each word as ``b"[word]"``, and a list of its cache misses."""
    cache_misses = []

    def encode(words: list[str]) -> pa.BinaryArray:
        cache_misses.extend(words)
        return pa.array([f"[{word}]".encode() for word in words])

    return word_memo.WordTokenCache(encode), cache_misses


def joined(cache: word_memo.WordTokenCache, texts: list) -> list[str]:
    return [
        ids.decode()
        for ids in cache.joined(
            TokenizedTexts.of(pa.array(texts, pa.string()))
        ).to_pylist()
    ]


def test_repeated_words_are_encoded_once():
    cache, cache_misses = make_recording_cache()
    assert joined(cache, ["to be or", None, "to be"]) == [
        "[to][be][or]",
        "",
        "[to][be]",
    ]
    assert joined(cache, ["not to be"]) == ["[not][to][be]"]
    assert sorted(cache_misses) == ["be", "not", "or", "to"]


def test_full_cache_evicts_newest_words_and_returns_same_ids(monkeypatch):
    monkeypatch.setattr(word_memo, "_MEMO_BYTES", 1000)
    cache, cache_misses = make_recording_cache()
    rng = random.Random(3)
    texts = [
        "first",
        *(" ".join(generate_words(rng, 200)) for _ in range(5)),
        *EDGE_CASE_TEXTS,
        "last",
    ]
    expected = ["".join(f"[{word}]" for word in words_of(text)) for text in texts]
    for _ in range(3):
        assert joined(cache, texts) == expected
    assert cache_misses.count("first") == 1 and cache_misses.count("last") == 3
