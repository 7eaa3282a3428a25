import random
from functools import cache
from itertools import cycle, islice

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_words,
)
from tests.support import rows
from tillroll.cluster import create_small_df
from tillroll.llm import sentence_pieces
from tillroll.llm.corpus import get_tokenizer_path
from tillroll.llm.viterbi import StreamingViterbi

SCORES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)
).map(lambda multi_char_scores: {"a": -5, "b": -4, **multi_char_scores})


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path("piece_bpe_32k.model")


@given(SCORES, st.text("ab", max_size=80))
def test_streaming_viterbi_finds_optimal_segmentation(scores, text):
    @cache
    def best_score(suffix):
        candidates = (
            scores[p] + best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        )
        return max(candidates) if suffix else 0

    pieces = list(StreamingViterbi(scores, ranks_merges=False).pieces(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_score(text)


@pytest.mark.parametrize("ranks_merges", [False, True])
def test_emits_pieces_before_end_of_input(ranks_merges):
    viterbi = StreamingViterbi({"a": -3, "b": -3, "ab": -1, "ba": -2}, ranks_merges)
    assert list(islice(viterbi.pieces(cycle("abab?")), 6)) == ["ab", "ab", "?"] * 2


def test_ids_match_sentencepiece_library_and_round_trip(spark, model_path):
    rng = random.Random(6)
    fragments = [
        *"aeinrst  \n\r\t.=é漢1",
        "    ",
        "\N{GRINNING FACE}",
        "\N{TETRAGRAM FOR CENTRE}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)),
        *(" " * count + "a" for count in range(70)),
        "<s> <unk> <0x41> are just text",
        " ".join(generate_words(rng, 20_000)),
        "".join(generate_words(rng, 20_000)),
    ]
    processor = SentencePieceProcessor(model_file=model_path)
    encoded_df = sentence_pieces.encode(
        make_docs_df(spark, texts, extra=["ids"]), model_path
    )
    assert collect_by_id(
        sentence_pieces.decode(encoded_df, model_path), "ids", "text", "round_trip"
    ) == {
        doc_id: (processor.encode(text or ""), text or "", True)
        for doc_id, text in enumerate(texts)
    }


def test_flags_every_row_that_fails_round_trip(spark, model_path):
    docs = make_docs_df(spark, ["a\N{LOWER ONE EIGHTH BLOCK}b"] * 3, [None, 1, 1])
    encoded_df = sentence_pieces.encode(docs, model_path)
    assert rows(encoded_df, "doc_id", "round_trip") == [
        (None, False),
        (1, False),
        (1, False),
    ]
    assert sentence_pieces.encode(make_docs_df(spark, []), model_path).count() == 0


def test_decode_handles_null_special_and_out_of_range_ids(spark, model_path):
    id_rows = enumerate(
        [None, [], [1, 264, 2], [264, 0], [264, None], [264, -1], [264, 99_999]]
    )
    encoded_df = create_small_df(
        spark, id_rows, {"doc_id": "bigint", "ids": "array<int>"}
    )
    text_with_unk = SentencePieceProcessor(model_file=model_path).decode([264, 0])
    actual = collect_by_id(sentence_pieces.decode(encoded_df, model_path), "text")
    assert actual == dict(enumerate(["", "", "a", *[text_with_unk] * 4]))
