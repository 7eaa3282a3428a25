import math
import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, generate_words
from tests.support import rows
from tillroll.llm import packing
from tillroll.llm.corpus import get_tokenizer_path


def encode_with_eos(tokenizer, text) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_token_ids_split_at_capacity(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's 12 o'clock!!<|endoftext|> Go.",
        "a " * 15,
        "a " * 16,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (
            doc_id,
            start // 16,
            start,
            len(ids[start : start + 16]),
            ids[start : start + 16],
        )
        for doc_id, ids in enumerate(encode_with_eos(tokenizer, text) for text in texts)
        for start in range(0, len(ids), 16)
    ]
    docs = make_docs_df(spark, texts, extra=["piece", "ids"])
    actual = rows(
        packing.tokenize_and_chunk(docs, get_tokenizer_path(name), capacity=16)
    )
    assert [(*row[:4], list(array("I", row[4]))) for row in actual] == expected


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    gaps = []
    for length, assigned_bin, offset in zip(
        lengths, *packing.pack_sum_of_squares(np.array(lengths), 12)
    ):
        cost_by_bin = {
            bin_id: (
                sum_of_squares([*gaps[:bin_id], gap - length, *gaps[bin_id + 1 :]]),
                gap,
            )
            for bin_id, gap in enumerate(gaps)
            if gap >= length
        }
        if cost_by_bin:
            assert cost_by_bin[assigned_bin] == min(cost_by_bin.values())
        else:
            assert assigned_bin == len(gaps)
            gaps.append(12)
        assert offset == 12 - gaps[assigned_bin]
        gaps[assigned_bin] -= length


def test_packing_plan_is_contiguous_and_near_optimal(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, int(rng.lognormvariate(5, 1.2))))
        for _ in range(400)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    seq_lengths = defaultdict(int)
    for chunk in (
        packing.build_packing_plan(make_docs_df(spark, texts))
        .orderBy("offset")
        .collect()
    ):
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        ids = encode_with_eos(tokenizer, texts[chunk.doc_id])[
            chunk.start : chunk.start + 2048
        ]
        assert chunk.ids_crc32 == zlib.crc32(array("I", ids).tobytes())
    assert max(seq_lengths.values()) <= 2048
    assert sum(seq_lengths.values()) == sum(
        len(encode_with_eos(tokenizer, text)) for text in texts
    )
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 2048) + 1


def test_multi_group_packing_keeps_all_rows_including_null_and_duplicate_ids(spark):
    docs = make_docs_df(spark, ["a b c"] * 40, ids=[None, None, 1, 1, *range(2, 38)])
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path("word_bpe_49k.json"), capacity=8
    )
    packed_df = packing.pack(
        chunks_df.selectExpr("*", "1 as offset", "2 as group"), 8, group_size=10
    )
    assert rows(packed_df.select("group").distinct()) == [2]
    sequences = packing.assemble_sequences(packed_df).collect()
    assert sum(len(seq.doc_ids) for seq in sequences) == 40
    assert 20 <= len(sequences) <= 22
    assert all(
        seq.ids == chunks_df.first().ids * len(seq.lengths) for seq in sequences[:2]
    )


def test_empty_input_returns_empty_plan(spark):
    assert packing.build_packing_plan(make_docs_df(spark, [])).count() == 0
