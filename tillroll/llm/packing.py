"""Pack tokenized documents into fixed-capacity training sequences.

Uses sum-of-squares bin packing (Csirik et al., JACM 2006): each chunk is placed to minimize the
sum, over all gap sizes, of the squared number of open sequences with that gap (remaining capacity).
This keeps a few sequences open at every gap size, so that later chunks can find an exact fit.
"""

import math
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillroll.llm import corpus, word_memo
from tillroll.llm.words import TokenizedTexts
from tillroll.llm.workers import ship_library, slice_text_batches
from tillroll.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048

_TOKEN_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_ARROW_TYPES = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks if it exceeds ``capacity``.

    Output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing
    only ``eos_id``. Rows with null or duplicate ids are processed too. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(tokenizer_json)
        eos_bytes = array("I", [eos_id]).tobytes()
        for batch in slice_text_batches(batches):
            chunks, encoded = [], encode(batch["text"])
            for doc_id, packed_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                token_bytes = packed_ids.as_py() + eos_bytes
                for chunk_idx, start in enumerate(
                    range(0, len(token_bytes) // _TOKEN_ID_BYTES, capacity)
                ):
                    chunk = token_bytes[
                        start * _TOKEN_ID_BYTES : (start + capacity) * _TOKEN_ID_BYTES
                    ]
                    chunks.append(
                        (doc_id, chunk_idx, start, len(chunk) // _TOKEN_ID_BYTES, chunk)
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunks, pa.struct(_CHUNK_ARROW_TYPES))
            )

    return corpus.select_id_and_text(docs).mapInArrow(chunk_batches, _CHUNK_SCHEMA)


@lru_cache(1)
def _get_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.BinaryArray]:
    """Return a function that encodes texts as packed token ids.

    If the tokenizer discards whitespace, words are encoded individually and cached. Each Python
    worker keeps its encoder, so the word cache is reused across tasks.
    """
    encode = partial(
        Tokenizer.from_str(tokenizer_json).encode, add_special_tokens=False
    )

    def encode_batch(texts: list[str]) -> pa.BinaryArray:
        encoded = encode(texts, is_pretokenized=True)
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(texts) + 1))
            * _TOKEN_ID_BYTES
        )
        buffers = map(pa.py_buffer, [offsets.astype(np.int32), array("I", encoded.ids)])
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, *buffers])

    if (
        encode(" to  be\n\t. ").ids
        != encode(["to", "be", "."], is_pretokenized=True).ids
    ):
        return lambda texts: pa.concat_arrays(
            [encode_batch([text]) for text in texts.to_pylist()]
        )
    cache = word_memo.WordTokenCache(encode_batch)
    return lambda texts: cache.joined(TokenizedTexts.of(texts))


def pack(
    chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, group_size: int = 32_768
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Chunks are
    hash-partitioned into groups of about ``group_size``, each packed by one task, longest first.
    Ties are broken by ``doc_id`` and ``piece``, so the result does not depend on input partitioning.
    """
    ship_library(chunks.sparkSession)
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    n_groups = max(1, math.ceil(materialized.count() / group_size))

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(table["row"]).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = pack_sum_of_squares(table["length"].to_numpy(), capacity)
        with_sequence_id = table.append_column(
            "sequence_id", pa.array(bins * n_groups + key[0].as_py())
        )
        return with_sequence_id.append_column("offset", pa.array(offsets))

    group_key = F.pmod(F.xxhash64("doc_id", "piece", "length"), n_groups).alias("group")
    output_schema = (
        StructType([*materialized.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    keyed_chunks = materialized.select(group_key, F.struct("*").alias("row"))
    return keyed_chunks.groupBy("group").applyInArrow(pack_group, output_schema)


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin and offset.

    Only open bins with enough room are considered, and ties go to the tightest fit. A new bin is
    opened only when none fits: the input is finite, so a speculatively opened bin may never fill.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    gap_counts = np.zeros(capacity, np.int64)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_bins = 0
    for i, length in enumerate(lengths.tolist()):
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            # The old gap's count drops by one. The new gap's rises by one, unless the bin is full.
            cost_delta = (2 * gap_counts[residual_gaps] + 1) * (residual_gaps > 0) - (
                2 * gap_counts[residual_gaps + length] - 1
            )
            gap = residual_gaps[cost_delta.argmin()] + length
            gap_counts[gap] -= 1
            bin_id = open_bins[gap].pop()
        else:
            gap, bin_id, n_bins = capacity, n_bins, n_bins + 1
        bins[i], offsets[i] = bin_id, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            open_bins[gap - length].append(bin_id)
    return bins, offsets


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return each chunk's placement, replacing token ids with a checksum to avoid shuffling them."""
    chunks = tokenize_and_chunk(
        docs, tokenizer_path or corpus.get_tokenizer_path("word_bpe_49k.json")
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2,048-token sequences."""
    return build_packing_plan(corpus.read_documents(spark, data_dir))
