"""Deduplicate passages across documents using level-wise doubling, keeping the earliest copy.

Shuffling a fingerprint of every 50-word window would move more bytes than the corpus contains.
Instead, each window is first represented by a short probe: its minimizer, the 13-gram with the
smallest fingerprint. Only probes shared by two documents are extended to 25 words, and only those
still shared to the full window. Equal windows have equal probes at every level, so no duplicate is
missed. Adjacent windows usually share a probe, so the first level shuffles one per twenty words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm import corpus
from tillroll.llm.words import TokenizedTexts, combine, reduce_sliding_windows
from tillroll.llm.workers import sizes_to_offsets, ship_library, slice_text_batches

_POSITION_MASK = np.uint64(0xFFFFFFFF)
_PROBE_SCHEMA = "fingerprint long, doc_id long, leads boolean, shared boolean"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, removed array<array<long>>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, doublings: int = 2
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Each input row yields ``doc_id``, ``text`` (the remaining words, joined by spaces), ``n_words``,
    ``n_removed`` and ``removed``, the word index ranges as [start, end). Windows are taken from the
    original input and compared by 64-bit fingerprint. Duplicates within a document, or among rows
    with the same id, are kept. Null text is treated as empty. Rows with a null id are kept but
    excluded from matching. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    lengths = sorted({-(-window // 2**level) for level in range(doublings + 1)})
    texts = docs.select("doc_id", "text").to(
        StructType.fromDDL("doc_id long, text string")
    )
    with_id = texts.filter("doc_id is not null")
    without_id = texts.filter("doc_id is null")

    # All levels form one query plan, so they reuse a single shuffle of the texts, and Spark skips
    # the remaining levels as soon as one finds no shared probes.
    candidates = with_id
    for level in range(1, len(lengths) + 1):
        probes = candidates.mapInArrow(
            partial(_generate_probes, lengths[:level], window), _PROBE_SCHEMA
        )
        shared_probes = _find_shared_probes(probes, only_later=level == len(lengths))
        candidates = with_id.join(shared_probes, "doc_id")
    joined = with_id.join(shared_probes, "doc_id", "left").unionByName(
        without_id, allowMissingColumns=True
    )
    return joined.mapInArrow(partial(_remove_duplicate_windows, window), _RESULT_SCHEMA)


def _find_shared_probes(probes: DataFrame, only_later: bool) -> DataFrame:
    """Return each document's probes found in another document (an earlier one if ``only_later``).

    Only a probe's first occurrence in each batch slice is compared across slices. The rest are
    known duplicates and are also partitioned by document, so a very common passage causes no skew.
    """
    by_fingerprint = Window.partitionBy(
        "fingerprint", F.when(~F.col("leads"), F.col("doc_id"))
    )
    if only_later:
        has_match = ~F.col("leads") | (
            F.col("doc_id") > F.min("doc_id").over(by_fingerprint)
        )
    else:
        has_match = F.col("shared") | (F.count("*").over(by_fingerprint) > 1)
    matched = probes.withColumn("survives", has_match).filter("survives")
    by_document = (
        matched.select("doc_id", "fingerprint").repartition("doc_id").groupBy("doc_id")
    )
    return by_document.agg(F.collect_list("fingerprint").alias("survivors"))


def _generate_probes(
    lengths: list[int], window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct probes of the last length, extended from its shared probes."""
    for batch in slice_text_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        starts = words.window_starts(window)
        length = lengths[0]
        hashes = reduce_sliding_windows(words.hashes, length)
        # Pack the position into the low bits so a sliding minimum finds the leftmost smallest hash.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = reduce_sliding_windows(packed, window - length + 1, np.minimum)[
            starts
        ]
        positions = (minimizers & _POSITION_MASK).astype(np.int64)
        for next_length in lengths[1:]:
            if next_length == lengths[-1]:
                is_shared = _is_shared_probe(
                    batch, words.owners[positions], hashes[positions]
                )
                starts = starts[is_shared]
                positions = positions[is_shared]
            # Extend the probe to the right, or to the left if it would overrun its window.
            left_starts = np.maximum(starts, positions + length - next_length)
            positions = np.where(
                positions + next_length <= starts + window, positions, left_starts
            )
            hashes = reduce_sliding_windows(words.hashes, next_length)
            length = next_length
        positions = np.flatnonzero(np.bincount(positions))
        yield _deduplicate_slice_probes(
            hashes[positions], batch["doc_id"].to_numpy()[words.owners[positions]]
        )


def _deduplicate_slice_probes(
    hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Deduplicate probes per document, flagging first occurrences and cross-document matches."""
    order = np.lexsort((doc_ids, hashes))
    hashes, doc_ids = hashes[order], doc_ids[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    distinct = is_first | (doc_ids != np.roll(doc_ids, 1))
    hashes = hashes[distinct]
    doc_ids = doc_ids[distinct]
    is_first = is_first[distinct]
    is_shared = ~(is_first & np.roll(is_first, -1))
    return pa.record_batch(
        {
            "fingerprint": hashes.view(np.int64),
            "doc_id": doc_ids,
            "leads": is_first,
            "shared": is_shared,
        }
    )


def _is_shared_probe(
    batch: pa.RecordBatch, row_indices: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return whether each fingerprint is in the ``survivors`` list of its source row."""
    shared_probes = batch["survivors"]
    sizes = pc.list_value_length(shared_probes).fill_null(0).to_numpy()
    shared_rows = np.repeat(np.arange(len(batch), dtype=np.uint64), sizes)
    shared_keys = combine(
        shared_probes.flatten().to_numpy().view(np.uint64), shared_rows
    )
    lookup_keys = combine(hashes, row_indices.astype(np.uint64))
    return pc.is_in(lookup_keys, pa.array(shared_keys)).to_numpy(zero_copy_only=False)


def _remove_duplicate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        starts = words.window_starts(window)
        hashes = reduce_sliding_windows(words.hashes, window)
        starts = starts[_is_shared_probe(batch, words.owners[starts], hashes[starts])]

        row_indices = words.owners[starts]
        is_new_span = (np.diff(starts, prepend=0) > window) | (
            np.diff(row_indices, prepend=-1) > 0
        )
        spans = np.column_stack(
            [starts[is_new_span], starts[np.roll(is_new_span, -1)] + window]
        )
        row_indices = row_indices[is_new_span]
        keep = np.ones(len(words.flat), bool)
        removed = [[] for _ in range(len(batch))]
        for row, (start, end) in zip(row_indices, spans, strict=True):
            keep[start:end] = False
            removed[row].append([start - words.bounds[row], end - words.bounds[row]])

        kept_offsets = sizes_to_offsets(keep)[words.bounds]
        kept_words = pa.ListArray.from_arrays(
            kept_offsets, words.flat.filter(keep).cast(pa.string())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(kept_words, " "),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "removed": pa.array(removed, pa.list_(pa.list_(pa.int64()))),
            }
        )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return word counts and a digest of each remaining text."""
    return remove_repeated_passages(corpus.read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
