"""Per-task helpers for the Jaccard join: n-gram hashing, MinHash LSH banding and exact overlaps."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillroll.llm.words import TokenizedTexts, combine, reduce_sliding_windows
from tillroll.llm.workers import sizes_to_offsets, concat_ranges

_CELLS_PER_MATMUL = 4_000_000


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding that reaches ``recall`` at the similarity threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per n-gram set. Sets must be contiguous and non-empty."""
        values = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
        starts = sizes_to_offsets(counts)[:-1]
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        # Odd multipliers permute the odd integers, which suffices for well-mixed n-gram hashes.
        multipliers = combine(seeds, seeds).astype(np.uint32) | 1
        hashes = np.repeat(
            np.arange(self.bands, dtype=np.uint64)[:, None], len(counts), axis=1
        )
        permuted = np.empty_like(values)
        for band, multiplier in zip(
            np.repeat(range(self.bands), self.rows), multipliers, strict=True
        ):
            minhashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            hashes[band] = combine(hashes[band], minhashes)
        return hashes.T.view(np.int64)


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all word n-grams and the number of n-grams per text.

    A text with fewer than ``n`` words is padded to one n-gram. A text without words yields none.
    """
    tokenized = TokenizedTexts.of(texts)
    padded_counts = np.where(tokenized.counts > 0, np.maximum(tokenized.counts, n), 0)
    starts = sizes_to_offsets(padded_counts)[:-1]
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(starts, tokenized.counts)] = tokenized.hashes
    counts = np.maximum(padded_counts - n + 1, 0)
    return reduce_sliding_windows(padded, n)[concat_ranges(starts, counts)], counts


def count_shared_ngrams(texts: pa.Array, n: int) -> np.ndarray:
    """Return the pairwise intersection sizes of the n-gram sets, with set sizes on the diagonal."""
    ngrams, counts = hash_ngrams(texts, n)
    n_texts = len(counts)
    ngram_idx = np.unique(ngrams, return_inverse=True)[1]
    flat_idx = np.sort(ngram_idx * n_texts + np.repeat(np.arange(n_texts), counts))
    ngram_idx, text_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_idx, minlength=n_texts)

    is_shared = np.bincount(ngram_idx) > 1
    shared_mask = is_shared[ngram_idx]
    ngram_idx = (np.cumsum(is_shared) - 1)[ngram_idx[shared_mask]]
    text_idx = text_idx[shared_mask]
    overlaps = np.zeros((n_texts, n_texts), np.int64)
    block_width = math.ceil(_CELLS_PER_MATMUL / n_texts)
    for block_start in range(0, is_shared.sum(), block_width):
        block = slice(
            *np.searchsorted(ngram_idx, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (n_texts, ngram_idx[block][-1] - block_start + 1), np.float32
        )
        incidence[text_idx[block], ngram_idx[block] - block_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps
