"""Flat-array storage for the words in a batch of texts, and 64-bit fingerprints of word n-grams."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.workers import sizes_to_offsets, concat_ranges

# The two multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_FINISH = np.uint64(0x94D049BB133111EB)


@dataclass
class TokenizedTexts:
    """A batch of tokenized texts, where text ``i`` has the words ``flat[bounds[i]:bounds[i + 1]]``."""

    flat: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. Null texts are treated as empty."""
        return cls.among(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def among(cls, tokens: pa.ListArray) -> Self:
        """Build a batch from pre-split texts, dropping empty tokens."""
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.look_up(fingerprints)

    def look_up(self, lookup_fn: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
        """Apply ``lookup_fn`` to the distinct words and map the results back to every occurrence."""
        encoded = self.flat.dictionary_encode()
        return lookup_fn(encoded.dictionary)[encoded.indices.to_numpy()]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start offsets in ``flat`` of all windows that fit within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


def fingerprints(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays element-wise with an order-sensitive hash."""
    mixed = first * _SPREAD
    mixed += second
    mixed ^= mixed >> np.uint64(29)
    mixed *= _FINISH
    mixed ^= mixed >> np.uint64(32)
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The last two merged spans may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = merge(values[:-step], values[step:])
        span += step
    return values
