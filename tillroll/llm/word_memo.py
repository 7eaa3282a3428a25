"""Per-word token caching for tokenizers that encode each word independently of its context."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.words import TokenizedTexts

_MEMO_BYTES = 32 * 1024 * 1024
_WORDS_PER_CALL = 256


class WordTokenCache:
    """Size-bounded cache of words and their packed token ids, stored as two parallel arrays."""

    def __init__(self, encode: Callable[[list[str]], pa.BinaryArray]):
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def joined(self, texts: TokenizedTexts) -> pa.BinaryArray:
        """Return the concatenated token ids of the words in each text."""
        encoded = texts.flat.cast(pa.string()).dictionary_encode()
        # This argument order builds the hash table over the smaller array.
        batch_indices = pc.index_in(self._words, encoded.dictionary)
        cache_indices = pc.inverse_permutation(
            batch_indices, max_index=len(encoded.dictionary)
        )[:-1]
        new_words = encoded.dictionary.filter(cache_indices.is_null())
        offsets = range(0, len(new_words), _WORDS_PER_CALL)
        chunks = (
            self._encode(new_words.slice(i, _WORDS_PER_CALL).to_pylist())
            for i in offsets
        )
        new_ids = pa.concat_arrays([self._ids[:0], *chunks])
        ids = pc.replace_with_mask(
            self._ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        self._remember(new_words, new_ids)
        ids_per_text = pa.ListArray.from_arrays(texts.bounds, ids.take(encoded.indices))
        return pc.binary_join(ids_per_text, b"")

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        while self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Arrow's allocator would otherwise retain the memory of the replaced arrays.
        pa.default_memory_pool().release_unused()
