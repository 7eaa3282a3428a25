"""Interpolated Kneser-Ney bigram models for ordinary and toxic text, trained on pooled counts.

    P(word | previous) = direct(previous, word) + leftover(previous) * backoff(word)

``direct`` is the discounted bigram probability and ``leftover`` is the interpolation weight.
``backoff`` is based on continuation counts: the number of distinct words that precede a word. Each
distinct bigram counts once and is split between the classes in proportion to its occurrences, so
neither heavily duplicated pages nor class imbalance bias the estimate.

An n-gram keeps its own class distribution only if its counts show that it is several times more
likely in toxic text. Otherwise its pooled count is split using the next backoff level: from bigram
to last word, from word to stem, and from stem to the whole corpus. A rare or unseen form of an
insult is therefore scored by its stem, while a common word is neutral.

Every table has two columns: ordinary, then toxic.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import TokenizedTexts, fingerprints
from tillroll.llm.workers import ship_library, slice_text_batches
from tillroll.scratch import materialize

_DISCOUNT = 0.75
_MIN_PAIR_COUNT = 20
# Topic or language alone can make an n-gram _NON_TOXIC_ODDS times more likely in toxic text, so it
# keeps its own counts only if a G-test shows higher odds. The weight of those counts rises from
# 0 to 1 as the G statistic goes from _DOUBTFUL to _CERTAIN.
_NON_TOXIC_ODDS = 4.0
_DOUBTFUL, _CERTAIN = 4.0, 10.0

# A word key is the stem hash followed by the full-form hash. Form hash 0 is reserved for the stem's
# out-of-vocabulary (OOV) forms. A context key is the low bits of the word key.
_STEM_LENGTH = 4
_FORM_BITS, _WORD_BITS, _CONTEXT_BITS = 20, 40, 23
_FORM, _WORD, _CONTEXT = (
    2**bits - 1 for bits in (_FORM_BITS, _WORD_BITS, _CONTEXT_BITS)
)
_BOS_KEY = 0

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_CLASSES = ("ordinary", "toxic")


@dataclass(frozen=True)
class BigramModels:
    """Three sorted key arrays, each with a lookup table whose last row covers unknown keys."""

    words: np.ndarray
    backoff: np.ndarray
    contexts: np.ndarray
    leftover: np.ndarray
    pairs: np.ndarray
    direct: np.ndarray

    def probabilities(
        self, context_keys: np.ndarray, word_keys: np.ndarray
    ) -> np.ndarray:
        unique_keys, inverse = np.unique(word_keys, return_inverse=True)
        rows = _lookup_indices(self.words, unique_keys)
        rows = np.where(
            rows < len(self.words),
            rows,
            _lookup_indices(self.words, unique_keys & ~_FORM),
        )
        direct = self.direct[
            _lookup_indices(self.pairs, _pair_keys(context_keys, word_keys))
        ]
        return (
            direct
            + self.leftover[_lookup_indices(self.contexts, context_keys)]
            * self.backoff[rows[inverse]]
        )

    def log_ratios(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood ratio (toxic over ordinary) and word count."""
        tokenized, context_keys, word_keys = _extract_bigrams(texts)
        ordinary, toxic = self.probabilities(context_keys, word_keys).T
        scores = np.bincount(tokenized.owners, np.log(toxic / ordinary), len(texts))
        return scores.astype(np.float64), tokenized.counts


def train(examples: DataFrame, max_words: int, max_pairs: int) -> BigramModels:
    """Train both models on examples with a ``text`` column and a ``toxic`` label.

    To bound the model size, only the ``max_words`` most frequent words and stems and the
    ``max_pairs`` most frequent bigrams get their own rows. All other counts go to the shared backoff.
    """
    counts_df = materialize(_aggregate_ngram_counts(examples))
    words_df = counts_df.filter("previous is null").select(
        F.col("word").alias("key"), *_CLASSES
    )
    stems_df = words_df.groupBy(F.col("key").bitwiseAND(~_FORM).alias("key")).agg(
        *_class_sum_exprs()
    )
    contexts_df = counts_df.filter("word is null").select(
        F.col("previous").alias("key"), *_CLASSES
    )
    pair_key = F.shiftleft("previous", _WORD_BITS) + F.col("word")
    pairs_df = counts_df.dropna().select(pair_key.alias("key"), *_CLASSES)

    stems, stem_counts = _most_frequent(stems_df, max_words)
    words, word_counts = _most_frequent(words_df, max_words)
    words, backoff_counts = _backoff(
        stems, stem_counts, words, word_counts, _class_totals(words_df)
    )

    contexts, context_counts = _most_frequent(contexts_df, max_words)
    pairs, pair_counts = _most_frequent(pairs_df, max_pairs)
    in_vocab = np.isin(pairs >> _WORD_BITS, contexts) & np.isin(pairs & _WORD, words)
    pairs = pairs[in_vocab]
    pair_counts = pair_counts[in_vocab]
    pair_contexts, context_idx = np.unique(pairs >> _WORD_BITS, return_inverse=True)

    prior = _normalize_counts(_class_totals(contexts_df))
    backoff_probs = backoff_counts / backoff_counts.sum(axis=0)
    word_shares = _normalize_counts(
        prior * backoff_probs[_lookup_indices(words, pairs & _WORD)]
    )
    discounted = (_sum_over_classes(pair_counts) - _DISCOUNT) * _estimate_class_shares(
        pair_counts, prior, word_shares
    )
    direct_mass = np.column_stack(
        [
            np.bincount(context_idx, column, len(pair_contexts))
            for column in discounted.T
        ]
    )
    backoff_mass = (
        _sum_over_classes(context_counts[_lookup_indices(contexts, pair_contexts)])
        - _sum_over_classes(direct_mass)
    ) * prior
    backoff_weights = np.vstack([backoff_mass / (backoff_mass + direct_mass), [1, 1]])
    direct_probs = np.vstack(
        [discounted / (backoff_mass + direct_mass)[context_idx], [0, 0]]
    )
    return BigramModels(
        words, backoff_probs, pair_contexts, backoff_weights, pairs, direct_probs
    )


def _class_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in _CLASSES]


def _class_totals(counts_df: DataFrame) -> np.ndarray:
    return np.array(
        [(total or 0) + 1.0 for total in counts_df.agg(*_class_sum_exprs()).first()]
    )


def _most_frequent(counts_df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    table = (
        counts_df.orderBy(F.expr("-(ordinary + toxic)"), "key").limit(limit).toArrow()
    )
    keys, *columns = (column.to_numpy() for column in table.sort_by("key").columns)
    return keys, np.column_stack(columns)


def _backoff(
    stems: np.ndarray,
    stem_counts: np.ndarray,
    words: np.ndarray,
    word_counts: np.ndarray,
    class_totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and backoff counts for the words and for each stem's OOV forms.

    The counts have an extra last row for all remaining words.
    """
    prior = _normalize_counts(class_totals)
    stem_idx = _lookup_indices(stems, words & ~_FORM)
    stem_shares = np.vstack([_estimate_class_shares(stem_counts, prior, prior), prior])
    pooled_counts = np.append(
        stem_counts.sum(axis=1), class_totals.sum() - stem_counts.sum()
    )
    oov_counts = (
        pooled_counts
        - np.bincount(stem_idx, word_counts.sum(axis=1), len(pooled_counts))
        + _DISCOUNT
    )
    vocab_counts = _sum_over_classes(word_counts) * _estimate_class_shares(
        word_counts, prior, stem_shares[stem_idx]
    )
    keys = np.append(words, stems)
    counts = np.vstack([vocab_counts, oov_counts[:, None] * stem_shares])
    order = np.argsort(keys)
    return keys[order], counts[np.append(order, len(keys))]


def _estimate_class_shares(
    counts: np.ndarray, prior: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Return each row's smoothed class distribution if significantly toxic, else ``fallback``."""
    counts = counts.clip(min=1e-9)
    null_shares = _normalize_counts(prior * [1, _NON_TOXIC_ODDS])
    g_statistic = 2 * _sum_over_classes(
        counts * np.log(_normalize_counts(counts) / null_shares)
    )
    weight = np.interp(g_statistic, [_DOUBTFUL, _CERTAIN], [0, 1])
    weight *= _normalize_counts(counts)[:, 1:] > null_shares[1]
    return weight * _normalize_counts(counts + fallback) + (1 - weight) * fallback


def _sum_over_classes(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=-1, keepdims=True)


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / _sum_over_classes(counts)


def _aggregate_ngram_counts(examples: DataFrame) -> DataFrame:
    """Count frequent bigrams, contexts and continuations by class.

    Context rows have a null ``word``; continuation rows have a null ``previous``.
    """
    ship_library(examples.sparkSession)
    pairs_df = (
        examples.select("text", F.col("toxic").cast("long").alias("toxic"))
        .mapInArrow(_count_bigrams, "pair long, ordinary long, toxic long")
        .groupBy("pair")
        .agg(*_class_sum_exprs())
    )
    context = F.shiftright("pair", _WORD_BITS)
    word = F.col("pair").bitwiseAND(_WORD)
    pooled_count = F.col("ordinary") + F.col("toxic")
    null = F.lit(None)

    def build_entry(context: Column, word: Column, divisor: Column) -> Column:
        # Round to multiples of 1/1024 so that floating-point sums do not depend on row order.
        class_counts = (
            (F.rint(1024 * F.col(name) / divisor) / 1024).alias(name)
            for name in _CLASSES
        )
        return F.struct(context.alias("previous"), word.alias("word"), *class_counts)

    entries = F.array(
        build_entry(null, word, pooled_count),
        build_entry(context, null, F.lit(1)),
        build_entry(context, word, F.lit(1)),
    )
    should_keep = (
        F.col("previous").isNull()
        | F.col("word").isNull()
        | (pooled_count >= _MIN_PAIR_COUNT)
    )
    return (
        pairs_df.select(F.inline(entries))
        .filter(should_keep)
        .groupBy("previous", "word")
        .agg(*_class_sum_exprs())
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each bigram's document frequency by class, ignoring repeats within a text."""
    for batch in slice_text_batches(batches):
        tokenized, context_keys, word_keys = _extract_bigrams(batch["text"])
        keys = _pair_keys(context_keys, word_keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        text_idx = tokenized.owners[order]
        is_new_pair = np.diff(keys, prepend=-1) != 0
        is_first_in_text = is_new_pair | (np.diff(text_idx, prepend=-1) != 0)
        flat_idx = (
            2 * (np.cumsum(is_new_pair) - 1) + batch["toxic"].to_numpy()[text_idx]
        )
        ordinary, toxic = (
            np.bincount(flat_idx[is_first_in_text], minlength=2 * is_new_pair.sum())
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {"pair": keys[is_new_pair], "ordinary": ordinary, "toxic": toxic}
        )


def _extract_bigrams(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, context keys and word keys, ignoring case and punctuation."""

    def hash_words(vocab: pa.Array) -> np.ndarray:
        normalized = pc.utf8_lower(pc.utf8_trim(vocab, "«»„“”‘’¡¿…–—"))
        stem_hashes = fingerprints(
            pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
        ).view(np.int64)
        return (
            stem_hashes & _WORD & ~_FORM
            | fingerprints(normalized).view(np.int64) % _FORM + 1
        )

    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    tokenized = TokenizedTexts.of(
        pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in raw_texts], pa.string()
        )
    )
    word_keys = tokenized.look_up(hash_words)
    context_keys = np.roll(word_keys, 1) & _CONTEXT
    context_keys[tokenized.bounds[:-1][tokenized.counts > 0]] = _BOS_KEY
    return tokenized, context_keys, word_keys


def _pair_keys(context_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    return context_keys << _WORD_BITS | word_keys


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    return (
        pc.index_in(keys, pa.array(sorted_keys)).fill_null(len(sorted_keys)).to_numpy()
    )
