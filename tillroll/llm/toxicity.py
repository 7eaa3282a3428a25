"""Toxicity scoring using length-normalised likelihoods from toxic and non-toxic language models."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import corpus, kneser_ney
from tillroll.llm.workers import ship_library, slice_text_batches
from tillroll.scratch import materialize

THRESHOLD = 0.3

# Pseudo-count of non-toxic words added to every text to stabilise the scores of short texts.
_PADDING_WORDS = 50
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Bigram language models and the logistic calibration that maps their output to a probability."""

    models: kneser_ney.BigramModels
    ordinary_ratio: float = 0.0
    slope: float = 0.0
    intercept: float = -np.inf

    def evidence[T: (Column, np.ndarray)](self, log_ratio: T, n_words: T) -> T:
        """Return the smoothed per-word log-likelihood ratio relative to the non-toxic baseline."""
        return (log_ratio - n_words * self.ordinary_ratio) / (n_words + _PADDING_WORDS)


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    max_words: int = 250_000,
    max_pairs: int = 250_000,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. This limit, ``max_words`` and
    ``max_pairs`` bound all broadcast and collected data. Null labels and ids are ignored, ids with
    conflicting labels are treated as toxic, and texts are deduplicated. With no toxic examples
    every score is 0; with only toxic examples every score is 1.
    """
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = corpus.select_id_and_text(docs)
    deduped_labels = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("text"), "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
        .distinct()
    )
    examples = texts.join(F.broadcast(deduped_labels), "doc_id")
    model = ToxicityModel(kneser_ney.train(examples, max_words, max_pairs))
    scored = examples.select(
        "doc_id", "toxic", _likelihood(docs.sparkSession, model).alias("of")
    )
    per_doc = scored.groupBy("doc_id", "toxic").agg(F.max("of").alias("of"))
    columns = (
        per_doc.select("doc_id", "of.*", "toxic").toArrow().sort_by("doc_id").columns
    )
    return _fit_platt_scaling(model, *(column.to_numpy() for column in columns[1:]))


def _fit_platt_scaling(
    model: ToxicityModel,
    log_ratios: np.ndarray,
    n_words: np.ndarray,
    labels: np.ndarray,
) -> ToxicityModel:
    """Fit Platt scaling, using smoothed labels to keep the slope finite for separable classes."""
    is_toxic = labels == 1
    n_toxic = is_toxic.sum()
    n_non_toxic = (~is_toxic).sum()
    if not n_toxic or not n_non_toxic:
        return replace(model, intercept=np.inf if n_toxic else -np.inf)
    baseline_ratio = log_ratios[~is_toxic].sum() / max(n_words[~is_toxic].sum(), 1)
    model = replace(model, ordinary_ratio=float(baseline_ratio))
    features = np.column_stack(
        [model.evidence(log_ratios, n_words), np.ones(len(labels))]
    )
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        ).sum()

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        weights = min(
            (weights - step * step_size for step_size in (1, 0.25, 0.05, 0)), key=loss
        )
    return replace(model, slope=float(weights[0]), intercept=float(weights[1]))


def score(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``).

    Each row is scored independently, using only its full text. Null or empty text gets the score
    of typical non-toxic text. All rows and columns are preserved, except that existing ``score``
    and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", _likelihood(docs.sparkSession, model))
    evidence = model.evidence(F.col("score.log_ratio"), F.col("score.n_words"))
    scored = scored.withColumn(
        "score", 1 / (1 + F.exp(-model.slope * evidence - model.intercept))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _likelihood(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_library(spark)
    broadcast_models = spark.sparkContext.broadcast(model.models)

    @F.arrow_udf("log_ratio double, n_words long")
    def likelihood(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        results = [
            broadcast_models.value.log_ratios(batch["text"]) for batch in batches
        ]
        columns = [np.concatenate(column) for column in zip(*results, strict=True)]
        return pa.StructArray.from_arrays(columns, ["log_ratio", "n_words"])

    return likelihood(corpus.text_or_empty())


def is_held_out() -> Column:
    """Return a predicate matching the 25% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_and_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model without the held-out labels, then score all documents."""
    return score(docs, train(docs, labels.filter(~is_held_out())))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = train_and_score(
        corpus.read_documents(spark, data_dir), corpus.read_labels(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
