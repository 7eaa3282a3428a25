import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_words,
)
from tests.support import rows
from tillroll.cluster import create_small_df
from tillroll.llm import toxicity

# Synthetic test data: insults, and a threat bigram whose words are non-toxic on their own.
INSULTS = ["dimwit", "Nitwit,", "(numbskull)", "DUNCE!"]
THREAT = ("watch", "out")


def make_labels_df(spark, labels):
    return create_small_df(spark, labels, {"doc_id": "bigint", "toxic": "int"})


@pytest.fixture(scope="module")
def labelled(spark):
    rng, texts = random.Random(2), []
    for doc_id in range(900):
        words = generate_words(rng, rng.randint(10, 120))
        toxic_phrases = [" ".join(THREAT)] if doc_id % 10 else INSULTS
        for phrase in (
            THREAT if doc_id % 5 else rng.choices(toxic_phrases, k=2 + len(words) // 50)
        ):
            words.insert(
                rng.randrange(len(words)), f"{phrase} {generate_words(rng, 1)[0]}"
            )
        texts.append(" ".join(words))
    return make_docs_df(spark, texts), make_labels_df(
        spark, ((n, int(n % 5 == 0)) for n in range(900))
    )


@pytest.fixture(scope="module")
def model(labelled):
    docs_df, labels_df = labelled
    return toxicity.train(docs_df, labels_df.filter(~toxicity.is_held_out()))


def test_detects_insults_and_threats_in_held_out_docs(labelled, model):
    predictions = collect_by_id(
        toxicity.score(labelled[0], model).filter(toxicity.is_held_out()), "predicted"
    )
    misclassified = [
        doc_id
        for doc_id, predicted in predictions.items()
        if predicted != (doc_id % 5 == 0)
    ]
    assert len(predictions) > 200 and len(misclassified) <= 2


def test_unseen_insult_variant_is_classified_by_stem(spark, model):
    texts = ["la mo dimwitted us dimwits", "la mo unheard us of"]
    assert collect_by_id(
        toxicity.score(make_docs_df(spark, texts), model), "predicted"
    ) == {0: 1, 1: 0}


def test_scores_are_independent_of_held_out_labels_and_partitioning(labelled, model):
    docs_df, labels_df = labelled
    flipped_label = F.when(toxicity.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    rescored_df = toxicity.train_and_score(
        docs_df.repartition(5), labels_df.withColumn("toxic", flipped_label)
    )
    assert collect_by_id(rescored_df, "score") == collect_by_id(
        toxicity.score(docs_df, model), "score"
    )


def test_both_models_give_valid_distributions_for_every_context(model):
    oov_word = 1
    words = np.append(model.models.words, oov_word)
    for context in [*model.models.contexts, oov_word]:
        probs = model.models.probabilities(np.full(len(words), context), words)
        assert probs.min() > 0 and probs.sum(axis=0) == pytest.approx([1, 1])


def test_edge_case_rows_are_scored_without_truncation(spark, model):
    long_text = "la " * 1_000_000 + "dimwit " * 100_000
    texts = [*EDGE_CASE_TEXTS, long_text]
    ids = [None, None, *[1] * (len(EDGE_CASE_TEXTS) - 2), 2]
    scored_df = toxicity.score(
        make_docs_df(spark, texts, ids, extra=["score", "toxic", "of"]), model
    )
    assert rows(scored_df, "doc_id", "predicted", "toxic") == [
        (n, n == 2, "extra") for n in ids
    ]
    assert toxicity.score(make_docs_df(spark, []), model).count() == 0


def test_model_respects_size_limits(labelled):
    models = toxicity.train(
        *labelled, max_examples=600, max_words=30, max_pairs=5
    ).models
    assert 30 < len(models.words) <= 60 and 0 < len(models.pairs) <= 5


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0),
        ([(0, 0), (1, None), (None, 1), (9, 1)], 0),
        ([(0, 0), (0, 1), (1, 1)], 1),
    ],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_docs_df(spark, ["some words", None], extra=["toxic"])
    model = toxicity.train(docs_df, make_labels_df(spark, labels))
    assert rows(toxicity.score(docs_df, model), "score") == [score, score]
