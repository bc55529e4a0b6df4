"""Tests for the toxicity classifier on unseen texts. The insults are invented words."""

import random

import numpy as np
import pytest

from tests.llm.texts import (
    documents,
    collect_sorted,
    preserves_conflicting_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import make_df
from wardclock.llm.regression import SparseRows, fit_logistic, logistic
from wardclock.llm.toxicity import score_toxicity, train_toxicity

LABELLED_SCHEMA = {"text": "string", "toxic": "int"}
VOCABULARY = generate_words(0, 200)
INSULTS = ("zorbhead", "klümpnik", "snarfwit")


def text(seed, toxic, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(VOCABULARY, k=num_words)
        + rng.choices(INSULTS, k=toxic * (num_words // 25))
    )


EXAMPLES = [(text(seed, seed % 8 == 0), int(seed % 8 == 0)) for seed in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(make_df(spark, LABELLED_SCHEMA, EXAMPLES), max_examples=200)


def test_classifies_unseen_texts_regardless_of_length_and_case(spark, model):
    cases = [
        (toxic, num_words) for toxic in (0, 1) for num_words in (30, 60, 2000, 200_000)
    ]
    texts = [
        text(1000 + num_words, toxic, num_words).upper() for toxic, num_words in cases
    ]
    assert [
        row.predicted
        for row in collect_sorted(score_toxicity(documents(spark, texts), model))
    ] == [0] * 4 + [1] * 4


def test_training_ignores_row_order_duplicates_and_unlabelled_rows(spark, model):
    training_df = with_conflicting_columns(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*EXAMPLES[::-1], *[EXAMPLES[1]] * 200, ("zorbhead", None)],
        )
    )
    retrained = train_toxicity(training_df.repartition(5), max_examples=200)
    assert retrained.features.grams.tolist() == model.features.grams.tolist()
    assert [*retrained.weights, retrained.bias] == pytest.approx(
        [*model.weights, model.bias]
    )


def test_null_and_empty_texts_get_bias_only_score(spark, model):
    result = score_toxicity(
        with_conflicting_columns(documents(spark, [None, "", "", "a"])), model
    ).collect()
    assert {(row.score, row.predicted) for row in result} == {(logistic(model.bias), 0)}
    assert preserves_conflicting_columns(result)


def test_single_class_training_warns_and_falls_back_to_smoothed_prior(spark, caplog):
    model = train_toxicity(make_df(spark, LABELLED_SCHEMA, [("fine", 0), (None, 0)]))
    assert (
        model.score("zorbhead") == pytest.approx(0.25)
        and "Nothing to learn" in caplog.text
    )


def test_two_classes_without_informative_ngrams_score_one_half(spark):
    assert train_toxicity(make_df(spark, LABELLED_SCHEMA, [("", 0), (None, 1)])).score(
        "any"
    ) == pytest.approx(0.5)


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 8)) * (rng.random((300, 8)) < 0.4)
    labels = features @ np.arange(8) + rng.normal(size=300) > 3
    weights, bias = fit_logistic(
        SparseRows(*features.nonzero(), features[features != 0], features.shape),
        labels,
        penalty=2.0,
    )
    errors = (logistic(features @ weights + bias) - labels) / np.where(
        labels, labels.mean(), 1 - labels.mean()
    )
    assert [*(features.T @ errors + 2.0 * weights), errors.sum()] == pytest.approx(
        [0] * 9, abs=0.05
    )
