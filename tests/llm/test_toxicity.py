"""Tests for toxicity training, scoring and filtering. All insults are synthetic."""

import math
import random

import numpy as np
import pytest

from tagtide.llm.ftrl import Ftrl
from tagtide.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_post(rng, toxic, n_words=60):
    """Generate a random toxic or non-toxic post.

    Both classes contain the same two marker words, which are toxic only in one order and close together.
    """
    words = random_words(rng, n_words, vocabulary=2000)
    suffix = (
        ["utter", *random_words(rng, rng.randrange(3)), "turnip"]
        if toxic
        else ["turnip", "utter"]
    )
    return " ".join(words + suffix)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    labels = [(i, int(i % 5 == 0)) for i in range(900)]
    docs_df = make_docs_df(
        spark, [(i, generate_post(rng, toxic)) for i, toxic in labels]
    )
    return train_toxicity(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        learner=Ftrl(shard_size=300),
    )


def test_learns_word_pairs_across_shards_and_scores_without_truncation(spark, model):
    rng = random.Random(7)
    rows = [(i, generate_post(rng, i % 2)) for i in range(200)] + [
        (201, generate_post(rng, True, n_words=200_000).upper())
    ]
    assert {
        row.doc_id for row in drop_toxic(make_docs_df(spark, rows), model).collect()
    } == set(range(0, 200, 2))


def test_regularization_produces_sparse_weights(model):
    assert 0 < len(model.weights) < 100


@pytest.mark.parametrize("max_features", [1, 50])
def test_feature_selection_prefers_rare_insults_to_common_neutral_phrases(
    spark, max_features
):
    neutral_text = " ".join(random_words(random.Random(9), 40))
    insults = {i: "turnip" for i in range(0, 300, 25)} | {
        i: "parsnip" for i in range(1, 300, 75)
    }
    docs_df = make_docs_df(
        spark,
        [
            (i, f"{neutral_text} a{i} b{i} c{i} {insults.get(i, '')}")
            for i in range(300)
        ],
    )
    labels_df = spark.createDataFrame(
        [(i, int(i in insults)) for i in range(300)], LABELS_SCHEMA
    )
    model = train_toxicity(docs_df, labels_df, max_features=max_features)
    dropped_ids = set(range(300)) - {
        row.doc_id for row in drop_toxic(docs_df, model).collect()
    }
    assert len(model.weights) == min(max_features, 2)
    assert dropped_ids == {
        i for i, insult in insults.items() if insult == "turnip" or max_features > 1
    }


def test_single_shard_matches_published_ftrl_update(spark):
    rng = random.Random(8)
    learner = Ftrl(epochs=1)
    feature_values = [0.5, 1.0, 0.01, 1.0]
    examples = [
        (i, rng.randrange(2), sorted(rng.sample(range(3), 2))) for i in range(60)
    ]
    z, n = [0.0] * 4, [0.0] * 4

    def compute_weight(j):
        denominator = (learner.beta + math.sqrt(n[j])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[j]) <= learner.l1
            else -(z[j] - math.copysign(learner.l1, z[j])) / denominator
        )

    for i in np.random.default_rng(0).permutation(60):
        _, label, feature_indices = examples[i]
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(j) * feature_values[j]
                        for j in [*feature_indices, 3]
                    )
                )
            )
            - label
        )
        for j in [*feature_indices, 3]:
            gradient = error * feature_values[j]
            z[j] += gradient - (
                math.sqrt(n[j] + gradient**2) - math.sqrt(n[j])
            ) / learner.alpha * compute_weight(j)
            n[j] += gradient**2
    fitted_weights = learner.fit(
        spark.createDataFrame(examples, "draw long, label int, slots array<int>"),
        feature_values[:3],
    )
    assert (
        fitted_weights.tolist() == pytest.approx([compute_weight(j) for j in range(4)])
        and fitted_weights[2] == 0
    )


def test_scoring_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, "x"), (None, "x"), *enumerate(EDGE_CASE_TEXTS)]),
        "score label",
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == docs_df.count() and all(
        0 <= row.score < 0.3 and row.label == "mine" for row in rows
    )
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 1), (0, 0), (1, 1), (None, 1), (3, None)]]
)
def test_training_handles_missing_and_conflicting_labels(spark, labels):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS)] * 2), "label toxic draw"
    )
    model = train_toxicity(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), learner=Ftrl(epochs=1)
    )
    (score,) = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert score >= 0.5 if len(labels) > 1 else score == 0
