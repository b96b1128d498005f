"""Toxicity scores from a sparse linear model over hashed words, word bigrams and skip-grams.

The model is trained on a bounded sample of labelled documents. Features are hashed to 64 bits: in a small
hash space, one of the thousands of features in a long clean text would often collide with a toxic term.
Scoring is one pass without a shuffle, with the non-zero weights sent to every task.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, explode_outer, xxhash64

from tagtide.llm.arrays import (
    HashIndex,
    to_list_array,
    combine_hashes,
    deduplicate_per_row,
)
from tagtide.llm.batches import map_texts, apply_text_udf
from tagtide.llm.ftrl import Ftrl, sigmoid
from tagtide.llm.stages import lean_steps
from tagtide.llm.words import split_normalized_words
from tagtide.sources.scratch import materialize

THRESHOLD = 0.3

_log = logging.getLogger(__name__)

_SKIP_GRAM_DISTANCES = (1, 2, 3)
_PRIOR_EXAMPLES = 4
_MIN_LIFT = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model: sorted feature hashes (``features``), their non-zero ``weights``, and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Null or empty text is scored from the bias alone."""
        index = HashIndex(self.features)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features = _extract_features(texts)
            positions, feature_indices = index.find(features)
            rows, feature_indices = deduplicate_per_row(
                rows[positions], feature_indices
            )
            return pa.array(
                sigmoid(
                    self.bias
                    + np.bincount(rows, self.weights[feature_indices], len(texts))
                )
            )

        return apply_text_udf(score_batch, "double")


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 1 << 19,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a toxicity model on up to ``max_examples`` documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null in either are ignored, duplicate rows count once, and
    conflicting labels resolve to toxic. Every feature that recurs in toxic examples is a candidate. If training
    yields more than ``max_features`` weights (16 bytes each), the model keeps the largest and a warning is logged.
    If there are no toxic examples, the model scores every text as 0.
    """
    with lean_steps(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, max_examples), "examples")
        toxic_examples = examples.filter("label = 1")
        if toxic_examples.isEmpty():
            return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
        features = _find_recurring_features(toxic_examples)
        lifts = _compute_feature_lifts(examples, features)
        features, lifts = features[lifts >= _MIN_LIFT], lifts[lifts >= _MIN_LIFT]
        encoded = examples.select(
            "draw", "label", _feature_indices(features).alias("slots")
        )
        coefficients = learner.fit(materialize(encoded, "encoded"), lifts)
    weights = coefficients[:-1] * lifts
    top_indices = _top_weight_indices(weights, max_features)
    return ToxicityModel(
        features[top_indices], weights[top_indices], float(coefficients[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with a toxicity score from 0 to 1. Only ``text`` is read."""
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of unigrams, bigrams, and skip-grams that skip one or two words."""
    words = split_normalized_words(texts)
    features = np.repeat(words.hashes[:, None], 1 + len(_SKIP_GRAM_DISTANCES), axis=1)
    for column, distance in enumerate(_SKIP_GRAM_DISTANCES, 1):
        pairs = combine_hashes(
            words.hashes[:-distance] + np.uint64(distance > 1), words.hashes[distance:]
        )
        np.copyto(
            features[:-distance, column],
            pairs,
            where=words.rows[:-distance] == words.rows[distance:],
        )
    return np.repeat(words.rows, features.shape[1]), features.ravel()


def _feature_indices(features: np.ndarray) -> Column:
    """Encode ``text`` as an array of distinct indices into ``features``."""
    index = HashIndex(features)

    def encode_batch(texts: pa.Array) -> pa.Array:
        rows, hashes = _extract_features(texts)
        positions, feature_indices = index.find(hashes)
        return to_list_array(
            *deduplicate_per_row(rows[positions], feature_indices.astype(np.int32)),
            len(texts),
        )

    return apply_text_udf(encode_batch, "array<int>")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return examples.select(
        xxhash64("doc_id", "text").alias("draw"), "label", "text"
    ).distinct()


def _find_recurring_features(examples: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that appear in at least two examples."""

    def extract_distinct_features(batch: pa.RecordBatch) -> dict:
        return {
            "feature": deduplicate_per_row(*_extract_features(batch["text"]))[1].view(
                np.int64
            )
        }

    counts = (
        map_texts(examples.select("text"), extract_distinct_features, "feature long")
        .groupBy("feature")
        .count()
    )
    return np.sort(
        counts.filter("count >= 2")
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _compute_feature_lifts(examples: DataFrame, features: np.ndarray) -> np.ndarray:
    """Compute each feature's smoothed lift over the base toxicity rate, where 0 is no lift and 1 is always toxic.

    Using lift as the feature value makes the L1 penalty strongest on the many uninformative features.
    """
    base_rate = examples.agg(avg("label")).first()[0]
    occurrences = examples.select(
        "label", explode_outer(_feature_indices(features)).alias("slot")
    )
    counts = (
        occurrences.groupBy("slot")
        .agg(F.sum("label"), count("*"))
        .toArrow()
        .drop_null()
    )
    feature_indices, n_toxic, n_total = (column.to_numpy() for column in counts.columns)
    lifts = np.zeros(len(features))
    if base_rate < 1:
        lifts[feature_indices] = (
            (n_toxic - base_rate * n_total)
            / (n_total + _PRIOR_EXAMPLES)
            / (1 - base_rate)
        )
    return lifts


def _top_weight_indices(weights: np.ndarray, max_features: int) -> np.ndarray:
    """Return the sorted indices of the non-zero weights, limited to the ``max_features`` largest by magnitude."""
    indices = np.flatnonzero(weights)
    if len(indices) > max_features:
        _log.warning(
            "keeping the largest %d of %d weights; raise max_features to keep all",
            max_features,
            len(indices),
        )
    return np.sort(
        indices[np.argsort(-np.abs(weights[indices]), kind="stable")[:max_features]]
    )
