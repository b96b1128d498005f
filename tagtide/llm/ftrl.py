"""Logistic regression with FTRL-Proximal (McMahan et al., 2013), trained on shards of examples in parallel.

Each coordinate has its own learning rate, which decays as gradients accumulate, and its weight stays exactly zero
until they exceed the L1 penalty. In each epoch, every shard starts from the global state and trains one example
at a time. Spark sums the deltas, which gives a confidence-weighted average of the shards' weights.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer.

    A coordinate's learning rate is ``alpha / (beta + norm)``, where ``norm`` is the L2 norm of its past gradients.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 4
    shard_size: int = 8192

    def weights(self, z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative regularized loss."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + norm) / self.alpha + self.l2)
        )

    def fit(self, examples: DataFrame, feature_values: np.ndarray) -> np.ndarray:
        """Train the model and return the feature weights, followed by the bias.

        Each example has a ``label`` (0 or 1) and distinct feature indices in ``slots``. An active feature takes
        its value from ``feature_values``. The unique ``draw`` column determines the shard and the ordering.
        """
        feature_values = np.append(feature_values, 1.0)
        z = np.zeros(len(feature_values))
        norm = np.zeros(len(feature_values))
        n_shards = max(math.ceil(examples.count() / self.shard_size), 1)
        shards = examples.withColumn("shard", pmod("draw", lit(n_shards))).groupBy(
            "shard"
        )
        for epoch in range(self.epochs):
            deltas = shards.applyInArrow(
                lambda shard: self._learn(shard, feature_values, z, norm, epoch),
                "slot long, z double, norm double",
            )
            delta_sums = deltas.groupBy("slot").sum("z", "norm").toArrow()
            slots, z_deltas, norm_deltas = (
                column.to_numpy() for column in delta_sums.columns
            )
            z[slots] += z_deltas
            norm[slots] += norm_deltas
        return self.weights(z, norm)

    def _learn(
        self,
        shard: pa.Table,
        feature_values: np.ndarray,
        z0: np.ndarray,
        norm0: np.ndarray,
        epoch: int,
    ):
        shard = shard.sort_by("draw")
        labels = shard["label"].to_numpy()
        features = shard["slots"].to_numpy()
        z, norm = z0.copy(), norm0.copy()
        for i in np.random.default_rng(epoch).permutation(len(shard)):
            slots = np.append(features[i], len(feature_values) - 1)
            x = feature_values[slots]
            weights = self.weights(z[slots], norm[slots])
            gradient = (sigmoid(weights @ x) - labels[i]) * x
            new_norm = np.hypot(norm[slots], gradient)
            z[slots] += gradient - (new_norm - norm[slots]) / self.alpha * weights
            norm[slots] = new_norm
        updated_slots = np.flatnonzero(z != z0)
        return pa.table(
            {
                "slot": updated_slots,
                "z": (z - z0)[updated_slots],
                "norm": (norm - norm0)[updated_slots],
            }
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
