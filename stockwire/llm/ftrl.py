"""Logistic regression with FTRL-Proximal (McMahan et al., 2013), trained on shards in parallel.

In each epoch, every shard runs online updates from the same initial state, and the resulting deltas
are averaged (iterative parameter mixing: McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwire.llm.tallies import to_sparse_batch, sum_partition_arrays

SHARD_SCHEMA = "labels array<int>, features array<array<int>>"


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer for examples given as sets of feature indices. Feature 0 is the bias.

    The state array has two rows: each coordinate's adjusted gradient sum (`z` in the paper) and its
    sum of squared gradients (`n`).

    Attributes:
        alpha, beta: Parameters of the per-coordinate learning rate, alpha / (beta + sqrt(n)).
        l1, l2: Regularization strengths, scaled by the number of passes so far. A weight is exactly
            0 until the magnitude of its gradient sum exceeds the L1 penalty.
        dropout: Fraction of an example's features dropped at each step, so that every informative
            feature learns to predict the label independently of the others.
        epochs: Number of times the shard states are averaged.
        epoch_steps: Target steps per epoch. Smaller shards get multiple passes to approximate it.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.0
    dropout: float = 0.3
    epochs: int = 5
    epoch_steps: int = 2000

    def weights(self, state: np.ndarray, num_passes: int) -> np.ndarray:
        """Compute the model weights from the optimizer state."""
        z, n = state
        thresholded = np.copysign(np.maximum(np.abs(z) - self.l1 * num_passes, 0), -z)
        return thresholded / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2 * num_passes
        )

    def step(
        self, state: np.ndarray, num_passes: int, label: int, importance: float
    ) -> np.ndarray:
        """Return the state of an example's active features after one FTRL update."""
        weights = self.weights(state, num_passes)
        gradient = ((1 + math.tanh(weights.sum() / 2)) / 2 - label) * importance
        z, n = state
        new_n = n + gradient * gradient
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        return np.array([z + gradient - sigma * weights, new_n])

    def fit(self, shards_df: DataFrame, num_features: int) -> np.ndarray:
        """Train on `SHARD_SCHEMA` rows with balanced class weights and return the model weights."""
        num_shards, num_examples, num_positives = shards_df.selectExpr(
            "count(*)", "sum(size(labels))", "sum(size(array_remove(labels, 0)))"
        ).first()
        state = np.zeros((2, num_features))
        if not num_shards:
            return state[0]
        class_weights = [
            num_examples / 2 / max(size, 1)
            for size in (num_examples - num_positives, num_positives)
        ]
        passes_per_epoch = max(round(self.epoch_steps * num_shards / num_examples), 1)
        for completed in range(0, self.epochs * passes_per_epoch, passes_per_epoch):
            passes = range(completed + 1, completed + passes_per_epoch + 1)
            state += self._changes(shards_df, state, passes, class_weights) / num_shards
        return self.weights(state, self.epochs * passes_per_epoch)

    def _changes(
        self,
        shards_df: DataFrame,
        initial_state: np.ndarray,
        passes: range,
        class_weights: list[float],
    ) -> np.ndarray:
        """Train each shard from `initial_state` for the given passes and sum the state deltas."""

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total_delta = np.zeros_like(initial_state)
            for batch in batches:
                for labels, features in zip(
                    batch["labels"].to_pylist(), batch["features"]
                ):
                    examples = features.values.to_numpy(zero_copy_only=False)
                    state = initial_state.copy()
                    for pass_num in passes:
                        rng = np.random.default_rng(pass_num)
                        for i in rng.permutation(len(labels)):
                            active, label = examples[i], labels[i]
                            active = active[
                                (rng.random(len(active)) >= self.dropout)
                                | (active == 0)
                            ]
                            state[:, active] = self.step(
                                state[:, active], pass_num, label, class_weights[label]
                            )
                    total_delta += state - initial_state
            yield to_sparse_batch(total_delta)

        return sum_partition_arrays(shards_df, train_partition, initial_state.shape)
