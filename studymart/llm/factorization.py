"""Factorization machines (Rendle, 2010) over sparse features. Rank 0 is logistic regression."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import Self

import numpy as np
import pyarrow as pa

from studymart.llm.arrays import (
    sizes_to_offsets,
    distinct_per_row,
    mix64,
    offsets_to_row_indices,
)
from studymart.llm.batches import to_list_array
from studymart.llm.words import Words

FEATURE_FIELDS = "columns array<int>, values array<float>"

BATCH_ROWS = 128
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix with `count` rows in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def dense(cls, matrix: np.ndarray) -> Self:
        """Build sparse features from the nonzero entries of a dense matrix."""
        rows, columns = np.nonzero(matrix)
        return cls(len(matrix), rows, columns, matrix[rows, columns])

    @classmethod
    def hashed_words(cls, words: Words, num_buckets: int) -> Self:
        """Hash words into buckets weighted by sqrt(relative frequency), giving unit L2 norm rows."""
        hashed = (mix64(words.hashes()) % num_buckets).astype(np.int32)
        offsets, columns, counts = distinct_per_row(words.bounds, hashed)
        rows = offsets_to_row_indices(offsets)
        return cls(
            len(offsets) - 1, rows, columns, np.sqrt(counts / words.counts[rows])
        )

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> Self:
        """Build sparse features from a record batch containing `FEATURE_FIELDS`."""
        rows = batch["columns"].value_parent_indices().to_numpy()
        columns, values = (
            batch[name].flatten().to_numpy() for name in ("columns", "values")
        )
        return cls(len(batch), rows, columns, values)

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        """Convert to Arrow list arrays matching `FEATURE_FIELDS`."""
        order = np.argsort(self.rows, kind="stable")
        offsets = sizes_to_offsets(np.bincount(self.rows, minlength=self.count))
        return to_list_array(offsets, self.columns[order]), to_list_array(
            offsets, self.values[order].astype("f4")
        )

    def beside(self, other: Self, column_offset: int) -> Self:
        """Stack horizontally with `other`, shifting its column indices by `column_offset`."""
        return type(self)(
            self.count,
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + column_offset]),
            np.concatenate([self.values, other.values]),
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per stored entry."""
        return np.bincount(self.rows, terms, self.count)


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier with a bias, linear weights and factorized pairwise interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: pa.Table,
        penalties: np.ndarray,
        rank: int,
        prior: float = 0.5,
        steps: int = 400,
        learning_rate: float = 0.1,
    ) -> Self:
        """Minimize log loss with Adam on rows of `FEATURE_FIELDS` and a `target` in [0, 1].

        Each feature has its own L2 penalty. Training is deterministic for a given example order.
        The model is initialized to predict `prior` and is left unchanged if `examples` is empty.
        """
        num_features = len(penalties)
        init_std = 0.01 if len(examples) else 0.0
        init_factors = np.random.default_rng(0).normal(
            0, init_std, (rank, num_features)
        )
        model = cls(np.log([prior / (1 - prior)]), np.zeros(num_features), init_factors)
        parameters = (model.bias, model.weights, model.factors)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]

        for step, (features, targets) in enumerate(
            islice(cycle(_batches(examples)), steps), 1
        ):
            effective_rate = (
                learning_rate * (1 - step / steps) / (1 - _MEAN_DECAY**step)
            )
            gradients = model._gradients(features, targets, penalties)
            for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
                parameters, gradients, moments
            ):
                exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
                exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
                parameter -= (
                    effective_rate
                    * exp_avg
                    / (np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**step)) + 1e-3)
                )
        return model

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return self._forward(features)[0]

    def _forward(self, x: SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and per-factor row sums.

        Pairwise interactions use (square of sum - sum of squares) / 2 to run in linear time.
        """
        factor_sums = [
            x.row_sums(factor[x.columns] * x.values) for factor in self.factors
        ]
        sum_of_squares = x.row_sums(
            (self.factors**2).sum(axis=0)[x.columns] * x.values**2
        )
        interactions = (sum(total**2 for total in factor_sums) - sum_of_squares) / 2
        logits = (
            self.bias + x.row_sums(self.weights[x.columns] * x.values) + interactions
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums

    def _gradients(
        self, x: SparseFeatures, targets: np.ndarray, penalties: np.ndarray
    ) -> Sequence:
        probabilities, factor_sums = self._forward(x)
        errors = (probabilities - targets) / x.count
        entry_grads = errors[x.rows] * x.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(x.columns, terms, len(penalties))

        factor_grads = (
            penalties - sum_by_feature(entry_grads * x.values)
        ) * self.factors
        for gradient, total in zip(factor_grads, factor_sums):
            gradient += sum_by_feature(entry_grads * total[x.rows])
        return (
            errors.sum(),
            sum_by_feature(entry_grads) + penalties * self.weights,
            factor_grads,
        )


def _batches(examples: pa.Table) -> list[tuple[SparseFeatures, np.ndarray]]:
    """Split the examples into (features, targets) mini-batches of nearly equal size."""
    num_batches = max(1, round(len(examples) / BATCH_ROWS))
    batches = examples.combine_chunks().to_batches(
        max(1, -(-len(examples) // num_batches))
    )
    return [
        (SparseFeatures.from_arrow(batch), batch["target"].to_numpy())
        for batch in batches
        if len(batch)
    ]
