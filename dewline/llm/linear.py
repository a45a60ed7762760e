"""Logistic regression on hashed text features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import count_values, to_lists
from dewline.llm.text import iter_chunk_slices, split_batches

SPARSE_ROW = "struct<columns: array<int>, values: array<float>>"

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, hashes: np.ndarray, height: int, bits: int
    ) -> SparseMatrix:
        """Build a matrix of per-row hash counts over `2**bits` buckets."""
        flat_indices, counts = count_values(
            rows << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
        )
        return cls(flat_indices >> bits, flat_indices & (2**bits - 1), counts, height)

    @classmethod
    def from_arrow(cls, rows: pa.ChunkedArray) -> SparseMatrix:
        columns, values = rows.combine_chunks().flatten()
        row_indices = pc.list_parent_indices(columns).to_numpy()
        entries = columns.flatten().cast(pa.int64()), values.flatten().cast(
            pa.float64()
        )
        return cls(row_indices, *(array.to_numpy() for array in entries), len(rows))

    def to_arrow(self) -> pa.Array:
        lengths = np.bincount(self.rows, minlength=self.height)
        entries = self.columns.astype(np.int32), self.values.astype(np.float32)
        lists = [to_lists(array, lengths) for array in entries]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    def scaled(self, factors: np.ndarray) -> SparseMatrix:
        """Return a matrix with each row multiplied by its entry in `factors`."""
        return SparseMatrix(
            self.rows, self.columns, self.values * factors[self.rows], self.height
        )

    def minus(self, other: SparseMatrix) -> SparseMatrix:
        entries = np.append(
            self.rows << 32 | self.columns, other.rows << 32 | other.columns
        )
        flat_indices, inverse = np.unique(entries, return_inverse=True)
        values = np.bincount(
            inverse, np.append(self.values, -other.values), len(flat_indices)
        )
        flat_indices = flat_indices[values != 0]
        values = values[values != 0]
        return SparseMatrix(
            flat_indices >> 32, flat_indices & (2**32 - 1), values, self.height
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.height)

    def transposed_times(self, factors: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, factors[self.rows] * self.values, width)


@dataclass(frozen=True)
class HashedScorer:
    """A linear model with one weight per hashed feature."""

    features: Callable[[pa.Array], SparseMatrix]
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        margins = [
            self.features(texts[chunk]).times(self.weights)
            for chunk in iter_chunk_slices(texts)
        ]
        return sigmoid(np.concatenate(margins) + self.intercept)

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1. Null text is scored as an empty string."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return probability(text)


def featurize(
    df: DataFrame, extract_features: Callable[[pa.Array], SparseMatrix]
) -> DataFrame:
    """Replace the `text` column of `df` with a sparse `features` column."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = extract_features(batch["text"]).to_arrow()
            yield batch.drop_columns("text").append_column("features", features)

    schema_df = df.drop("text").withColumn("features", F.lit(None).cast(SPARSE_ROW))
    return df.mapInArrow(featurize_batches, schema_df.schema)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    ridge: np.ndarray,
    penalty_matrix: SparseMatrix | None = None,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to `targets` in [0, 1] and return the weights and intercept.

    Minimises the summed log loss plus `ridge * weights**2 / 2` plus
    `(penalty_matrix @ weights)**2 / 2`. A pseudocount of 0.5 per label keeps the intercept finite.
    """
    n_features = len(ridge)
    curvature = (
        ridge + np.bincount(features.columns, features.values**2.0, n_features) / 100
    )
    if penalty_matrix is not None:
        curvature += np.bincount(
            penalty_matrix.columns, penalty_matrix.values**2.0, n_features
        )
    scale = np.append(curvature, 1 + features.height / 100) ** -0.5

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = (params * scale)[:-1]
        intercept = params[-1] * scale[-1]
        margins = np.append(features.times(weights), 0) + intercept
        labels = np.append(targets, 0.5)
        errors = sigmoid(margins) - labels
        loss = (np.logaddexp(0, margins) - labels * margins).sum() + (
            ridge * weights**2
        ).sum() / 2
        grad = features.transposed_times(errors, n_features) + ridge * weights
        if penalty_matrix is not None:
            residuals = penalty_matrix.times(weights)
            loss = loss + (residuals**2).sum() / 2
            grad = grad + penalty_matrix.transposed_times(residuals, n_features)
        return loss, np.append(grad, errors.sum()) * scale

    solution = _minimise(objective, np.zeros(n_features + 1)) * scale
    return solution[:-1], float(solution[-1])


def _minimise(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex objective that returns (loss, gradient)."""
    loss, grad = objective(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            grad * step
        ).sum():
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step * direction).sum() / (step * grad_diff).sum())
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= (step * grad_diff).sum() / (grad_diff * grad_diff).sum()
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff * direction).sum() / (step * grad_diff).sum()
        ) * step
    return direction
