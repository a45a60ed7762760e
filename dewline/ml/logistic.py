"""L2-regularised logistic regression on unscaled features, solved to its exact optimum.

Each iteration is one Spark aggregation of the loss, gradient and Hessian. With few features,
Newton's method needs six or seven iterations, several times fewer than a quasi-Newton solver, and
any number of models can share the same scans.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.ml.linear import LinearModel, weighted_sum
from dewline.ml.newton import (
    MAX_SHARPNESS,
    Moments,
    Optimum,
    Search,
    Trial,
    minimize,
    ridge_penalty,
)
from dewline.protocol import FEATURES, LABEL
from dewline.storage import cached, materialize


class FitResult(NamedTuple):
    """A fitted model, its sample count and its objective, 0.5 * |w|^2 + C * summed log loss."""

    model: LinearModel
    samples: int
    objective: float


@dataclass(frozen=True)
class FoldedSamples:
    """Samples with a `count` and a zero-based fold (`part`), for training on subsets of folds.

    Cache `rows`, since every iteration scans it.
    """

    rows: DataFrame
    features: Sequence[str] = FEATURES
    label: str = LABEL

    def fit(
        self,
        problems: Sequence[tuple[Collection[int], np.ndarray]],
        initial_weights: np.ndarray,
    ) -> list[Optimum]:
        """Return the optimum for each (training folds, penalty) pair.

        At the shared initial weights, each fold is evaluated once and reused across problems.
        """

        def evaluate(trials: Mapping[int, Trial]) -> dict[int, Moments]:
            if len({tuple(_flatten_trial(trial)) for trial in trials.values()}) == 1:
                trial = next(iter(trials.values()))
                folds = list({fold for i in trials for fold in problems[i][0]})
                fold_moments = dict(
                    zip(folds, self.moments([([f], trial) for f in folds]), strict=True)
                )
                return {
                    i: _total([fold_moments[fold] for fold in problems[i][0]])
                    for i in trials
                }
            trial_moments = self.moments(
                [(problems[i][0], trial) for i, trial in trials.items()]
            )
            return dict(zip(trials, trial_moments, strict=True))

        return minimize(evaluate, [penalty for _, penalty in problems], initial_weights)

    def moments(self, models: Sequence[tuple[Collection[int], Trial]]) -> list[Moments]:
        """Compute each model's loss and derivatives in one scan. Its folds must contain rows."""
        models_by_fold = [[] for _ in range(max(max(folds) for folds, _ in models) + 1)]
        for index, (folds, _) in enumerate(models):
            for fold in folds:
                models_by_fold[fold].append(index)
        trials = nested_literal(
            [_flatten_trial(trial) for _, trial in models], "array<array<double>>"
        )
        model_indices = F.get(
            nested_literal(models_by_fold, "array<array<int>>"), "part"
        )
        with_trials = self.rows.withColumn(
            "model", F.explode(model_indices)
        ).withColumn("trial", F.get(trials, "model"))
        totals = dict(
            _aggregate_moments(
                with_trials, "model", self.features, self.label
            ).collect()
        )
        return [
            _unpack_moments(totals[index], len(self.features) + 1)
            for index in range(len(models))
        ]


def fit_classifier(
    samples: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    c: float = 1.0,
) -> FitResult:
    """Fit one model to valid samples. Raise ValueError unless both classes are present."""
    with cached(samples.selectExpr(*features, label, "0 as part", "1 as count")) as df:
        count, positives = df.agg(F.count(label), F.sum(label)).first()
        if not count or positives in (0, count):
            raise ValueError("Training needs samples of both classes")
        (optimum,) = FoldedSamples(df, features, label).fit(
            [([0], ridge_penalty(len(features), c))],
            base_rate_weights(features, count, positives),
        )
    return FitResult(
        LinearModel.from_weights(features, optimum.weights),
        count,
        c * optimum.objective,
    )


def base_rate_weights(
    features: Sequence[str], num_samples: int, num_positives: int
) -> np.ndarray:
    """Return the optimal intercept-only weights, a good starting point for the solver."""
    return np.append(
        np.zeros(len(features)), np.log(num_positives / (num_samples - num_positives))
    )


def fit_per_group(
    samples: DataFrame,
    group: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    c: float = 1.0,
    max_rows_per_task: int = 250_000,
) -> DataFrame:
    """Fit one model per value of the string column `group`.

    Returns `samples`, `positives` and `weights` (the coefficients followed by the intercept). The
    weights are null if a group has only one class or fails to converge; other groups are unaffected.

    Each group's distinct samples are hashed into blocks of about `max_rows_per_task`, and a single
    task fits the first block. Groups with more blocks use that fit to warm-start distributed
    iterations, with the solver state stored in a DataFrame.
    """
    penalty = ridge_penalty(len(features), c)

    def fit_block(block: pd.DataFrame) -> pd.DataFrame:
        arrays = (
            block[columns].to_numpy() for columns in (list(features), label, "count")
        )
        return block[[group]].head(1).assign(weights=[fit_arrays(*arrays, penalty)])

    sample_counts = materialize(samples.groupBy(group, *features, label).count())
    group_sizes = materialize(
        sample_counts.groupBy(group).agg(
            F.expr("sum(count) as samples"),
            F.expr(f"sum(count * {label}) as positives"),
            F.expr(f"ceil(count(1) / {max(max_rows_per_task, 1)}) as blocks"),
        )
    )
    # groupBy cannot reuse a null-safe join's partitioning, so Spark may split a skewed group.
    first_block_fits = (
        sample_counts.join(
            group_sizes.selectExpr(f"{group} as _group", "blocks"),
            F.expr(f"{group} <=> _group"),
        )
        .where(F.pmod(F.xxhash64(*features, label), "blocks") == 0)
        .groupBy(group)
        .applyInPandas(fit_block, f"{group} string, weights array<double>")
    )
    initial_fits = materialize(group_sizes.join(first_block_fits, group, "left"))
    needs_full_fit = F.expr("blocks > 1 and positives between 1 and samples - 1")
    full_fits = _resume_fits(
        sample_counts,
        initial_fits.where(needs_full_fit),
        group,
        features,
        label,
        penalty,
    )
    return initial_fits.join(full_fits, group, "left").select(
        group,
        "samples",
        "positives",
        F.when(needs_full_fit, F.col("optimum"))
        .otherwise(F.col("weights"))
        .alias("weights"),
    )


def fit_arrays(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: np.ndarray
) -> np.ndarray | None:
    """Fit weights to in-memory samples. Return None for a single class or on non-convergence."""
    if len(set(labels)) < 2:
        return None
    inputs = np.column_stack([features, np.ones(len(labels))])
    norms = np.abs(inputs).max(axis=1)
    signs = 2 * labels - 1
    search = Search(penalty)
    while not search.ended:
        weights, clip_norm = search.trial
        scaled = (
            inputs
            * (signs * norms.clip(max=min(clip_norm, MAX_SHARPNESS)) / norms)[:, None]
        )
        sample_weights = counts * (norms.clip(max=clip_norm) / MAX_SHARPNESS).clip(
            min=1
        )
        margins = scaled @ weights
        exp_term = np.exp(-np.abs(margins))
        loss = sample_weights @ (np.maximum(-margins, 0) + np.log1p(exp_term))
        errors = sample_weights * np.where(margins > 0, exp_term, 1) / (1 + exp_term)
        curvatures = sample_weights * exp_term / (1 + exp_term) ** 2
        search.advance(
            Moments(
                loss, -errors @ scaled, (scaled.T * curvatures) @ scaled, norms.max()
            )
        )
    return search.optimum and search.optimum.weights


def _resume_fits(
    sample_counts: DataFrame,
    initial_fits: DataFrame,
    group: str,
    features: Sequence[str],
    label: str,
    penalty: np.ndarray,
) -> DataFrame:
    """Iterate each initial fit to its `optimum`, storing solver state as a `history` of sums."""

    def replay_search(initial_weights: np.ndarray | None, history: np.ndarray) -> tuple:
        search = Search(penalty, initial_weights)
        for sums in history:
            search.advance(_unpack_moments(sums, len(penalty)))
        optimum = search.optimum and search.optimum.weights
        return None if search.ended else _flatten_trial(search.trial), optimum

    def advance_searches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trials, optima = zip(
                *map(replay_search, batch.weights, batch.history), strict=True
            )
            yield batch.assign(trial=list(trials), optimum=list(optima))

    vector_type = "array<double>"
    schema = (
        f"{group} string, weights {vector_type}, history array<{vector_type}>, "
        f"trial {vector_type}, optimum {vector_type}"
    )
    searches = initial_fits.selectExpr(
        group, "weights", f"cast(array() as array<{vector_type}>) as history"
    )
    completed = []
    while True:
        states = materialize(searches.mapInPandas(advance_searches, schema))
        completed.append(states.where("trial is null").select(group, "optimum"))
        active = states.where("trial is not null")
        if active.isEmpty():
            return reduce(DataFrame.union, completed)
        sums = _aggregate_moments(
            sample_counts.join(active.select(group, "trial"), group),
            group,
            features,
            label,
        )
        searches = active.join(sums, group).selectExpr(
            group, "weights", "array_append(history, sums) as history"
        )


def _aggregate_moments(
    df: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Aggregate moments into `sums` per `key`, at the weights and clipping threshold in `trial`.

    Inputs are negated for label 0 to avoid catastrophic cancellation: the tiny error of a confident
    correct prediction is computed directly, not as the difference of two values that round to 1.
    """
    inputs = [f"_input_{index}" for index in range(len(features) + 1)]
    *weights, clip_norm = (f"trial[{index}]" for index in range(len(inputs) + 1))
    max_sharpness = f"if({clip_norm} = double('inf'), {clip_norm}, {MAX_SHARPNESS}D)"
    sums = ["max(_size)", "sum(_loss)", *(f"-sum(_error * {a})" for a in inputs)]
    sums += [
        f"sum(_slope * {a} * {b})" for a, b in combinations_with_replacement(inputs, 2)
    ]
    return (
        df.withColumn("_size", F.greatest(F.lit(1.0), *map(F.abs, features)))
        .selectExpr(
            "*",
            f"(2 * {label} - 1) * least(_size, {clip_norm}, {max_sharpness}) / _size as _factor",
            f"count * greatest(least(_size, {clip_norm}) / {max_sharpness}, 1D) as _mass",
        )
        .selectExpr(
            "*",
            *(
                f"_factor * {x} as {a}"
                for x, a in zip([*features, 1], inputs, strict=True)
            ),
        )
        .selectExpr("*", f"{weighted_sum([*weights, '0D'], inputs)} as _margin")
        .selectExpr("*", "exp(-abs(_margin)) as _tail")
        .selectExpr(
            "*",
            "_mass * (greatest(-_margin, 0D) + log1p(_tail)) as _loss",
            "_mass * if(_margin > 0, _tail, 1) / (1 + _tail) as _error",
            "_mass * _tail / (1 + _tail) / (1 + _tail) as _slope",
        )
        .groupBy(key)
        .agg(F.expr(f"array({', '.join(sums)}) as sums"))
    )


def _total(partials: Sequence[Moments]) -> Moments:
    *additive, max_norms = zip(*partials, strict=True)
    return Moments(*map(sum, additive), max(max_norms))


def _flatten_trial(trial: Trial) -> list[float]:
    return [*map(float, trial.weights), trial.reach]


def _unpack_moments(sums: Sequence[float], num_weights: int) -> Moments:
    max_norm, loss, *derivatives = sums
    upper = np.zeros((num_weights, num_weights))
    upper[np.triu_indices(num_weights)] = derivatives[num_weights:]
    return Moments(
        loss, np.array(derivatives[:num_weights]), upper + np.triu(upper, 1).T, max_norm
    )
