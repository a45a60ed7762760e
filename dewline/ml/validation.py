"""Model validation that holds out whole days, since readings within a day are correlated."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dewline.bounded import collect_bounded, nested_literal, create_local_dataframe
from dewline.functions.clock import arrival_date
from dewline.ml.logistic import FoldedSamples, base_rate_weights
from dewline.ml.newton import Trial, ridge_penalty
from dewline.protocol import FEATURES, LABEL
from dewline.storage import cached

MAX_DAYS = 3660


def cross_validate(
    samples: DataFrame, c_exponents: Sequence[int] = (-4, -3, -2, -1, 0)
) -> DataFrame:
    """Compute the pooled leave-one-day-out log loss for each C = 10^exponent.

    A day is skipped if the remaining days lack a class. The lowest loss is flagged as `chosen`,
    with ties going to the smaller C. All fits share their passes over the data and are
    warm-started from a fit on all days.
    """
    with _build_daily_folds(samples) as (folded_samples, days):
        all_folds = set(range(len(days)))
        test_folds = [
            i
            for i in all_folds
            if _has_both_classes([days[j] for j in all_folds - {i}])
        ]
        if not test_folds:
            raise ValueError(
                "No day can be held out with both classes left to learn from"
            )
        (full_fit,) = folded_samples.fit(
            [(all_folds, ridge_penalty(len(FEATURES)))], _initial_weights(days)
        )
        grid = [(exponent, fold) for exponent in c_exponents for fold in test_folds]
        fits = folded_samples.fit(
            [
                (all_folds - {fold}, ridge_penalty(len(FEATURES), 10.0**e))
                for e, fold in grid
            ],
            full_fit.weights,
        )
        test_moments = folded_samples.moments(
            [
                ([fold], Trial(fit.weights))
                for (_, fold), fit in zip(grid, fits, strict=True)
            ]
        )
    test_count = sum(days[fold].samples for fold in test_folds)
    losses = dict.fromkeys(sorted(c_exponents), 0.0)
    for (exponent, _), moments in zip(grid, test_moments, strict=True):
        losses[exponent] += moments.loss / test_count
    best_exponent = min(losses, key=losses.get)
    return create_local_dataframe(
        samples.sparkSession,
        [
            (e, len(test_folds), test_count, loss, e == best_exponent)
            for e, loss in losses.items()
        ],
        "c_exponent int, folds int, samples bigint, log_loss double, chosen boolean",
    )


def backtest_retraining(samples: DataFrame) -> DataFrame:
    """Run an expanding-window backtest, returning model weights and log loss for each test day.

    Each model is fitted on all earlier days. `frozen_log_loss` is the loss of the first model,
    as a baseline without retraining.
    """
    schema = (
        "test_day date, train_samples bigint, test_samples bigint, w_temperature double, "
        "w_humidity double, intercept double, log_loss double, frozen_log_loss double"
    )
    with _build_daily_folds(samples) as (folded_samples, days):
        test_folds = [i for i in range(len(days)) if _has_both_classes(days[:i])]
        if not test_folds:
            return create_local_dataframe(samples.sparkSession, [], schema)
        fits = folded_samples.fit(
            [(range(i), ridge_penalty(len(FEATURES))) for i in test_folds],
            _initial_weights(days),
        )
        retrained_trials = [
            ([i], Trial(fit.weights)) for i, fit in zip(test_folds, fits, strict=True)
        ]
        frozen_trials = [([i], Trial(fits[0].weights)) for i in test_folds]
        losses = [
            moments.loss
            for moments in folded_samples.moments(retrained_trials + frozen_trials)
        ]
    rows = [
        (
            days[i].day,
            sum(day.samples for day in days[:i]),
            days[i].samples,
            *fits[fit_index].weights,
            losses[fit_index] / days[i].samples,
            losses[len(test_folds) + fit_index] / days[i].samples,
        )
        for fit_index, i in enumerate(test_folds)
    ]
    return create_local_dataframe(samples.sparkSession, rows, schema)


@contextmanager
def _build_daily_folds(samples: DataFrame) -> Iterator[tuple[FoldedSamples, list[Row]]]:
    """Yield the timestamped samples with one fold per UTC day, and the daily counts in fold order.

    Identical samples are aggregated into one weighted row, so the cost of fitting depends on
    sensor resolution rather than data volume.
    """
    dated_samples = samples.filter("recorded_time is not null").withColumn(
        "day", arrival_date("recorded_time")
    )
    daily_counts = dated_samples.groupBy("day").agg(
        F.expr("count(1) as samples"), F.expr(f"sum({LABEL}) as positives")
    )
    days = sorted(collect_bounded(daily_counts, MAX_DAYS, "days of samples"))
    fold_dates = nested_literal([row.day.isoformat() for row in days], "array<date>")
    fold_index = (
        (F.array_position(fold_dates, F.col("day")) - 1).cast("int").alias("part")
    )
    with cached(
        dated_samples.groupBy(*FEATURES, LABEL, fold_index).count()
    ) as weighted_samples:
        yield FoldedSamples(weighted_samples), days


def _sum_counts(days: Sequence[Row]) -> tuple[int, int]:
    return sum(day.samples for day in days), sum(day.positives for day in days)


def _has_both_classes(days: Sequence[Row]) -> bool:
    sample_count, positive_count = _sum_counts(days)
    return 0 < positive_count < sample_count


def _initial_weights(days: Sequence[Row]):
    return base_rate_weights(FEATURES, *_sum_counts(days))
