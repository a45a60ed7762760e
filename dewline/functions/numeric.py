"""Numeric expressions that safely handle null, NaN and very large values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*columns: str) -> Column:
    """Return true if none of the given columns is null, NaN or infinite.

    Uses plain comparisons to allow Parquet predicate pushdown. Spark sorts NaN above infinity.
    """
    return F.expr(
        " and ".join(
            f"{name} is not null and {name} > double('-inf') and {name} < double('inf')"
            for name in columns
        )
    )


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(column), F.col(column))


def is_above(column: str, threshold: float) -> Column:
    """Return whether the value exceeds `threshold`. Null and NaN return false."""
    return F.expr(
        f"{column} is not null and not isnan({column}) and {column} > {threshold}D"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(F.negative(log_odds)))


def log_loss(log_odds: str, label: str) -> Column:
    """Compute ln(1 + exp(z)) - label * z, avoiding overflow and cancellation for large z."""
    return F.expr(
        f"greatest({log_odds}, 0D) - {label} * {log_odds} + log1p(exp(-abs({log_odds})))"
    )


def confidence(probabilities: Column | str) -> Column:
    """Return the probability of the predicted class from an array of class probabilities."""
    return F.array_max(probabilities)
