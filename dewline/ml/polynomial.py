"""Logistic regression classifier with polynomial features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import DAY, floor_time
from dewline.functions.numeric import finite_or_null, sigmoid
from dewline.ml.linear import FormulaModel, Model
from dewline.ml.samples import select_features

# The outer quantiles are the clipping bounds; the quartiles are used for robust scaling.
_QUANTILES = (0.005, 0.25, 0.5, 0.75, 0.995)
_MAX_LOG_ODDS = 9.2


def fit_polynomial_classifier(
    samples: DataFrame,
    features: Sequence[str],
    label: str,
    degree: int = 3,
    c: float = 0.3,
) -> FormulaModel:
    """Fit a polynomial logistic regression and return it as a SQL formula over the raw columns.

    Non-finite values are imputed with the median, and outliers are clipped before polynomial
    expansion. The log-odds are clipped so that probabilities stay strictly between 0 and 1.
    """
    sample_count, *feature_quantiles = samples.agg(
        F.count(label),
        *(F.percentile_approx(finite_or_null(name), _QUANTILES) for name in features),
    ).first()
    if not sample_count:
        raise ValueError("Training needs samples")
    feature_exprs = [
        _preprocess_feature_sql(f"{{{i}}}", quantiles)
        for i, quantiles in enumerate(feature_quantiles)
    ]
    monomials = [
        factors
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(range(len(features)), term_degree)
    ]
    scaled = samples.selectExpr(
        label,
        *(f"{sql.format(*features)} as _{i}" for i, sql in enumerate(feature_exprs)),
    )
    terms = {
        f"_term_{n}": F.expr(" * ".join(f"_{i}" for i in factors))
        for n, factors in enumerate(monomials)
    }
    model = LogisticRegression(regParam=1 / (c * sample_count), tol=1e-4).fit(
        select_features(scaled.withColumns(terms), list(terms), label)
    )
    weights = {
        (): model.intercept,
        **dict(zip(monomials, model.coefficients, strict=True)),
    }

    def build_horner_sql(prefix: tuple[int, ...]) -> str:
        child_terms = [factors for factors in monomials if factors[:-1] == prefix]
        summands = (
            f"{feature_exprs[factors[-1]]} * ({build_horner_sql(factors)})"
            for factors in child_terms
        )
        return " + ".join([f"{float(weights[prefix])!r}D", *summands])

    log_odds_sql = (
        f"least(greatest({build_horner_sql(())}, -{_MAX_LOG_ODDS}D), {_MAX_LOG_ODDS}D)"
    )
    return FormulaModel(tuple(features), log_odds_sql)


def with_probability(df: DataFrame, model: Model, output_col: str) -> DataFrame:
    """Add the probability of class 1 as `output_col`."""
    return df.withColumn(output_col, sigmoid(model.log_odds()))


def hold_out_last_day(
    df: DataFrame, time_col: str, gap_seconds: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return a (train, test) split that uses the latest UTC day as the test set.

    The training set ends `gap_seconds` before that day starts.
    """
    test_start = (
        df.agg(F.unix_seconds(floor_time(F.max(time_col), DAY))).first()[0] or 0
    )
    return (
        df.filter(f"{time_col} < timestamp_seconds({test_start - gap_seconds})"),
        df.filter(f"{time_col} >= timestamp_seconds({test_start})"),
    )


def _preprocess_feature_sql(column: str, quantiles: Sequence[float] | None) -> str:
    if quantiles is None:
        return "0D"
    low, lower_quartile, median, upper_quartile, high = map(float, quantiles)
    scale = (upper_quartile - lower_quartile) or 1.0
    clipped = f"least(greatest({column}, {low!r}D), {high!r}D)"
    return (
        f"if(abs({column}) < double('inf'), ({clipped} - {median!r}D) / {scale!r}D, 0D)"
    )
