"""Trained classifiers evaluated as native Spark column expressions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dewline.bounded import nested_literal


@dataclass(frozen=True)
class LinearModel:
    """A linear model of the log-odds of class 1. Name and version are set on registration."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    name: str | None = None
    version: int | None = None

    @classmethod
    def from_weights(
        cls, features: Sequence[str], weights: Sequence[float]
    ) -> LinearModel:
        *coefficients, intercept = map(float, weights)
        return cls(tuple(features), tuple(coefficients), intercept)

    @property
    def weights(self) -> tuple[float, ...]:
        """The coefficients followed by the intercept."""
        return (*self.coefficients, self.intercept)

    def log_odds(self, columns: Sequence[str] | None = None) -> Column:
        """Return each row's log-odds. `columns` map to the features by position, not by name."""
        weights = [f"{weight!r}D" for weight in map(float, self.weights)]
        return F.expr(weighted_sum(weights, columns or self.features))


@dataclass(frozen=True)
class FormulaModel:
    """A SQL expression for the log-odds of class 1, with {0}, {1}, ... as feature placeholders."""

    features: tuple[str, ...]
    formula: str
    name: str | None = None
    version: int | None = None

    def log_odds(self, columns: Sequence[str] | None = None) -> Column:
        """Return each row's log-odds. `columns` map to the features by position, not by name."""
        return F.expr(self.formula.format(*(columns or self.features)))


Model = LinearModel | FormulaModel


def selected_model_log_odds(
    models: Sequence[Model], index_col: str, columns: Sequence[str]
) -> Column:
    """Return each row's log-odds from the model at `index_col`, or null if there is none."""
    model_weights = [
        model.weights if isinstance(model, LinearModel) else None for model in models
    ]
    weights = F.get(nested_literal(model_weights, "array<array<double>>"), index_col)
    terms = [weights[i] * F.col(name) for i, name in enumerate(columns)]
    formulas = (
        F.when(F.col(index_col) == i, model.log_odds(columns))
        for i, model in enumerate(models)
        if isinstance(model, FormulaModel)
    )
    return F.coalesce(reduce(operator.add, [*terms, weights[len(columns)]]), *formulas)


def weighted_sum(weights: Sequence[str], columns: Sequence[str]) -> str:
    """Build SQL that sums weighted columns left to right, then adds the intercept (last weight)."""
    *coefficients, intercept = weights
    terms = [
        f"{weight} * {name}" for weight, name in zip(coefficients, columns, strict=True)
    ]
    return " + ".join([*terms, intercept])
