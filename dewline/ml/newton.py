"""Batched Newton solver for small problems whose loss and derivatives are computed by the caller.

An extreme feature value creates a kink in the loss that sharpens with its magnitude, and that row
dominates the Hessian. The solver therefore runs in stages with an increasing clipping threshold
(`reach`): rows whose norm exceeds it are scaled down, preserving their direction. It stops after
the first stage that clips no rows, so typical data needs only one stage.

Row norms are also capped at `MAX_SHARPNESS`, beyond which double precision cannot resolve the kink.
Larger rows get a higher sample weight instead, which preserves their gradient contribution. This
shifts the optimum by a few millionths at most.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

MAX_SHARPNESS = 1e10

# Clipping thresholds by stage. A row at the last outweighs more typical rows than any table holds.
_REACHES = (1e4, 1e6, 1e8, 1e10, 1e13, 1e16)
_MAX_ITERATIONS = 500
# If the final step changes scores by less than this, the remaining error is about its square.
_SCORE_TOLERANCE = 1e-4
_MIN_CURVATURE = 1e-14
_SUMMATION_NOISE = 1e-12
_MAX_BACKTRACK_FACTOR = 0.999


class Trial(NamedTuple):
    """Weights at which to evaluate the loss. An infinite `reach` disables clipping."""

    weights: np.ndarray
    reach: float = np.inf


class Moments(NamedTuple):
    """A trial's summed log loss, gradient and Hessian, and the largest feature magnitude seen."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray
    largest: float = 0.0


class Optimum(NamedTuple):
    """The weights that minimise the regularised loss, and the objective value at those weights."""

    weights: np.ndarray
    objective: float


def ridge_penalty(num_features: int, c: float = 1.0) -> np.ndarray:
    """Return the multipliers of 0.5 * w^2: 1 / `c` per feature, then 0 for the intercept."""
    return np.array([1 / c] * num_features + [0.0])


def minimize(
    evaluate: Callable[[Mapping[int, Trial]], Mapping[int, Moments]],
    penalties: Sequence[np.ndarray],
    start: np.ndarray | None = None,
) -> list[Optimum]:
    """Solve one problem per penalty, with initial weights `start` (zeros by default).

    `evaluate` is called once per iteration with the trials of all unsolved problems, so that they
    can share one scan of the data.
    """
    searches = [Search(penalty, start) for penalty in penalties]
    while trials := {
        i: search.trial for i, search in enumerate(searches) if not search.ended
    }:
        for index, moments in evaluate(trials).items():
            searches[index].advance(moments)
    if not all(search.optimum for search in searches):
        raise ArithmeticError(f"The fit did not converge in {_MAX_ITERATIONS} passes")
    return [search.optimum for search in searches]


class Search:
    """Solver state for one problem. Evaluate `trial` and call `advance` until `ended` is true."""

    def __init__(self, penalty: np.ndarray, start: np.ndarray | None = None):
        self.optimum: Optimum | None = None
        self._penalty = penalty
        self._next = self._best = (
            np.zeros(len(penalty)) if start is None else np.array(start)
        )
        self._at_best: Moments | None = None
        self._stage = self._passes = 0

    @property
    def trial(self) -> Trial:
        return Trial(self._next, _REACHES[self._stage])

    @property
    def ended(self) -> bool:
        """Whether the solver has converged or reached the iteration limit."""
        return self.optimum is not None or self._passes >= _MAX_ITERATIONS

    def advance(self, moments: Moments) -> None:
        self._passes += 1
        penalty_gradient = self._penalty * self._next
        current = moments._replace(
            loss=moments.loss + 0.5 * penalty_gradient @ self._next,
            gradient=moments.gradient + penalty_gradient,
            hessian=moments.hessian + np.diag(self._penalty + _MIN_CURVATURE**4),
        )
        if self._at_best and current.loss > self._at_best.loss * (1 + _SUMMATION_NOISE):
            self._step_back(current)
        else:
            self._step_on(current)

    def _step_on(self, current: Moments) -> None:
        """Take a Newton step, ending the stage if the step is tiny and the curvature is stable.

        The curvature check prevents false convergence: an extreme feature value forces tiny steps
        for as long as it dominates the Hessian.
        """
        scale = np.sqrt(np.diag(current.hessian))
        scaled_hessian = current.hessian / np.outer(
            scale, scale
        ) + _MIN_CURVATURE * np.eye(len(scale))
        step = -np.linalg.solve(scaled_hessian, current.gradient / scale) / scale
        previous = self._at_best
        is_stable = previous and np.allclose(
            scale**2, np.diag(previous.hessian), rtol=0.05, atol=0
        )
        self._best, self._at_best, self._next = self._next, current, self._next + step

        decrement_sq = abs(current.gradient @ step)
        if (
            not is_stable
            or max(np.sqrt(decrement_sq) / scale[-1], *np.abs(step)) > _SCORE_TOLERANCE
        ):
            return
        if current.largest > _REACHES[self._stage] and self._stage + 1 < len(_REACHES):
            self._stage, self._at_best = self._stage + 1, None
        else:
            self.optimum = Optimum(self._next, float(current.loss - decrement_sq / 2))

    def _step_back(self, current: Moments) -> None:
        """Backtrack a step that increased the loss to the intersection of its endpoint tangents.

        For a quadratic loss, this halves the step. An extreme feature value creates a sharp kink
        in the loss, which step halving would take dozens of iterations to locate.
        """
        step = self._next - self._best
        start_slope = self._at_best.gradient @ step
        end_slope = current.gradient @ step
        loss_delta = current.loss - self._at_best.loss
        step_size = (
            (end_slope - loss_delta) / (end_slope - start_slope)
            if end_slope > max(start_slope, 0)
            else 0
        )
        self._next = self._best + step * (
            min(step_size, _MAX_BACKTRACK_FACTOR) if step_size > 0 else 0.1
        )
