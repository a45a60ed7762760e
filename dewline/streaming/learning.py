"""Online training of a classifier on a stream of labelled readings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.ml.linear import LinearModel
from dewline.ml.logistic import base_rate_weights, fit_arrays
from dewline.ml.newton import ridge_penalty
from dewline.ml.samples import filter_valid_samples
from dewline.protocol import FEATURES, LABEL
from dewline.storage import cached
from dewline.streaming.jobs import PublishedStateJob
from dewline.streaming.state import Snapshot

# A cell's initial width is about 1/4096 of its value. After 22 halvings, only the sign remains.
_CELLS_PER_UNIT = 4096
_MAX_HALVINGS = 22
_CELL_COLUMNS = [f"{name}_cell" for name in FEATURES]
_INITIAL_STATE = {
    "samples": 0,
    "anomalies": 0,
    "weights": [0.0] * (len(FEATURES) + 1),
    "halvings": 0,
}


@dataclass(frozen=True)
class OnlineClassifier(PublishedStateJob):
    """Single-pass logistic regression whose result is independent of batch order.

    Samples are aggregated into a count and feature means per label and cell of a logarithmic grid,
    whose resolution is halved whenever the summary would exceed `max_cells` rows. Each batch is
    merged into the summary, then the model is refitted to convergence and stored with it.
    """

    SCHEMA = (
        "samples bigint, anomalies bigint, w_temperature double, w_humidity double, "
        "intercept double"
    )

    c: float = 1.0
    max_cells: int = 20_000

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_samples(stream_df).select(*FEATURES, LABEL)

    def advance(
        self, batch_df: DataFrame, prev_state: Snapshot | None, batch_id: int
    ) -> None:
        halvings = (prev_state.facts if prev_state else _INITIAL_STATE)["halvings"]
        cell_exprs = (
            f"shiftright(floor(asinh({name}) * {_CELLS_PER_UNIT}), {halvings}) as {cell}"
            for name, cell in zip(FEATURES, _CELL_COLUMNS, strict=True)
        )
        binned_df = batch_df.selectExpr("*", "1L as count", *cell_exprs)
        with cached(
            _merge_cells(
                binned_df.unionByName(prev_state.rows) if prev_state else binned_df, 0
            )
        ) as cells_df:
            extra_halvings = self._halvings_needed(cells_df)
            summary_df = _merge_cells(cells_df, extra_halvings)
            fit_result = self._fit(summary_df.toArrow())
            self.state.write(
                summary_df, batch_id, halvings=halvings + extra_halvings, **fit_result
            )

    def model(self) -> LinearModel:
        """Return the model as of the latest batch."""
        return LinearModel.from_weights(FEATURES, self._facts()["weights"])

    def read(self) -> DataFrame:
        """Return one row with the sample count, anomaly count and current weights."""
        metadata = self._facts()
        row = (metadata["samples"], metadata["anomalies"], *metadata["weights"])
        return create_local_dataframe(self.spark, [row], self.SCHEMA)

    def _facts(self) -> dict:
        latest = self.state.latest()
        return latest.facts if latest else _INITIAL_STATE

    def _halvings_needed(self, cells_df: DataFrame) -> int:
        levels_df = cells_df.selectExpr(
            "*", f"explode(sequence(0, {_MAX_HALVINGS})) as halvings"
        )
        cell_exprs = (f"shiftright({cell}, halvings)" for cell in _CELL_COLUMNS)
        occupied_df = levels_df.selectExpr("halvings", LABEL, *cell_exprs).distinct()
        counts_df = occupied_df.groupBy("halvings").count()
        eligible_df = counts_df.filter(
            f"count <= {self.max_cells} or halvings = {_MAX_HALVINGS}"
        )
        return eligible_df.agg(F.min("halvings")).first()[0] or 0

    def _fit(self, summary: pa.Table) -> dict:
        labels = summary[LABEL].to_numpy()
        counts = summary["count"].to_numpy()
        num_samples = int(counts.sum())
        num_anomalies = int(counts @ labels)
        if num_anomalies in (0, num_samples):
            weights = base_rate_weights(FEATURES, num_samples + 2, num_anomalies + 1)
        else:
            means = np.column_stack([summary[name] for name in FEATURES])
            weights = fit_arrays(
                means, labels, counts, ridge_penalty(len(FEATURES), self.c)
            )
        if weights is None:
            raise ArithmeticError("The fit did not converge")
        return {
            "samples": num_samples,
            "anomalies": num_anomalies,
            "weights": weights.tolist(),
        }


def _merge_cells(cells_df: DataFrame, halvings: int) -> DataFrame:
    """Halve the grid resolution `halvings` more times and aggregate by label and cell."""
    cell_exprs = (F.shiftright(cell, halvings).alias(cell) for cell in _CELL_COLUMNS)
    mean_exprs = (
        F.expr(f"sum({name} * count) / sum(count) as {name}") for name in FEATURES
    )
    return cells_df.groupBy(LABEL, *cell_exprs).agg(
        F.expr("sum(count) as count"), *mean_exprs
    )
