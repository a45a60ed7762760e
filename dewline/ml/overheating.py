"""Early warning model that predicts heat alerts several minutes in advance."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import MINUTE, floor_time
from dewline.ml.evaluation import f1_score, sweep_thresholds
from dewline.ml.linear import Model
from dewline.ml.polynomial import fit_polynomial_classifier, with_probability
from dewline.operators.readings import select_valid_readings
from dewline.protocol import ALERT_THRESHOLD

HORIZON_MINUTES = 10

# Temperature margin below the threshold, deviation from the five-minute rolling mean, the device's
# historical alert rate, and its reporting rate. All except `rise` are log-transformed.
WARNING_FEATURES = ("headroom", "rise", "alert_share", "traffic")


def build_overheating_samples(
    readings: DataFrame,
    horizon_minutes: int = HORIZON_MINUTES,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Build a row of `WARNING_FEATURES` for each minute a device reported without an alert.

    Features use only the current and earlier minutes. The `overheated` label indicates whether an
    alert followed within the horizon; it is null if the device sent no readings in that period.
    Readings are pre-aggregated by minute, so window size is independent of message volume.
    """
    minute_stats = (
        select_valid_readings(readings, "temperature")
        .groupBy("device_id", floor_time("enqueued_time", MINUTE).alias("minute_start"))
        .agg(F.expr("max(temperature) as temperature"), F.expr("count(1) as readings"))
    )

    def over(frame: str) -> str:
        epoch_minute = f"unix_seconds(minute_start) div {MINUTE}"
        return f"over (partition by device_id order by {epoch_minute} range between {frame})"

    is_alert = f"int(temperature > {threshold}D)"
    rolling_window = over("5 preceding and current row")
    cumulative_window = over("unbounded preceding and current row")
    return minute_stats.selectExpr(
        "device_id",
        "minute_start",
        "temperature",
        f"ln({threshold}D - temperature + 0.25) as headroom",
        f"temperature - avg(temperature) {rolling_window} as rise",
        f"ln((sum({is_alert}) {cumulative_window} + 1) / (count(1) {cumulative_window} + 10)) as alert_share",
        f"ln(avg(readings) {rolling_window}) as traffic",
        f"max({is_alert}) {over(f'1 following and {horizon_minutes} following')} as overheated",
    ).filter(f"{is_alert} = 0")


class EarlyWarningModel(NamedTuple):
    """An overheating classifier and the probability threshold above which it warns."""

    model: Model
    threshold: float

    @classmethod
    def learn(cls, samples: DataFrame) -> EarlyWarningModel:
        """Fit on the labelled samples and select the threshold that maximises F1."""
        labelled = samples.filter("overheated is not null")
        model = fit_polynomial_classifier(
            labelled, WARNING_FEATURES, "overheated", degree=2
        )
        scored = with_probability(labelled, model, "p_overheat")
        sweep = sweep_thresholds(scored, F.col("p_overheat"), "overheated")
        return cls(
            model,
            sweep.orderBy(f1_score().desc(), "threshold_pct").first().threshold_pct
            / 100,
        )

    def assess(self, samples: DataFrame) -> DataFrame:
        """Score the samples, adding `p_overheat` and `warning` columns."""
        scored = with_probability(samples, self.model, "p_overheat")
        return scored.withColumn("warning", F.col("p_overheat") > self.threshold)
