"""Classification report metrics, derived from a single aggregation of the data into counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.functions.numeric import ratio
from dewline.protocol import LABEL
from dewline.storage import materialize

_SCORES = ("precision", "recall", "f1_score")


def accuracy(
    df: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Return one row with `accuracy`, the fraction of correct predictions."""
    return df.selectExpr(f"avg(int({label} = {prediction})) as accuracy")


def class_metrics(
    df: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Compute precision, recall, F1 and `support` for each `class` in the labels or predictions.

    A metric is 0 when its denominator is 0.
    """
    class_counts = (
        df.groupBy(label, prediction)
        .count()
        .selectExpr(
            "*", f"explode(array_distinct(array({label}, {prediction}))) as class"
        )
        .groupBy("class")
        .agg(
            F.expr(f"sum(if({label} = {prediction}, count, 0)) as correct"),
            F.expr(f"sum(if({prediction} = class, count, 0)) as predicted"),
            F.expr(f"sum(if({label} = class, count, 0)) as support"),
        )
    )
    return class_counts.select(
        "class",
        ratio("correct", "predicted").alias("precision"),
        ratio("correct", "support").alias("recall"),
        ratio(F.expr("2 * correct"), F.expr("predicted + support")).alias("f1_score"),
        "support",
    )


def average_metrics(per_class: DataFrame) -> DataFrame:
    """Compute macro and support-weighted averages of `class_metrics`, keyed by `report_row`."""
    return (
        per_class.selectExpr(
            "*",
            "stack(2, 'macro avg', 1L, 'weighted avg', support) as (report_row, weight)",
        )
        .groupBy("report_row")
        .agg(
            *(
                F.expr(f"sum({name} * weight) / sum(weight) as {name}")
                for name in _SCORES
            ),
            F.expr("sum(support) as support"),
        )
    )


def report_table(
    df: DataFrame, label: str = LABEL, prediction: str = "prediction"
) -> DataFrame:
    """Build a report with one `report_row` per class, followed by 'accuracy' and both averages.

    As in the usual tabular report, accuracy is repeated across its row, including `support`.
    """
    per_class = materialize(class_metrics(df, label, prediction))
    averages = average_metrics(per_class)
    # Support-weighted recall equals accuracy.
    accuracy_row = averages.filter("report_row = 'weighted avg'").selectExpr(
        "'accuracy' as report_row",
        *(f"recall as {name}" for name in (*_SCORES, "support")),
    )
    class_rows = per_class.selectExpr(
        "string(class) as report_row", *_SCORES, "support"
    )
    return class_rows.unionByName(accuracy_row).unionByName(averages)
