"""Model evaluation on labelled samples: thresholds, ranking, calibration and model comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.functions.numeric import is_above, log_loss, ratio
from dewline.ml.linear import Model, selected_model_log_odds
from dewline.operators.registry import with_site
from dewline.operators.series import WindowAggregate, Frame, Series
from dewline.protocol import ALERT_THRESHOLD, FEATURES, LABEL


def compare_models(samples: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute confusion counts, accuracy and log loss for every model in a single scan.

    `accuracy_rank` ranks the versions of each model name, with ties going to the higher version.
    """
    model_indices = nested_literal(list(range(len(models))), "array<int>")
    model_metadata = nested_literal(
        [
            {"model_name": model.name, "model_version": model.version}
            for model in models
        ],
        "array<struct<model_name: string, model_version: bigint>>",
    )
    return (
        samples.select(*FEATURES, LABEL, F.explode(model_indices).alias("model"))
        .withColumn("z", selected_model_log_odds(models, "model", FEATURES))
        .groupBy("model")
        .agg(*_confusion_counts("z > 0"), F.avg(log_loss("z", LABEL)).alias("log_loss"))
        .withColumn("model", F.get(model_metadata, "model"))
        .selectExpr(
            "model.*",
            "tp",
            "fp",
            "fn",
            "tn",
            "(tp + tn) / (tp + fp + fn + tn) as accuracy",
            "log_loss",
        )
        .selectExpr(
            "*",
            "row_number() over (partition by model_name order by tp + tn desc, model_version desc) "
            "as accuracy_rank",
        )
    )


def sweep_thresholds(
    samples: DataFrame, probability: Column, label: str = LABEL
) -> DataFrame:
    """Compute confusion counts and rates at each probability threshold from 1% to 99%.

    Samples are pre-aggregated by the highest threshold they exceed, so only those hundred or so
    buckets are compared with every threshold.
    """
    bucket_counts = (
        samples.withColumn("p", probability)
        .selectExpr(label, "p", "rint(p * 100) as nearest")
        .groupBy(
            label,
            F.expr("int(if(p > nearest / 100, nearest, nearest - 1)) as exceeded"),
        )
        .count()
    )
    # Add a zero-count row so that every threshold appears even when the input is empty.
    placeholder = samples.sparkSession.sql(
        f"select 0 as {label}, 0 as exceeded, 0L as count"
    )
    return (
        bucket_counts.unionByName(placeholder)
        .selectExpr("*", "explode(sequence(1, 99)) as threshold_pct")
        .groupBy("threshold_pct")
        .agg(*_confusion_counts("exceeded >= threshold_pct", "count", label))
        .withColumns(
            {
                "precision": ratio("tp", F.expr("tp + fp")),
                "recall": ratio("tp", F.expr("tp + fn")),
                "false_alarm_rate": ratio("fp", F.expr("fp + tn")),
            }
        )
    )


def ranking_metrics(samples: DataFrame, score: Column, label: str = LABEL) -> DataFrame:
    """Compute exact ROC AUC and average precision, or nulls unless both classes are present."""
    scored = samples.select(score.alias("score"), label)
    series = Series.plan(scored, [], ["score"])
    cumulative_counts = series.running(
        series.collapse(
            scored, F.expr(f"sum({label}) as hits"), F.expr("count(1) as size")
        ),
        negatives_below=WindowAggregate("sum", "size - hits", Frame.BEFORE),
        hits_onward=WindowAggregate("sum", "hits", Frame.ONWARD),
        size_onward=WindowAggregate("sum", "size", Frame.ONWARD),
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(hits), 0) as positives",
        "coalesce(sum(size - hits), 0) as negatives",
        "sum(hits * (negatives_below + (size - hits) / 2)) as pairs_won",
        "sum(hits * (hits_onward / size_onward)) as precisions",
    ).selectExpr(
        "positives",
        "negatives",
        "try_divide(pairs_won, double(positives) * negatives) as roc_auc",
        "if(negatives > 0, try_divide(precisions, positives), null) as average_precision",
    )


def calibration(
    samples: DataFrame, probability: Column, label: str = LABEL, num_buckets: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the observed rate per probability bucket."""
    return (
        samples.withColumn("p", probability)
        .groupBy(
            F.expr(f"int(least(floor({num_buckets} * p), {num_buckets - 1})) as bucket")
        )
        .agg(
            F.expr("count(1) as samples"),
            F.expr(f"sum({label}) as anomalies"),
            F.expr("avg(p) as mean_p"),
            F.expr(f"avg({label}) as anomaly_rate"),
            F.expr(f"avg((p - {label}) * (p - {label})) as brier"),
        )
    )


def compare_rule_and_model(
    samples: DataFrame, registry: DataFrame, model: Model
) -> DataFrame:
    """Evaluate the heat alert ('rule') and the 'model' against labelled anomalies, per site."""
    prediction_counts = samples.groupBy(
        "device_id",
        LABEL,
        (model.log_odds(FEATURES) > 0).alias("model"),
        is_above(FEATURES[0], ALERT_THRESHOLD).alias("rule"),
    ).count()
    return (
        with_site(prediction_counts, registry)
        .selectExpr(
            "*",
            "stack(2, 'model', model, rule, 'rule', rule, model) as (detector, flagged, rival)",
        )
        .groupBy("site", "detector")
        .agg(
            *_confusion_counts("flagged", "count"),
            F.expr(
                f"sum(if({LABEL} = 1 and flagged and not rival, count, 0)) as only_caught"
            ),
        )
        .withColumn("f1_score", f1_score())
    )


def f1_score() -> Column:
    """Compute the F1 score from the `tp`, `fp` and `fn` columns."""
    return ratio(F.expr("2 * tp"), F.expr("2 * tp + fp + fn"))


def _confusion_counts(
    prediction_sql: str, weight: str = "1", label: str = LABEL
) -> list[Column]:
    cells = {"tp": (True, 1), "fp": (True, 0), "fn": (False, 1), "tn": (False, 0)}
    return [
        F.expr(
            f"sum(if(({prediction_sql}) = {predicted} and {label} = {actual}, {weight}, 0)) as {name}"
        )
        for name, (predicted, actual) in cells.items()
    ]
