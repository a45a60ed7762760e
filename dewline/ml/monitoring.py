"""Monitoring for deployed models: anomaly watchlists, edge/cloud agreement and data drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.functions.body import may_have_field
from dewline.functions.clock import arrival_date
from dewline.functions.numeric import is_finite
from dewline.ml.linear import Model
from dewline.ml.scoring import predict
from dewline.operators.decoding import decode, filter_identified_messages
from dewline.operators.quantiles import nearest_rank_sql, compute_order_statistics
from dewline.operators.series import Series
from dewline.operators.summaries import unpivot_measurements
from dewline.protocol import FEATURES, MEASUREMENTS
from dewline.schemas import READING_BODY_SCHEMA
from dewline.storage import materialize


def build_watchlist(
    readings: DataFrame, registry: DataFrame, model: Model, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` devices per UTC day by predicted anomalies in deduplicated readings."""
    deduplicated = (
        readings.filter("device_id is not null")
        .filter(is_finite(*MEASUREMENTS))
        .distinct()
    )
    ranked = (
        predict(deduplicated, model, MEASUREMENTS)
        .groupBy(arrival_date("enqueued_time").alias("date_enqueued"), "device_id")
        .agg(
            F.expr("count(1) as readings"),
            F.expr("sum(prediction) as anomalies"),
            F.expr("min(enqueued_time) filter (where prediction = 1) as first_anomaly"),
        )
        .filter("anomalies > 0")
        .selectExpr(
            "*",
            "row_number() over (partition by date_enqueued "
            "order by anomalies desc, readings, device_id) as place",
        )
        .filter(f"place <= {top_n}")
    )
    return ranked.join(registry, "device_id", "left").select(
        "date_enqueued",
        "place",
        "device_id",
        "display_name",
        "site",
        "readings",
        "anomalies",
        "first_anomaly",
    )


def edge_agreement(messages: DataFrame, model: Model) -> DataFrame:
    """Compare the edge predictions in each device's messages with those of `model`."""
    candidates = filter_identified_messages(messages).filter(
        may_have_field("body", "prediction")
    )
    edge_predictions = (
        decode(candidates, {**READING_BODY_SCHEMA, "prediction": "int"})
        .filter(is_finite(*MEASUREMENTS))
        .filter("prediction in (0, 1)")
        .withColumnRenamed("prediction", "sent")
    )
    return (
        predict(edge_predictions, model, MEASUREMENTS)
        .groupBy("device_id")
        .agg(
            F.expr("count(1) as messages"),
            F.expr("count_if(sent > prediction) as edge_only"),
            F.expr("count_if(sent < prediction) as cloud_only"),
            F.expr("count_if(sent = prediction) / count(1) as agreement"),
            F.expr(
                "max(enqueued_time) filter (where sent != prediction) as last_disagreement"
            ),
        )
    )


def population_stability(
    samples: DataFrame, messages: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (`psi`) of live values per measurement and UTC day.

    Bin edges are exact quantiles of the training samples. Add-one smoothing prevents an empty bin
    from making the index infinite.
    """
    baseline = materialize(
        unpivot_measurements(samples.select(*FEATURES).toDF(*MEASUREMENTS))
        .groupBy("feature", "value")
        .count()
    )
    ranks = {f"edge_{k}": nearest_rank_sql(k, num_bins) for k in range(1, num_bins)}
    quantiles = compute_order_statistics(
        baseline, Series.plan(baseline, ["feature"], ["value"]), ranks, weight="count"
    )
    bin_edges = {
        feature: values for feature, _, *values in quantiles.take(len(MEASUREMENTS))
    }

    def compute_bin_proportions(
        df: DataFrame, keys: list[str], weight: str
    ) -> DataFrame:
        bin_index = " + ".join(f"int(edges[{k}] < value)" for k in range(num_bins - 1))
        bin_counts = ", ".join(
            f"sum(if(bin = {k}, {weight}, 0))" for k in range(num_bins)
        )
        return (
            df.withColumn(
                "edges",
                nested_literal(bin_edges, "map<string, array<double>>")[
                    F.col("feature")
                ],
            )
            .withColumn("bin", F.expr(bin_index))
            .groupBy(*keys)
            .agg(
                F.expr(f"sum({weight}) as readings"),
                F.expr(f"array({bin_counts}) as counts"),
            )
            .selectExpr(
                *keys,
                "readings",
                f"transform(counts, n -> (n + 1) / (readings + {num_bins})) as shares",
            )
        )

    live = unpivot_measurements(
        decode(messages, READING_BODY_SCHEMA), keep=["enqueued_time"]
    ).withColumn("date_enqueued", arrival_date("enqueued_time"))
    expected = compute_bin_proportions(baseline, ["feature"], "count").selectExpr(
        "feature", "shares as expected"
    )
    return (
        compute_bin_proportions(live, ["feature", "date_enqueued"], "1")
        .join(expected, "feature")
        .selectExpr(
            "feature",
            "date_enqueued",
            "readings",
            "aggregate(zip_with(shares, expected, (a, b) -> (a - b) * ln(a / b)), "
            "0D, (total, term) -> total + term) as psi",
        )
    )
