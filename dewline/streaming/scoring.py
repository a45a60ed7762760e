"""Streaming model inference on readings. Each run uses the model it was started with."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dewline.functions.envelope import get_property
from dewline.functions.numeric import is_finite
from dewline.ml.linear import Model
from dewline.ml.scoring import score
from dewline.operators.decoding import decode, with_device_id, with_arrival_partition
from dewline.operators.routing import (
    ENTRY_PROPERTY,
    MODEL_PROPERTY,
    QUARANTINE_OUTPUT,
    ROUTE_PROPERTY,
    build_hub_arrivals,
    build_scorer_output,
)
from dewline.operators.summaries import count_messages
from dewline.protocol import MEASUREMENTS, SCORER_OUTPUT
from dewline.schemas import ENVELOPE_SCHEMA, READING_BODY_SCHEMA
from dewline.sources.envelopes import read_envelopes
from dewline.sources.sinks import build_stream_writer
from dewline.sources.telemetry import PARTITION_COLUMNS, TelemetryTable, write_telemetry
from dewline.streaming.jobs import StreamJob

ARRIVAL_COLUMNS = (
    "entry_id",
    "route_name",
    "device_id",
    "enqueued_time",
    *PARTITION_COLUMNS,
    *MEASUREMENTS,
    "prediction",
)


@dataclass(frozen=True)
class EdgeScoring(StreamJob):
    """Edge scoring module: routes broker entries, scores accepted ones and forwards the results.

    Forwarded and quarantined messages are two partitions of one sink, so they commit atomically.
    Per-batch counts are reported in the query progress under the observed metrics 'scoring'.
    """

    SCHEMA = (
        "entry_id bigint, route_name string, device_id string, sent_time timestamp, "
        "uplink_time timestamp, module_name string, output_name string, message_id string, "
        "body binary, reason string"
    )

    rules: DataFrame
    model: Model

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        output_df = build_scorer_output(stream, self.rules, self.model).observe(
            "scoring",
            F.expr("count(1) as accepted"),
            F.expr("count(reason) as quarantined"),
        )
        writer = build_stream_writer(output_df, self.checkpoint, every).partitionBy(
            "output_name"
        )
        return writer.start(self.target, "parquet")

    def forwarded(self) -> DataFrame:
        """Return the scored messages."""
        return self.read().filter(F.col("output_name") == SCORER_OUTPUT).drop("reason")

    def quarantined(self) -> DataFrame:
        """Return the accepted deliveries that could not be scored, each with its `reason`."""
        return self.read().filter(F.col("output_name") == QUARANTINE_OUTPUT)

    def received(self) -> DataFrame:
        """Count the deliveries accepted so far per device, including quarantined ones."""
        return count_messages(self.read(), ["device_id"])


@dataclass(frozen=True)
class Uplink(StreamJob):
    """Broker-to-hub uplink: writes the messages that reach the hub as envelopes."""

    SCHEMA = ENVELOPE_SCHEMA

    rules: DataFrame
    model: Model

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        arrivals_df = build_hub_arrivals(stream, self.rules, self.model)
        return build_stream_writer(arrivals_df, self.checkpoint, every).start(
            self.target, "parquet"
        )

    def ingest(
        self, table: TelemetryTable, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Stream hub arrivals into a telemetry table, along with their lineage and prediction.

        The prediction is set to null unless the message carries a model version.
        """
        envelopes_df = with_device_id(
            read_envelopes(self.spark, self.target, streaming=True)
        )
        decoded_df = decode(envelopes_df, {**READING_BODY_SCHEMA, "prediction": "int"})
        has_model_version = get_property("app_properties", MODEL_PROPERTY).isNotNull()
        telemetry_df = with_arrival_partition(decoded_df).withColumns(
            {
                "entry_id": get_property("app_properties", ENTRY_PROPERTY).cast(
                    "bigint"
                ),
                "route_name": get_property("app_properties", ROUTE_PROPERTY),
                "prediction": F.when(has_model_version, F.col("prediction")),
            }
        )
        return write_telemetry(
            telemetry_df.select(*ARRIVAL_COLUMNS), table, checkpoint, every
        )


@dataclass(frozen=True)
class HubScoring(StreamJob):
    """Scores every hub message that has finite readings.

    To deploy a new model, stop the job and restart it with that model on the same target and
    checkpoint. It resumes from the checkpoint, so no message is scored twice.
    """

    SCHEMA = (
        "partition_id bigint, log_offset bigint, model_version bigint, prediction int, "
        "probability double"
    )

    model: Model

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        readings_df = decode(stream, READING_BODY_SCHEMA).filter(
            is_finite(*MEASUREMENTS)
        )
        scored_df = score(readings_df, self.model).select(
            "partition_id",
            "log_offset",
            F.lit(self.model.version).cast("bigint").alias("model_version"),
            "prediction",
            "probability",
        )
        return build_stream_writer(scored_df, self.checkpoint, every).start(
            self.target, "parquet"
        )
