"""Read fleet tables stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dewline.ml.linear import Model
from dewline.ml.samples import filter_valid_samples
from dewline.schemas import TABLE_SCHEMAS
from dewline.sources.envelopes import stream_files
from dewline.sources.models import get_latest_model


@dataclass(frozen=True)
class FleetReader:
    """Reads the tables of one fleet with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def messages(self) -> DataFrame:
        """Read the hub's message log."""
        return self.table("hub_messages")

    def stream(self, name: str = "hub_messages") -> DataFrame:
        """Stream a message table's files in size-limited micro-batches, in no guaranteed order."""
        return stream_files(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def samples(self) -> DataFrame:
        """Return the labelled readings that are valid for training."""
        return filter_valid_samples(self.table("labeled_readings"))

    def deployed_model(self) -> Model:
        """Return the latest version of the anomaly classifier."""
        return get_latest_model(self.table("model_versions"))
