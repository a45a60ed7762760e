"""Telemetry retention: replace data older than the retention period with daily summaries.

A day expires atomically when its summary directory is renamed into place. Reports then ignore its
raw rows, so results stay correct even if a run fails after dropping only some of its partitions.

Partitions are dropped from the catalog only. Deleting their files is left to the storage owner.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.bounded import collect_bounded, create_local_dataframe
from dewline.functions.numeric import finite_or_null
from dewline.sources.sinks import clustered, require_batch_table
from dewline.sources.telemetry import TelemetryTable, partition_clause
from dewline.storage import Files, ScratchDirs

SUMMARY_SCHEMA = (
    "device_id string, messages bigint, min_temperature double, mean_temperature double, "
    "max_temperature double, mean_humidity double, date_enqueued date"
)

_DATE_COLUMN = "date_enqueued"
_COVERED_FILES_MANIFEST = "_covered.json"
_MAX_HOURS = 100 * 366 * 24


@dataclass(frozen=True)
class Retention:
    """Retains raw rows for the table's last `keep_days` calendar days and summarizes older days.

    `summaries` is the output path for the daily summaries. Like compaction, retention assumes no
    concurrent writers on the days it processes.
    """

    spark: SparkSession
    table: TelemetryTable
    summaries: str
    keep_days: int = 3

    def __post_init__(self):
        if self.keep_days < 1:
            raise ValueError(
                "The latest day is always kept, so keep_days must be at least 1"
            )

    def expire(self) -> list[str]:
        """Summarize expired days, drop their partitions and return the directories safe to delete.

        Only newly expired days are read. If files were added to a day after it expired, its
        summaries may be incomplete, so the job fails before dropping any partitions.
        """
        partitions_by_day = self._hours_by_day()
        latest_day = max(partitions_by_day, default=None)
        expired_days = sorted(
            day
            for day in partitions_by_day
            if (latest_day - day).days >= self.keep_days
        )
        summarized_days = self._summarised_days()
        if pending_days := [day for day in expired_days if day not in summarized_days]:
            self._store_summaries(pending_days)
        for day in expired_days:
            self._require_covered(day)
        for day in expired_days:
            partition_specs = ", ".join(map(partition_clause, partitions_by_day[day]))
            self.spark.sql(
                f"alter table {self.table.name} drop if exists {partition_specs}"
            )
        return [_folder(self.table.path, day) for day in expired_days]

    def report(self) -> DataFrame:
        """Return daily aggregates per device with their source `tier`: 'raw' or 'summary'."""
        readings = self.table.read(self.spark)
        stored_summaries = create_local_dataframe(self.spark, [], SUMMARY_SCHEMA)
        if summarized_days := self._summarised_days():
            is_expired = F.col(_DATE_COLUMN).isin(sorted(summarized_days))
            readings = readings.filter(~is_expired)
            stored_summaries = (
                self.spark.read.schema(SUMMARY_SCHEMA)
                .parquet(self.summaries)
                .filter(is_expired)
            )
        recent_summaries = summarize_by_day(readings).withColumn("tier", F.lit("raw"))
        combined = recent_summaries.unionByName(
            stored_summaries.withColumn("tier", F.lit("summary"))
        )
        leading_columns = ["device_id", _DATE_COLUMN, "tier"]
        return combined.select(
            *leading_columns, *combined.drop(*leading_columns).columns
        )

    def _hours_by_day(self) -> dict[date, list[list[str]]]:
        require_batch_table(self.spark, self.table.path)
        if not self.table.attach(self.spark):
            return {}
        if self.spark.catalog.getTable(self.table.name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.table.name} is not external; dropping days would delete files"
            )
        partitions_by_day = defaultdict(list)
        partitions_df = self.spark.sql(f"show partitions {self.table.name}")
        for (partition,) in collect_bounded(partitions_df, _MAX_HOURS, "partitions"):
            partitions_by_day[
                _parse_partition_date(posixpath.dirname(partition))
            ].append(partition.split("/"))
        return partitions_by_day

    def _summarised_days(self) -> set[date]:
        return set(
            map(
                _parse_partition_date,
                Files(self.spark).glob(f"{self.summaries}/{_DATE_COLUMN}=*"),
            )
        )

    def _store_summaries(self, days: list[date]) -> None:
        fs = Files(self.spark)
        staging_dirs = ScratchDirs(self.spark, f"{self.summaries}/_drafts")
        files_by_day = {day: self._data_files(day) for day in days}
        staging_path = f"{staging_dirs.make('days')}/rows"
        readings = self.table.read(self.spark).filter(F.col(_DATE_COLUMN).isin(days))
        with clustered(summarize_by_day(readings), [_DATE_COLUMN]) as daily_summaries:
            daily_summaries.write.partitionBy(_DATE_COLUMN).parquet(staging_path)
        for day in days:
            fs.write_json(
                f"{_folder(staging_path, day)}/{_COVERED_FILES_MANIFEST}",
                files_by_day[day],
            )
            fs.rename(_folder(staging_path, day), _folder(self.summaries, day))
        staging_dirs.discard()

    def _require_covered(self, day: date) -> None:
        covered_files = Files(self.spark).read_json(
            f"{_folder(self.summaries, day)}/{_COVERED_FILES_MANIFEST}"
        )
        if new_files := set(self._data_files(day)).difference(covered_files):
            raise RuntimeError(
                f"{day} gained files after it was summarised, such as {min(new_files)}"
            )

    def _data_files(self, day: date) -> list[str]:
        paths = Files(self.spark).glob(f"{_folder(self.table.path, day)}/*=*/[^_.]*")
        return ["/".join(path.split("/")[-2:]) for path in paths]


def summarize_by_day(readings: DataFrame) -> DataFrame:
    """Count rows and aggregate finite measurements per device and arrival date."""
    temperature = finite_or_null("temperature")
    return readings.groupBy("device_id", _DATE_COLUMN).agg(
        F.count("*").alias("messages"),
        F.min(temperature).alias("min_temperature"),
        F.avg(temperature).alias("mean_temperature"),
        F.max(temperature).alias("max_temperature"),
        F.avg(finite_or_null("humidity")).alias("mean_humidity"),
    )


def _folder(base_path: str, day: date) -> str:
    return f"{base_path}/{_DATE_COLUMN}={day}"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
