"""Log data quality: body schemas, invalid messages, schema drift, sequence gaps and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import audits, clocks
from dewline.operators.decoding import decode_shapes
from dewline.sources.quarantine import write_validated
from dewline.sources.tables import FleetReader
from dewline.storage import new_scratch_path, write_and_read


def decode_message_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all body formats into one wide table with counters, timestamps and predictions."""
    return decode_shapes(FleetReader(spark, data_dir).messages())


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid readings, quarantine invalid messages, and return each message's status."""
    validated_messages = write_validated(
        FleetReader(spark, data_dir).messages(), new_scratch_path(spark, "validated")
    )
    return validated_messages.select(
        "partition_id", "log_offset", "device_id", "status", "temperature", "humidity"
    )


def body_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile body fields and their types to detect schema drift before it produces nulls."""
    return audits.profile_fields(FleetReader(spark, data_dir).messages())


def envelope_body_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count identity and alert flag mismatches between message body and envelope, per device."""
    return audits.count_envelope_mismatches(FleetReader(spark, data_dir).messages())


def firmware_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by firmware version and validation status to identify faulty releases."""
    return audits.rejections_by_firmware(FleetReader(spark, data_dir).messages())


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter gaps, duplicates and resets, which indicate message loss, resends and restarts."""
    return audits.find_counter_discontinuities(FleetReader(spark, data_dir).messages())


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles per site to detect slow links and clock skew."""
    reader = FleetReader(spark, data_dir)
    return audits.delay_percentiles(reader.messages(), reader.table("device_registry"))


def device_clock_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with clock skew or an incorrect time zone, which shifts their charts."""
    reader = FleetReader(spark, data_dir)
    return clocks.estimate_clock_errors(
        reader.messages(), reader.table("device_registry")
    )


def correct_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each device's estimated clock offset and the messages with corrected event times."""
    messages = FleetReader(spark, data_dir).messages()
    scratch_dir = new_scratch_path(spark, "reading_times")
    clock_offsets = write_and_read(
        clocks.estimate_clock_offsets(messages), f"{scratch_dir}/offsets"
    )
    corrected_messages = write_and_read(
        clocks.with_reading_time(messages, clock_offsets), f"{scratch_dir}/messages"
    )
    return corrected_messages.select(
        "partition_id",
        "log_offset",
        "device_id",
        "offset_seconds",
        "reading_time",
        "time_source",
    )


def sample_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five messages per device to inspect a log too large to display."""
    return audits.sample_per_device(FleetReader(spark, data_dir).table("hub_messages"))
