"""DuckDB reference queries for the ingestion plans."""

from dewline.plans.common_sql import (
    CHART_POINTS,
    HAS_FINITE_MEASUREMENTS,
    DECODED_LOG,
    PARTITION,
    floor_timestamp,
)

TELEMETRY_ROWS = f"""
with {DECODED_LOG}
select messageId, {PARTITION}, enqueued_time, device_id, temperature, humidity from log
"""

TELEMETRY_AFTER_LOG_END = f"""
with {DECODED_LOG},
ends as (
    select partition_id, max(log_offset) as log_end from hub_messages
    where enqueued_time < timestamptz '2024-02-29 00:00:00+00' group by all)
select {PARTITION}, enqueued_time, device_id, temperature, humidity
from log left join ends using (partition_id)
where log_end is null or log_offset > log_end
"""

COMPLETENESS_BY_HOUR = f"""
with {DECODED_LOG}
select {PARTITION}, count(*) as messages, count(device_id) as with_device,
       count(messageId) as with_message_id, count(temperature) as with_temperature,
       count(humidity) as with_humidity
from log group by all
"""


def _serialize_properties(map_column: str) -> str:
    pairs = f"[concat_ws('=', key, {map_column}[key]) for key in list_sort(map_keys({map_column}))]"
    return (
        f"if({map_column} is null, null, coalesce(array_to_string({pairs}, ';'), ''))"
    )


ARCHIVE_LISTING = f"""
select partition_id, log_offset, enqueued_time, partition_key,
       octet_length(body) as body_bytes, sha256(body) as body_sha256,
       {_serialize_properties("app_properties")} as app_text, {_serialize_properties("system_properties")} as system_text
from hub_messages
"""

CONSUMER_ROW_COUNTS = f"""
with {CHART_POINTS},
stored as (
    select unnest(['table_ingest', 'raw_archive']) as consumer, partition_id, log_offset from log
    union all select 'dashboard', partition_id, log_offset from chart)
select consumer, partition_id, count(*) as stored_rows,
       min(log_offset) as first_offset, max(log_offset) as last_offset
from stored group by all
"""

_CONSUMER_OFFSETS = """readers as (
    select consumer_group, partition_id, (
        select start_offset from consumer_positions s
        where s.consumer_group = g.consumer_group and s.partition_id = g.partition_id
        order by saved_time desc, start_offset desc limit 1) as start_offset
    from (
        select partition_id,
               unnest((select list(distinct consumer_group) from consumer_positions))
               as consumer_group
        from (select distinct partition_id from hub_messages)) g)"""

PENDING_MESSAGES = f"""
with {DECODED_LOG}, {_CONSUMER_OFFSETS}
select consumer_group, partition_id, log_offset, enqueued_time, device_id, temperature, humidity
from log join readers using (partition_id)
where start_offset is null or log_offset >= start_offset
"""

CONSUMER_LAG = f"""
with {_CONSUMER_OFFSETS},
marked as (
    select *, start_offset is null or log_offset >= start_offset as unread
    from hub_messages join readers using (partition_id))
select consumer_group, partition_id, start_offset, max(log_offset) as end_offset,
       count(*) filter (unread) as pending,
       coalesce(sum(octet_length(body)) filter (unread), 0)::bigint as pending_bytes,
       min(enqueued_time) filter (unread) as oldest_pending
from marked group by all
"""

DEVICE_STATE = f"""
with {DECODED_LOG},
heard as (
    select device_id, enqueued_time, temperature, humidity from log
    union all select device_id, enqueued_time, temperature, humidity from telemetry_history),
latest as (
    select device_id, enqueued_time as reading_time, temperature, humidity
    from heard where {HAS_FINITE_MEASUREMENTS}
    qualify row_number() over (
        partition by device_id order by enqueued_time desc, temperature desc, humidity desc) = 1)
from (
    select device_id, count(*) as messages, min(enqueued_time) as first_seen,
           max(enqueued_time) as last_seen
    from heard where device_id is not null group by all)
left join latest using (device_id)
"""

HOURS_BY_READING_TIME = f"""
with {DECODED_LOG},
taken as (
    select *, coalesce(
        timezone('UTC', device_time - to_minutes(coalesce(utc_offset_minutes, 0))),
        enqueued_time) as taken_at
    from log left join device_registry using (device_id)
    where device_id is not null and isfinite(temperature)),
hours as (select *, {floor_timestamp("taken_at", 3600)} as hour_start from taken)
select device_id, hour_start, count(*) as readings,
       count(*) filter (enqueued_time >= hour_start + interval 1 hour) as late_readings,
       avg(temperature) as mean_temperature, max(temperature) as max_temperature
from hours group by all
"""
