"""DuckDB batch reference queries for the final results of the streaming monitoring jobs."""

from dewline.plans.common_sql import (
    ARRIVAL_ORDER,
    CHART_POINTS,
    READS_WITH_COMMAND_STATE,
    HAS_FINITE_MEASUREMENTS,
    DECODED_LOG,
    NEWEST_FIRST,
    Z,
    floor_timestamp,
)

LAST_POINTS = f"""
with {CHART_POINTS}
select row_number() over (order by {ARRIVAL_ORDER})::int as slot, partition_id, log_offset, device_time,
       temperature, humidity, (select count(*) from hub_messages) as received
from (from chart order by {NEWEST_FIRST} limit 10)
"""

LAST_POINTS_PER_DEVICE = f"""
with {CHART_POINTS},
kept as (
    from chart where device_id is not null
    qualify row_number() over (partition by device_id order by {NEWEST_FIRST}) <= 10)
select device_id, row_number() over (partition by device_id order by {ARRIVAL_ORDER})::int as slot,
       partition_id, log_offset, device_time, temperature, humidity
from kept
"""

MESSAGE_TOTALS = f"""
with {DECODED_LOG}
select device_id, count(*) as messages, count(*) filter (fields is null) as unreadable,
       coalesce(sum(octet_length(body)), 0)::bigint as body_bytes
from log group by all
"""

SITE_WINDOWS = f"""
with {DECODED_LOG},
windowed as (
    select coalesce(site, 'unknown') as site, temperature,
           {floor_timestamp("enqueued_time", 300)} - to_minutes(unnest([0, 5])) as window_start
    from log left join device_registry using (device_id) where isfinite(temperature))
select site, window_start, count(*) as readings, count(*) filter (temperature > 30) as alerts,
       avg(temperature) as mean_temperature, max(temperature) as max_temperature
from windowed group by all
"""

DEVICE_SESSIONS = f"""
with {DECODED_LOG},
marked as (
    select device_id, enqueued_time, enqueued_time - interval 300 seconds
           > lag(enqueued_time) over (partition by device_id order by enqueued_time) as opens
    from log where device_id is not null),
numbered as (
    select *, count(*) filter (opens) over (partition by device_id order by enqueued_time) as number
    from marked)
select device_id, min(enqueued_time) as start_time, max(enqueued_time) as end_time,
       count(*) as messages
from numbered group by device_id, number
"""

DEDUPLICATED_MESSAGES = f"""
with {DECODED_LOG}
select partition_id, log_offset, enqueued_time, device_id,
       system_properties['message-id'] as message_id
from log
qualify coalesce(
    lag(enqueued_time) over (partition by device_id, message_id, body order by {ARRIVAL_ORDER})
    < enqueued_time - interval 7200 seconds, true)
"""

LATE_READINGS = f"""
with {DECODED_LOG}
select partition_id, log_offset, device_id, device_time,
       max(device_time) over (partition by device_id order by {ARRIVAL_ORDER}
                              rows between unbounded preceding and 1 preceding) as newest_time,
       date_diff('second', device_time, newest_time) as seconds_behind
from log where device_id is not null and device_time is not null qualify seconds_behind > 60
"""

ALERT_TRANSITIONS = f"""
with {DECODED_LOG},
agreed as (
    select *, temperature > 30 as hot from log where device_id is not null and isfinite(temperature)
    window timeline as (partition by device_id order by {ARRIVAL_ORDER})
    qualify hot = lag(hot) over timeline and hot = lag(hot, 2) over timeline)
select partition_id, log_offset, device_id, enqueued_time, temperature,
       if(hot, 'raised', 'cleared') as transition
from agreed qualify hot != lag(hot, 1, false) over (partition by device_id order by {ARRIVAL_ORDER})
"""

NUMBERED_READS = f"""
with {READS_WITH_COMMAND_STATE}
select read_id, device_id, read_time,
       row_number() over (partition by device_id order by read_time, read_id) as message_no,
       temperature, humidity
from gated where enabled qualify error_text is null
"""

COMMAND_RESPONSES = f"""
with {DECODED_LOG}
select command_id, c.device_id, c.enqueued_time as command_time,
       min(m.enqueued_time) as first_message, count(m.enqueued_time) > 0 as answered
from device_commands c left join log m
  on m.device_id = c.device_id
 and m.enqueued_time between c.enqueued_time and c.enqueued_time + interval 60 seconds
where command = 'start' group by all
"""

SCORES_BY_DEPLOYMENT = f"""
with {DECODED_LOG},
versions as (from model_versions where model_name = 'temp_model.pkl'),
runs as (
    select *, if(enqueued_time < timestamptz '2024-03-01 00:00:00+00',
                 timestamptz '2024-02-28 00:00:00+00', timestamptz '2024-03-01 00:00:00+00')
              as started
    from log where {HAS_FINITE_MEASUREMENTS}),
pinned as (
    select *, (select max(model_version) from versions where registered_time <= started)
              as model_version
    from runs)
select partition_id, log_offset, model_version, ({Z} > 0)::int as prediction,
       1 / (1 + exp(-abs({Z}))) as probability
from pinned join versions using (model_version)
"""
