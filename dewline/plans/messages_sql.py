"""DuckDB SQL equivalents of the message plans."""

from dewline.plans.common_sql import ARRIVAL_ORDER, HAS_FINITE_MEASUREMENTS, DECODED_LOG

DECODED_SHAPES = f"""
with {DECODED_LOG}
select partition_id, log_offset, device_id,
       case when fields is null then 'unreadable' when sent_prediction is not null then 'scored'
            when message_count is not null then 'timed' when messageId is not null then 'basic'
            else 'other' end as shape,
       messageId as message_no, message_count, body_device_id, device_clock, temperature, humidity,
       sent_prediction as prediction, sent_probability as probability
from log
"""

MESSAGE_STATUSES = f"""
with {DECODED_LOG}
select partition_id, log_offset, device_id,
       case when body is null or octet_length(body) = 0 then 'empty'
            when fields is null then 'malformed'
            when coalesce(json_type(fields, '$.temperature'), 'NULL') = 'NULL'
              or coalesce(json_type(fields, '$.humidity'), 'NULL') = 'NULL' then 'missing'
            when temperature is null or humidity is null then 'mistyped'
            when not ({HAS_FINITE_MEASUREMENTS}) then 'not_finite'
            else 'valid' end as status,
       if(status = 'valid', temperature, null) as temperature,
       if(status = 'valid', humidity, null) as humidity
from log
"""

REJECTIONS_BY_FIRMWARE = f"""
with counted as (
    select app_properties['firmware'] as firmware, status, count(*) as messages,
           count(distinct device_id) as devices
    from ({MESSAGE_STATUSES}) join hub_messages using (partition_id, log_offset) group by all)
select *, messages / sum(messages) over (partition by firmware) as share from counted
"""


def _clock_offsets_sql(min_confirmations: int) -> str:
    return f"""{DECODED_LOG},
    leads as (
        select *, epoch(device_time)::bigint - floor(epoch(enqueued_time))::bigint as lead
        from log),
    offsets as (
        select device_id, max(lead) as offset_seconds
        from (
            select a.device_id, a.lead
            from (select distinct device_id, lead from leads) a
            join leads b on a.device_id = b.device_id and b.lead between a.lead - 2 and a.lead
            group by all having count(distinct b.device_time) >= {min_confirmations})
        group by all)"""


CLOCK_ERRORS = f"""
with {_clock_offsets_sql(2)}
select device_id, count(*) as messages,
       max(offset_seconds - 60 * coalesce(utc_offset_minutes, 0)) as ahead_seconds,
       case when ahead_seconds is null then 'unknown'
            when abs(ahead_seconds) <= 60 then 'right'
            when abs(ahead_seconds) < 86400 and abs(ahead_seconds) % 900 not between 61 and 839
            then 'wrong_zone' else 'wrong_time' end as verdict
from leads left join offsets using (device_id) left join device_registry using (device_id)
where device_id is not null and lead is not null
group by device_id
"""

READING_TIMES = f"""
with {_clock_offsets_sql(5)}
select partition_id, log_offset, device_id, offset_seconds,
       if(plausible, to_timestamp(epoch(device_time) - offset_seconds), enqueued_time)
       as reading_time,
       if(plausible, 'clock', 'arrival') as time_source
from (select *, offset_seconds - lead between 0 and 7200 as plausible
      from leads left join offsets using (device_id))
"""

FIELD_PROFILE = f"""
with {DECODED_LOG}
select field.key as field_name,
       case when field.type in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
            when field.type = 'VARCHAR' then 'string' else lower(field.type) end as json_type,
       count(*) as messages, count(distinct device_id) as devices,
       min(enqueued_time) as first_seen, max(enqueued_time) as last_seen
from log, json_each(fields) as field group by all
"""

ENVELOPE_MISMATCHES = f"""
with {DECODED_LOG}
select device_id, count(*) as messages,
       count(*) filter (body_device_id != device_id) as id_mismatches,
       count(*) filter (flag not in ('true', 'false')) as odd_flags,
       count(*) filter (isfinite(temperature) and flag = 'true' and temperature <= 30)
       as false_alerts,
       count(*) filter (isfinite(temperature) and flag = 'false' and temperature > 30)
       as missed_alerts
from (select *, app_properties['temperatureAlert'] as flag from log)
where device_id is not null group by all
"""

COUNTER_DISCONTINUITIES = f"""
with {DECODED_LOG},
counted as (select *, coalesce(messageId, message_count) as counter from log),
paired as (
    select *, lag(counter) over (partition by device_id order by {ARRIVAL_ORDER}) as previous_counter
    from counted where device_id is not null and counter >= 0)
select partition_id, log_offset, device_id, counter, previous_counter,
       case when counter > previous_counter then 'gap' when counter = previous_counter then 'repeat'
            else 'backward' end as kind,
       if(kind = 'gap', counter - previous_counter - 1, 0) as skipped
from paired where counter - 1 != previous_counter
"""

DELAY_PERCENTILES = f"""
with {DECODED_LOG},
delays as (
    select coalesce(site, 'unknown') as site,
           epoch_ms(enqueued_time - to_microseconds(epoch_us(enqueued_time) % 1000))
           - epoch_ms(device_time) + coalesce(utc_offset_minutes, 0) * 60000::bigint as delay
    from log left join device_registry using (device_id) where device_time is not null),
sites as (
    select site, count(*) as messages, list(delay order by delay) as sorted,
           count(*) filter (delay < 0) as ahead, count(*) filter (delay > 7200000) as over_lifetime
    from delays group by all)
select site, messages,
       sorted[ceil(50 * messages / 100)::bigint] as p50_ms,
       sorted[ceil(95 * messages / 100)::bigint] as p95_ms,
       sorted[ceil(99 * messages / 100)::bigint] as p99_ms, ahead, over_lifetime
from sites
"""
