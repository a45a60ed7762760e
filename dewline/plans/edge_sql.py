"""DuckDB reference queries for the edge plans.

Queries named `..._VALUES` omit the columns whose exact text is unspecified: IDs and bodies.
"""

from dewline.plans.common_sql import (
    DELIVERIES,
    READS_WITH_COMMAND_STATE,
    IS_HEAT_ALERT,
    LATEST_MODEL,
    PARTITION,
    Z,
)

BASIC_MESSAGE_VALUES = f"""
with {READS_WITH_COMMAND_STATE},
numbered as (
    select *, row_number() over (partition by device_id order by read_time, read_id) as number
    from gated where enabled and producer = 'basic')
select read_id, device_id, number::int as message_no,
       if(isfinite(temperature), temperature, null) as temperature,
       if(isfinite(humidity), humidity, null) as humidity, {IS_HEAT_ALERT}::varchar as temperature_alert
from numbered where error_text is null
"""

TIMED_MESSAGE_VALUES = """
with numbered as (
    select *, row_number() over (partition by device_id order by read_time, read_id) as number
    from (select distinct * from sensor_reads where producer = 'timed'))
select read_id, device_id, number - 1 as message_count, temperature, humidity,
       strftime(timezone('UTC', read_time) + to_minutes(coalesce(utc_offset_minutes, 0)),
                '%Y-%m-%d\n%H:%M:%S') as device_clock,
       'correlation-1234' as correlation_id, 'telemetryOutput' as output_name
from numbered left join device_registry using (device_id) where error_text is null
"""

READS_WITH_COMMAND = f"""
with {READS_WITH_COMMAND_STATE}
select read_id, device_id, read_time, command_id, enabled from gated
"""

TRAFFIC_DURING_PAUSES = """
with acting as (
    select distinct command_id, device_id, enqueued_time, command from device_commands
    where command in ('start', 'stop')),
pauses as (
    select command_id, device_id, enqueued_time as stop_time,
           min(if(command = 'start', enqueued_time, null))
           over (timeline rows between 1 following and unbounded following) as start_time
    from acting
    window timeline as (partition by device_id order by enqueued_time, command_id)
    qualify command = 'stop' and lag(command) over timeline is distinct from 'stop')
select p.*, count(m.log_offset) as messages, max(m.enqueued_time) as last_message
from pauses p left join hub_messages m
  on m.system_properties['iothub-connection-device-id'] = p.device_id
 and m.enqueued_time >= stop_time and m.enqueued_time < coalesce(start_time, 'infinity')
group by all
"""

ROUTED_DELIVERIES = f"""
with {DELIVERIES}
select entry_id, route_name, device_id, destination, input_name from deliveries
"""

RUNNING_RECEIVED = f"""
with {DELIVERIES}
select entry_id, route_name, device_id, accepted,
       count(*) filter (accepted)
       over (partition by device_id order by sent_time, entry_id, route_name) as received_so_far
from deliveries where destination = 'classification'
"""

SCORER_INPUT_COUNTS = f"""
with {DELIVERIES}
select device_id,
       case when scorable then 'valid'
            when body is null or octet_length(body) = 0 then 'empty'
            when fields is null then 'malformed'
            when coalesce(json_type(fields, '$.temperature'), 'NULL') = 'NULL'
              or coalesce(json_type(fields, '$.humidity'), 'NULL') = 'NULL'
              or not json_exists(fields, '$.timestamp') then 'missing'
            when temperature is null or humidity is null then 'mistyped'
            else 'not_finite' end as status,
       count(*) as messages
from deliveries where accepted group by all
"""

UNEXPIRED_ENTRIES = """
select entry_id, device_id, message_id, sent_time, uplink_time,
       floor((epoch_us(uplink_time) - epoch_us(sent_time)) / 1000)::bigint as waited_ms
from edge_messages where uplink_time <= sent_time + interval 7200 seconds
"""

QUEUE_PEAKS = """
with waits as (
    select *, least(uplink_time, sent_time + interval 7200 seconds) as leaves from edge_messages),
depths as (
    select i.device_id, i.sent_time, count(*) as depth
    from (select distinct device_id, sent_time from waits) i join waits w
      on i.device_id = w.device_id and w.sent_time <= i.sent_time and i.sent_time < w.leaves
    group by all),
peaks as (
    select device_id, max(depth) as depth, first(sent_time order by depth desc, sent_time) as time
    from depths group by all)
select device_id, count(*) as entries, count(*) filter (uplink_time is distinct from leaves)
       as expired, coalesce(depth, 0) as peak_depth, time as peak_time
from waits left join peaks using (device_id) group by all
"""

DELIVERY_FUNNEL = f"""
with {DELIVERIES}
select e.module_name, e.output_name, count(distinct entry_id) as entries,
       count(*) filter (route_name is null) as unrouted, count(route_name) as deliveries,
       count(*) filter (destination = '$upstream') as to_hub,
       count(*) filter (accepted) as accepted,
       count(*) filter (destination = 'classification' and not accepted) as discarded,
       count(*) filter (accepted and e.scorable) as scorable
from entries e left join deliveries using (entry_id) group by all
"""

SCORED_MESSAGE_VALUES = f"""
with {DELIVERIES}, {LATEST_MODEL}
select entry_id, route_name, device_id, device_clock, temperature, humidity,
       ({Z} > 0)::int as prediction, 1 / (1 + exp(-abs({Z}))) as probability
from deliveries, model where accepted and scorable
"""

HUB_ARRIVALS = f"""
with {DELIVERIES}, {LATEST_MODEL},
sent as (
    select *, null::int as prediction from deliveries where destination = '$upstream'
    union all
    select d.*, ({Z} > 0)::int
    from model, deliveries d join edge_routes r on d.destination = r.module_name
    where accepted and scorable
      and r.output_name in ('upstream_sink', '*') and r.destination = '$upstream')
select entry_id, route_name, device_id, uplink_time as enqueued_time, {PARTITION},
       temperature, humidity, prediction
from sent where uplink_time <= sent_time + interval 7200 seconds
"""
