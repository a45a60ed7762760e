"""DuckDB reference queries for the dashboard plans."""

from dewline.plans.common_sql import (
    ARRIVAL_ORDER,
    CHART_POINTS,
    HAS_FINITE_MEASUREMENTS,
    NEWEST_FIRST,
    TEMPERATURE_POINTS,
    floor_timestamp,
)

DRAWABLE_POINTS = f"""
with {CHART_POINTS}
select partition_id, log_offset, device_time, temperature, humidity from chart
"""

SELECTION_CHARTS = f"""
with {CHART_POINTS},
spans as (
    select *, lead(selected_time, 1, 'infinity')
              over (partition by viewer_id order by selected_time, selection_id) as until
    from (select distinct * from viewer_selections)),
shown as (
    from spans join chart using (device_id)
    where enqueued_time >= selected_time and enqueued_time < until
    qualify row_number() over (partition by selection_id order by {NEWEST_FIRST}) <= 10)
select selection_id, row_number() over (partition by selection_id order by {ARRIVAL_ORDER})::int as slot,
       viewer_id, device_id, device_time, temperature, humidity
from shown
"""

LAST_READINGS = f"""
with numbered as (
    select *, greatest(count(*) over () - 10, 0) as hidden, row_number() over (
        order by enqueued_time, device_id nulls first, message_no nulls first, temperature, humidity
    ) as number
    from telemetry_history where {HAS_FINITE_MEASUREMENTS})
select (number - hidden)::int as slot, device_id, enqueued_time, message_no, temperature, humidity
from numbered where number > hidden
"""

LAST_READINGS_PER_DEVICE = f"""
with numbered as (
    select *, greatest(count(*) over (partition by device_id) - 10, 0) as hidden,
           row_number() over (
               partition by device_id
               order by enqueued_time, message_no nulls first, temperature, humidity) as number
    from telemetry_history where device_id is not null and {HAS_FINITE_MEASUREMENTS})
select device_id, (number - hidden)::int as slot, enqueued_time, message_no, temperature, humidity
from numbered where number > hidden
"""

DOWNSAMPLED_POINTS = f"""
with {TEMPERATURE_POINTS}
select device_id, enqueued_time, {floor_timestamp("enqueued_time", 600)} as bucket_start, temperature
from points
window bucket as (partition by device_id, bucket_start)
qualify 1 in (
    row_number() over (bucket order by enqueued_time),
    row_number() over (bucket order by enqueued_time desc),
    row_number() over (bucket order by temperature, enqueued_time),
    row_number() over (bucket order by temperature desc, enqueued_time))
"""
