"""DuckDB SQL equivalents of the report plans."""

from dewline.plans.common_sql import (
    IS_HEAT_ALERT,
    TEMPERATURE_POINTS,
    floor_timestamp,
    utc_day,
)

HOURLY_SUMMARY = f"""
select device_id, {floor_timestamp("enqueued_time", 3600)} as hour_start, count(*) as messages,
       count(*) filter ({IS_HEAT_ALERT}) as alerts,
       min(t) as min_temperature, avg(t) as mean_temperature, max(t) as max_temperature,
       min(h) as min_humidity, avg(h) as mean_humidity, max(h) as max_humidity
from (select *, if(isfinite(temperature), temperature, null) as t,
                if(isfinite(humidity), humidity, null) as h
      from telemetry_history)
group by all
"""

SITE_ROLLUP = f"""
with placed as (
    select device_id, temperature, coalesce(site, 'unknown') as site,
           {utc_day("enqueued_time + to_minutes(coalesce(utc_offset_minutes, 0))")} as local_day
    from telemetry_history left join device_registry using (device_id))
select case when site is null then if(local_day is null, 'fleet', 'day')
            else if(local_day is null, 'site', 'site_day') end as rollup_level,
       site, local_day, count(*) as messages, count(distinct device_id) as devices,
       count(*) filter ({IS_HEAT_ALERT}) as alerts,
       avg(temperature) filter (isfinite(temperature)) as mean_temperature
from placed group by cube (site, local_day) having count(*) > 0
"""

LIVENESS = """
with traffic as (
    select device_id, enqueued_time from telemetry_history
    union all
    select system_properties['iothub-connection-device-id'], enqueued_time from hub_messages),
heard as (select device_id, max(enqueued_time) as last_seen from traffic group by all)
select device_id, r.device_id is not null as registered, site, last_seen,
       case when last_seen is null then 'never_heard'
            when last_seen < (select max(last_seen) from heard) - interval 24 hours then 'silent'
            else 'active' end as status
from device_registry r full join heard using (device_id) where device_id is not null
"""

FLAGGED_READINGS = f"select *, {IS_HEAT_ALERT} as alert from telemetry_history"

ALERT_EPISODES = f"""
with {TEMPERATURE_POINTS},
marked as (
    select *, coalesce(lag(temperature) over timeline <= 30
              or enqueued_time > lag(enqueued_time) over timeline + interval 300 seconds, true)
              as opens
    from points window timeline as (partition by device_id order by enqueued_time)),
hot as (
    select *, count(*) filter (opens) over (partition by device_id order by enqueued_time)
              as episode
    from marked where temperature > 30)
select device_id, min(enqueued_time) as start_time, max(enqueued_time) as end_time,
       count(*) as points, max(temperature) as peak_temperature,
       first(enqueued_time order by temperature desc, enqueued_time) as peak_time
from hot group by device_id, episode
"""

HEAT_EXPOSURE = f"""
with {TEMPERATURE_POINTS},
holds as (
    select *, epoch_us(enqueued_time) as since,
           least(epoch_us(lead(enqueued_time) over (partition by device_id order by enqueued_time)),
                 epoch_us(enqueued_time) + 300000000) as until,
           {utc_day("enqueued_time")} as first_day
    from points),
pieces as (
    select *, (least(until, epoch_us(utc_day + 1)) - greatest(since, epoch_us(utc_day))) / 1e6
              as held
    from (select *, unnest([first_day, first_day + 1]) as utc_day from holds))
select device_id, utc_day, sum(held) as covered_seconds,
       sum(if(temperature > 30, held, 0)) as alert_seconds,
       wavg(temperature, held) as mean_temperature
from pieces where held > 0 group by all
"""

CO_ALERT_GROUPS = f"""
with recursive alerts as (
    select distinct device_id, site, {floor_timestamp("enqueued_time", 60)} as minute
    from telemetry_history join device_registry using (device_id)
    where isfinite(temperature) and temperature > 30 and site is not null),
linked as (
    select a.device_id, site, b.device_id as partner
    from alerts a join alerts b using (site, minute)
    where a.device_id != b.device_id group by all having count(*) >= 2),
reach(device_id, reached) as (
    select device_id, device_id from linked
    union
    select reach.device_id, partner from reach join linked on reached = linked.device_id)
select device_id, site, links, group_id, count(*) over (partition by group_id) as group_size
from (select device_id, site, count(*) as links from linked group by all)
join (select device_id, min(reached) as group_id from reach group by all) using (device_id)
"""

ALERT_FREE_SURVIVAL = f"""
with {TEMPERATURE_POINTS},
numbered as (
    select *, count_if(temperature > 30) over timeline as spell,
           lead(enqueued_time) over timeline as next_time
    from points window timeline as (partition by device_id order by enqueued_time)),
spells as (
    select device_id, count(next_time) = count(*) as failed,
           (epoch_us(max(coalesce(next_time, enqueued_time))) - epoch_us(min(enqueued_time)))
           // 3600000000 as hours
    from numbered where temperature <= 30 group by device_id, spell),
ends as (
    select coalesce(site, 'unknown') as site, hours,
           count_if(failed)::bigint as failures, count_if(not failed)::bigint as censored
    from spells left join device_registry using (device_id) group by all)
select *, product(1 - failures / at_risk) over (partition by site order by hours) as survival
from (
    select site, hours,
           (sum(failures + censored) over (partition by site order by hours desc))::bigint
           as at_risk,
           failures, censored
    from ends)
"""
