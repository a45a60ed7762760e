"""DuckDB reference queries for the sensor health plans that can be expressed in SQL."""

from dewline.plans.common_sql import (
    HAS_FINITE_MEASUREMENTS,
    TEMPERATURE_POINTS,
    floor_timestamp,
)

_COMPLETE_READINGS = f"complete as (from telemetry_history where device_id is not null and {HAS_FINITE_MEASUREMENTS})"
_DISTINCT_READINGS = f"""{_COMPLETE_READINGS},
readings as (select distinct device_id, enqueued_time, temperature, humidity from complete)"""

FAILURE_STREAKS = """
with attempts as (
    select *, count(*) filter (error_text is null)
              over (partition by device_id order by read_time, read_id) as successes
    from (select distinct * from sensor_reads)),
stretches as (
    select device_id, count(*) as attempts, count(error_text) as failures
    from attempts group by device_id, successes),
errors as (
    select device_id, split_part(error_text, chr(10), 1) as line, count(*) as times
    from attempts where error_text is not null group by all)
select device_id, sum(attempts)::bigint as attempts, sum(failures)::bigint as failures,
       sum(failures) / sum(attempts) as failure_rate, max(failures) as longest_streak,
       (select line from errors e where e.device_id = s.device_id order by times desc, line limit 1)
       as top_error
from stretches s group by device_id
"""

STUCK_RUNS = f"""
with {_DISTINCT_READINGS},
numbered as (
    select *,
           row_number() over (partition by device_id order by enqueued_time, temperature, humidity)
           - row_number() over (
               partition by device_id, temperature, humidity order by enqueued_time) as run
    from readings)
select device_id, min(enqueued_time) as start_time, max(enqueued_time) as end_time,
       count(*) as points, temperature, humidity
from numbered group by device_id, temperature, humidity, run having count(*) >= 20
"""

SPIKE_FLAGS = f"""
with {TEMPERATURE_POINTS},
compared as (
    select *, count(*) over recent as prior_points, min(temperature) over recent as prior_min,
           avg(temperature) over recent as prior_mean, max(temperature) over recent as prior_max
    from points
    window recent as (partition by device_id order by epoch_us(enqueued_time)
                      range between 300000000 preceding and 1 preceding))
select *, prior_points >= 5 and (temperature > prior_max + 5 or temperature < prior_min - 5)
          as spike
from compared
"""

PEER_DEVIATION = f"""
with means as (
    select device_id, site, {floor_timestamp("enqueued_time", 3600)} as hour_start,
           avg(temperature) as device_mean
    from telemetry_history join device_registry using (device_id)
    where isfinite(temperature) and site is not null group by all)
select device_id, hour_start, site, count(*) over peers as devices, device_mean,
       median(device_mean) over peers as site_median, device_mean - site_median as deviation
from means window peers as (partition by site, hour_start) qualify devices >= 3
"""

MAHALANOBIS_OUTLIERS = f"""
with {_DISTINCT_READINGS},
centred as (
    select *, temperature - avg(temperature) over device as t,
           humidity - avg(humidity) over device as h,
           var_pop(temperature) over device + 0.01 as tt,
           var_pop(humidity) over device + 0.01 as hh,
           covar_pop(temperature, humidity) over device as th
    from readings window device as (partition by device_id) qualify count(*) over device >= 30)
select device_id, enqueued_time, temperature, humidity,
       t * t / tt + pow(h - t * th / tt, 2) / (hh - th * th / tt) as score
from centred where score > 13.8
"""

MINUTE_GRID = f"""
with {_COMPLETE_READINGS},
observed as (
    select device_id, {floor_timestamp("enqueued_time", 60)} as minute_start, count(*) as readings,
           avg(temperature) as temperature, avg(humidity) as humidity
    from complete group by all),
gaps as (
    select a.*, b.temperature as next_temperature, b.humidity as next_humidity,
           (epoch(b.minute_start) - epoch(a.minute_start))::bigint // 60 as minutes
    from observed a asof join observed b
      on a.device_id = b.device_id and a.minute_start < b.minute_start)
from observed
union all
select device_id, minute_start + to_minutes(step), 0,
       (temperature * (minutes - step) + next_temperature * step) / minutes,
       (humidity * (minutes - step) + next_humidity * step) / minutes
from (select *, unnest(range(1, minutes)) as step from gaps where minutes <= 10)
"""

TEMPERATURE_TRENDS = f"""
with {_COMPLETE_READINGS},
timed as (
    select *, (epoch_us(enqueued_time) - epoch_us(min(enqueued_time) over (partition by device_id)))
              / 86400e6 as days
    from complete)
select device_id, count(*) as readings, avg(temperature) as mean_temperature,
       if(max(days) > 0, regr_slope(temperature, days), null) as slope_per_day,
       if(min(temperature) < max(temperature) and min(humidity) < max(humidity),
          corr(temperature, humidity), null) as humidity_correlation
from timed group by all
"""
