"""DuckDB SQL equivalents of the scoring plans."""

from dewline.plans.common_sql import (
    HAS_FINITE_MEASUREMENTS,
    DECODED_LOG,
    LATEST_MODEL,
    SAMPLES,
    Z,
    utc_day,
)

_SCORED = f"""{SAMPLES}, {LATEST_MODEL},
scored as (select samples.*, {Z} as z, 1 / (1 + exp(-z)) as p from samples, model)"""

_CONFUSION_COUNTS = """
    count(*) filter (flagged and anomaly = 1) as tp,
    count(*) filter (flagged and anomaly = 0) as fp,
    count(*) filter (not flagged and anomaly = 1) as fn,
    count(*) filter (not flagged and anomaly = 0) as tn"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"if({denominator} = 0, 0, ({numerator}) / ({denominator}))"


SCORES_BY_LATEST_MODEL = f"""
with {LATEST_MODEL}
select device_id, enqueued_time, temperature, humidity, model_version,
       ({Z} > 0)::int as prediction, 1 / (1 + exp(-{Z})) as p_anomaly,
       1 / (1 + exp(-abs({Z}))) as probability
from telemetry_history, model where {HAS_FINITE_MEASUREMENTS}
"""

SCORES_BY_AS_OF_MODEL = f"""
with versions as (from model_versions where model_name = 'temp_model.pkl'),
readings as (
    select *, (select max(model_version) from versions where registered_time <= enqueued_time)
              as model_version
    from telemetry_history where {HAS_FINITE_MEASUREMENTS})
select device_id, enqueued_time, temperature, humidity, model_version,
       ({Z} > 0)::int as prediction, 1 / (1 + exp(-abs({Z}))) as probability
from readings left join versions using (model_version)
"""

CLASSIFICATION_REPORT = f"""
with {_SCORED},
judged as (select anomaly, (z > 0)::int as predicted from scored),
tallies as (
    select class, count(*) filter (anomaly = class and predicted = class) as hits,
           count(*) filter (predicted = class) as claims,
           count(*) filter (anomaly = class) as support
    from (select *, unnest([0, 1]) as class from judged) group by all having claims + support > 0),
classes as (
    select class::varchar as report_row, {_safe_divide("hits", "claims")} as p,
           {_safe_divide("hits", "support")} as r, {_safe_divide("2 * p * r", "p + r")} as f, support
    from tallies)
select report_row, p as precision, r as recall, f as f1_score, support::double as support
from classes
union all
select 'accuracy', a, a, a, a from (select avg((anomaly = predicted)::int) as a from judged)
where a is not null
union all
select 'macro avg', avg(p), avg(r), avg(f), sum(support) from classes having count(*) > 0
union all
select 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)
from classes having count(*) > 0
"""

MODEL_COMPARISON = f"""
with {SAMPLES},
scored as (select *, {Z} as z, z > 0 as flagged from samples, model_versions),
measured as (
    select model_name, model_version, {_CONFUSION_COUNTS}, avg((flagged::int = anomaly)::int) as accuracy,
           avg(if(z > 30, z, ln(1 + exp(z))) - anomaly * z) as log_loss
    from scored group by all)
select *, row_number() over (partition by model_name order by tp + tn desc, model_version desc)::int
          as accuracy_rank
from measured
"""

THRESHOLD_SWEEP = f"""
with {_SCORED},
flags as (
    select range::int as threshold_pct, anomaly, p > range / 100 as flagged
    from range(1, 100) left join scored on true),
counts as (select threshold_pct, {_CONFUSION_COUNTS} from flags group by all)
select *, {_safe_divide("tp", "tp + fp")} as precision, {_safe_divide("tp", "tp + fn")} as recall,
       {_safe_divide("fp", "fp + tn")} as false_alarm_rate
from counts
"""

RANKING_METRICS = f"""
with {_SCORED},
ranked as (
    select anomaly, (rank() over (order by z) + count(*) over (order by z)) / 2 as midrank,
           avg(anomaly) over (order by z desc) as share
    from scored)
select count(*) filter (anomaly = 1) as positives, count(*) filter (anomaly = 0) as negatives,
       if(positives * negatives > 0,
          (avg(midrank) filter (anomaly = 1) - (positives + 1) / 2) / negatives, null) as roc_auc,
       if(positives * negatives > 0, avg(share) filter (anomaly = 1), null) as average_precision
from ranked
"""

CALIBRATION = f"""
with {_SCORED}
select least(floor(10 * p), 9)::int as bucket, count(*) as samples,
       sum(anomaly)::bigint as anomalies, avg(p) as mean_p, avg(anomaly) as anomaly_rate,
       avg(pow(p - anomaly, 2)) as brier
from scored group by all
"""

RULE_VERSUS_MODEL = f"""
with {_SCORED},
verdicts as (
    select *, 'model' as detector, z > 0 as flagged, temperature > 30 as other from scored
    union all select *, 'rule', temperature > 30, z > 0 from scored),
counts as (
    select coalesce(site, 'unknown') as site, detector, {_CONFUSION_COUNTS},
           count(*) filter (anomaly = 1 and flagged and not other) as only_caught
    from verdicts left join device_registry using (device_id) group by all)
select *, {_safe_divide("2 * tp", "2 * tp + fp + fn")} as f1_score from counts
"""

EDGE_AGREEMENT = f"""
with {DECODED_LOG}, {LATEST_MODEL},
compared as (
    select *, ({Z} > 0)::int as prediction from log, model
    where device_id is not null and {HAS_FINITE_MEASUREMENTS} and sent_prediction in (0, 1))
select device_id, count(*) as messages,
       count(*) filter (sent_prediction = 1 and prediction = 0) as edge_only,
       count(*) filter (sent_prediction = 0 and prediction = 1) as cloud_only,
       avg((sent_prediction = prediction)::int) as agreement,
       max(enqueued_time) filter (sent_prediction != prediction) as last_disagreement
from compared group by all
"""

POPULATION_STABILITY = f"""
with {DECODED_LOG}, {SAMPLES},
measurements as (
    select day, unnest(['temperature', 'humidity']) as feature, unnest([temperature, humidity]) as x
    from (select null::date as day, temperature, humidity from samples
          union all select {utc_day("enqueued_time")}, temperature, humidity from log)),
edges as (
    select feature, [sorted[ceil(k * len(sorted) / 10)::bigint] for k in range(1, 10)] as edges
    from (select feature, list(x order by x) as sorted from measurements where day is null
          group by all)),
binned as (
    select feature, day, len([edge for edge in edges if edge < x]) as own_bin,
           unnest(range(10)) as bin
    from measurements join edges using (feature) where isfinite(x)),
shares as (
    select feature, day, bin, count(*) as readings,
           (count(*) filter (own_bin = bin) + 1) / (count(*) + 10) as share
    from binned group by all)
select feature, a.day as date_enqueued, a.readings,
       sum((a.share - b.share) * ln(a.share / b.share)) as psi
from shares a join shares b using (feature, bin) where a.day is not null and b.day is null
group by all
"""

WATCHLIST = f"""
with {LATEST_MODEL},
days as (
    select {utc_day("enqueued_time")} as date_enqueued, device_id, count(*) as readings,
           count(*) filter ({Z} > 0) as anomalies,
           min(enqueued_time) filter ({Z} > 0) as first_anomaly
    from (select distinct * from telemetry_history), model
    where device_id is not null and {HAS_FINITE_MEASUREMENTS} group by all having anomalies > 0)
select date_enqueued,
       row_number() over (
           partition by date_enqueued order by anomalies desc, readings, device_id)::int as place,
       device_id, display_name, site, readings, anomalies, first_anomaly
from days left join device_registry using (device_id) qualify place <= 10
"""
