"""Shared SQL fragments for the plans' DuckDB reference queries.

They are written for clarity and share no code with the Spark jobs. The CTE constants each hold
one or more entries of a WITH clause.
"""


def utc_day(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})::date"


def utc_hour(timestamp: str) -> str:
    return f"hour(timezone('UTC', {timestamp}))::int"


def floor_timestamp(timestamp: str, seconds: int) -> str:
    return (
        f"to_timestamp(floor(epoch_us({timestamp}) // 1000000 / {seconds}) * {seconds})"
    )


def _extract_json_field(name: str, json_types: str, sql_type: str) -> str:
    return (
        f"case when json_type(fields, '$.{name}') in ({json_types}) "
        f"then try_cast(fields ->> '$.{name}' as {sql_type}) end"
    )


def _parse_bodies(table: str) -> str:
    integer_types = "'BIGINT', 'UBIGINT'"
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    string_types = "'VARCHAR'"
    return f"""
        select *, case when regexp_full_match(
                      device_clock, '\\d{{4}}-\\d\\d?-\\d\\d?[[:space:]]+\\d\\d?:\\d\\d?:\\d\\d?')
                      and device_clock not like '0000%'
                  then try_strptime(
                      regexp_replace(device_clock, '[[:space:]]+', ' '), '%Y-%m-%d %H:%M:%S')
                  end as device_time
        from (
            select *,
                   {_extract_json_field("messageId", integer_types, "int")} as messageId,
                   {_extract_json_field("messageCount", integer_types, "bigint")} as message_count,
                   {_extract_json_field("prediction", integer_types, "int")} as sent_prediction,
                   {_extract_json_field("temperature", numeric_types, "double")} as temperature,
                   {_extract_json_field("humidity", numeric_types, "double")} as humidity,
                   {_extract_json_field("probability", numeric_types, "double")} as sent_probability,
                   {_extract_json_field("deviceId", string_types, "varchar")} as body_device_id,
                   {_extract_json_field("timestamp", string_types, "varchar")} as device_clock
            from (
                select *, if(json_type(if(json_valid(text), text, null)) = 'OBJECT', text, null)
                          as fields
                from (select *, try(decode(body)) as text from {table})))"""


IS_HEAT_ALERT = "coalesce(temperature > 30 and not isnan(temperature), false)"
HAS_FINITE_MEASUREMENTS = "isfinite(temperature) and isfinite(humidity)"
ARRIVAL_ORDER = "enqueued_time, partition_id, log_offset"
NEWEST_FIRST = "enqueued_time desc, partition_id desc, log_offset desc"
PARTITION = f"{utc_day('enqueued_time')} as date_enqueued, {utc_hour('enqueued_time')} as hour_enqueued"
Z = "(coefficients[1] * temperature + coefficients[2] * humidity + intercept)"

DECODED_LOG = f"""log as (
    select *, system_properties['iothub-connection-device-id'] as device_id
    from ({_parse_bodies("hub_messages")}))"""

CHART_POINTS = f"""{DECODED_LOG},
chart as (
    from log
    where device_time is not null
      and json_exists(fields, '$.temperature') and json_exists(fields, '$.humidity'))"""

DELIVERIES = f"""entries as (
    select *, coalesce({HAS_FINITE_MEASUREMENTS} and json_exists(fields, '$.timestamp'), false) as scorable
    from ({_parse_bodies("edge_messages")})),
deliveries as (
    select e.*, route_name, destination, input_name,
           coalesce(destination = 'classification' and input_name = 'telemetryInput', false)
           as accepted
    from entries e join edge_routes r
      on e.module_name = r.module_name and e.output_name is not null
     and (r.output_name = '*' or r.output_name = e.output_name))"""

LATEST_MODEL = """model as (
    from model_versions where model_name = 'temp_model.pkl' order by model_version desc limit 1)"""

SAMPLES = f"""samples as (
    select *, ambient_temperature as temperature, ambient_humidity as humidity
    from labeled_readings where {HAS_FINITE_MEASUREMENTS} and anomaly in (0, 1))"""

TEMPERATURE_POINTS = """points as (
    select device_id, enqueued_time, max(temperature) as temperature
    from telemetry_history where device_id is not null and isfinite(temperature)
    group by all)"""

READS_WITH_COMMAND_STATE = """gated as (
    select r.*, c.command_id, c.command is distinct from 'stop' as enabled
    from (select distinct * from sensor_reads) r
    asof left join (
        select device_id, enqueued_time, max(command_id) as command_id,
               arg_max(command, command_id) as command
        from device_commands where command in ('start', 'stop') group by all) c
      on r.device_id = c.device_id and r.read_time >= c.enqueued_time)"""
