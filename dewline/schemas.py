"""Schemas for the fleet's tables and the JSON message bodies that devices send."""

ENVELOPE_SCHEMA = (
    "log_offset bigint, partition_id bigint, enqueued_time timestamp, partition_key string, "
    "body binary, app_properties map<string,string>, system_properties map<string,string>"
)

# Envelope schema used by the hub's Spark connector.
CONNECTOR_EVENT_SCHEMA = (
    "offset string, partition string, enqueuedTime timestamp, partitionKey string, body binary, "
    "properties map<string,string>, systemProperties map<string,string>"
)

# Unique key of a message in the log, and the sort key that defines arrival order.
LOG_POSITION = ("partition_id", "log_offset")
ARRIVAL_ORDER = ("enqueued_time", *LOG_POSITION)

MODEL_SCHEMA = (
    "model_name string, model_version bigint, registered_time timestamp, description string, "
    "model_tags map<string,string>, features array<string>, coefficients array<double>, "
    "intercept double"
)

TABLE_SCHEMAS = {
    "hub_messages": ENVELOPE_SCHEMA,
    "telemetry_history": (
        "device_id string, enqueued_time timestamp, message_no int, temperature double, "
        "humidity double"
    ),
    "edge_messages": (
        "entry_id bigint, device_id string, module_name string, output_name string, "
        "sent_time timestamp, uplink_time timestamp, message_id string, correlation_id string, "
        "body binary"
    ),
    "edge_routes": (
        "route_name string, module_name string, output_name string, destination string, "
        "input_name string"
    ),
    "sensor_reads": (
        "read_id bigint, device_id string, producer string, read_time timestamp, "
        "temperature double, humidity double, error_text string"
    ),
    "device_commands": (
        "command_id bigint, device_id string, enqueued_time timestamp, command string, "
        "payload string"
    ),
    "device_registry": "device_id string, display_name string, site string, utc_offset_minutes int",
    "labeled_readings": (
        "sample_id bigint, device_id string, recorded_time timestamp, ambient_temperature double, "
        "ambient_humidity double, machine_temperature double, machine_pressure double, anomaly int"
    ),
    "model_versions": MODEL_SCHEMA,
    "consumer_positions": (
        "consumer_group string, partition_id bigint, start_offset bigint, saved_time timestamp"
    ),
    "viewer_selections": (
        "selection_id bigint, viewer_id bigint, device_id string, selected_time timestamp"
    ),
}

# Body schemas map each top-level JSON field to its type, in serialization order.
READING_BODY_SCHEMA = {"temperature": "double", "humidity": "double"}
INGESTED_BODY_SCHEMA = {"messageId": "int", **READING_BODY_SCHEMA}

BODY_SCHEMAS = {
    "basic": {"messageId": "int", "deviceId": "string", **READING_BODY_SCHEMA},
    "timed": {
        "messageCount": "bigint",
        "humidity": "double",
        "temperature": "double",
        "timestamp": "string",
    },
    "scored": {
        "timestamp": "string",
        **READING_BODY_SCHEMA,
        "prediction": "int",
        "probability": "double",
    },
}
