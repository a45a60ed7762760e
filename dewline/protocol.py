"""Protocol constants shared by devices, their brokers and the hub."""

# System properties of an envelope.
DEVICE_PROPERTY = "iothub-connection-device-id"
MODULE_PROPERTY = "iothub-connection-module-id"
MESSAGE_ID_PROPERTY = "message-id"

# Application property holding the sender's firmware version.
FIRMWARE_PROPERTY = "firmware"

# Heat alert: application property name and threshold in degrees Celsius.
ALERT_PROPERTY = "temperatureAlert"
ALERT_THRESHOLD = 30.0

# Remote commands that start and stop a device's telemetry.
START_COMMAND = "start"
STOP_COMMAND = "stop"

# Timed messages: the device timestamp's date/time separator, correlation ID and output name.
DEVICE_CLOCK_SEPARATOR = "\n"
CORRELATION_ID = "correlation-1234"
TELEMETRY_OUTPUT = "telemetryOutput"

# Edge scoring module: its name, the input it listens on and the output it sends to.
SCORER_MODULE = "classification"
SCORER_INPUT = "telemetryInput"
SCORER_OUTPUT = "upstream_sink"

# Routing: the wildcard for any named output, the hub destination, and the time to live (TTL)
# for messages that a broker cannot forward.
ANY_OUTPUT = "*"
HUB_DESTINATION = "$upstream"
MESSAGE_TTL_SECONDS = 7200

# Anomaly classifier: its registered name and tags, its training columns, and the measurement
# columns that map to those features by position.
MODEL_NAME = "temp_model.pkl"
MODEL_TAGS = {"area": "anomaly", "type": "classification"}
FEATURES = ("ambient_temperature", "ambient_humidity")
LABEL = "anomaly"
MEASUREMENTS = ("temperature", "humidity")

# Number of points on a live chart.
CHART_LENGTH = 10
