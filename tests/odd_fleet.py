"""Generate a small fleet dataset with many ties, boundary values, duplicates and corrupt records.

All data is synthetic, including the malformed bodies. The data is skewed so that one device sends
a third of the rows, and timestamps are coarse-grained so that exact boundaries are hit often.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from dewline.protocol import DEVICE_PROPERTY, FEATURES, MODEL_NAME
from tests.builders import at, write_tables

DEVICES = ["gateway"] * 4 + ["a", "A", "b", "c", "", "é", "￮", "😀"]
REGISTRY = [
    ("gateway", "Hall", "north", 60),
    ("a", None, "north", None),
    ("A", "Hall", "north", -210),
    ("b", "乾燥室", "north", 0),
    ("c", "", "unknown", 345),
    ("", "Blank", "north", 0),
    ("é", "Loft", None, 840),
    ("mute", "Cellar", "south", 60),
]
ROUTES = [
    ("readings", "sensor", "*", "classification", "telemetryInput"),
    ("readings_again", "sensor", "out", "classification", "telemetryInput"),
    ("Wrong_case", "sensor", "spare", "classification", "TelemetryInput"),
    ("no_input", "probe", "out", "classification", None),
    ("scores", "classification", "upstream_sink", "$upstream", None),
    ("all_scores", "classification", "*", "$upstream", None),
    ("loop", "classification", "upstream_sink", "classification", "telemetryInput"),
    ("direct", "probe", "spare", "$upstream", None),
    ("elsewhere", "probe", "*", "a/b é", "in"),
    ("nameless", "probe", "out", "", "in"),
    ("unused", "nobody", "*", "$upstream", None),
]
MODELS = [
    (MODEL_NAME, 2, at(-3000), None, None, FEATURES, [0.25, 0.03125], -9.0),
    (MODEL_NAME, 9, at(600), "", None, FEATURES, [0.3, -1e-05], -9.25),
    (MODEL_NAME, 3, at(900), "registered late", None, FEATURES, [-1.0, 0.5], 2.0),
    (MODEL_NAME, 10, at(172801), None, [("a", None)], FEATURES, [0.5, 0.0625], -18.0),
    (MODEL_NAME.upper(), 99, at(0), None, None, FEATURES, [40.0, 1.0], -900.0),
]

_TEMPERATURES = [21.5, 22.0, 29.99, 30.0, 30.01, 31.0, 35.5] * 4 + [
    -40.0,
    85.0,
    0.0,
    1e6,
]
_HUMIDITIES = [40.0, 48.0, 48.0, 55.25] * 4 + [255.0, -1.0]
_NOT_FINITE = [None, nan, inf, -inf]
_EDGE_CASE_VALUES = [
    *_NOT_FINITE,
    "21.5",
    "NaN",
    "",
    True,
    [1],
    {"temperature": 1},
    1.5,
    2**31,
    2**63,
    -1,
]
_EDGE_CASE_TIMESTAMPS = [
    "2024-2-9 3:4:5",
    "2024-02-28\r\n\t01:00:00",
    "1970-01-01\n00:00:07",
    "0001-01-01\n00:00:00",
    "9999-12-31\n23:59:59",
    "2024-02-30\n00:00:00",
    "2024-02-28T01:00:00",
    "2024-02-28\n24:00:00",
    "2024-02-28\n01:00:00\n",
    "2024-02-28",
]
_MALFORMED_BODIES = [
    None,
    b"",
    b" ",
    b"null",
    b"42",
    b"{}",
    b'[{"temperature": 31, "humidity": 2}]',
    b'{"temperature": 31, "humidity": 2',
    b'{"temperature": 31, "humidity": 2} and more',
    b'{"temperature": 31, "humidity": 2, "note": "\xff"}',
    b"\x1f\x8b\x00",
]


def write(output_dir: Path, seed: int = 0) -> str:
    """Generate the fleet tables and write them to `output_dir`."""
    generator = _RandomRowGenerator(seed)
    return write_tables(
        output_dir,
        device_registry=REGISTRY,
        edge_routes=ROUTES,
        model_versions=MODELS,
        hub_messages=generator.hub_messages(),
        telemetry_history=generator.telemetry_history(),
        edge_messages=[generator.edge_message(i) for i in range(300)],
        sensor_reads=generator.with_repeats(
            [generator.sensor_read(i) for i in range(400)]
        ),
        device_commands=generator.with_repeats(
            [generator.command(i) for i in range(200)]
        ),
        labeled_readings=[generator.labeled_reading(i) for i in range(400)],
        consumer_positions=generator.with_repeats(
            [generator.position() for _ in range(12)]
        ),
        viewer_selections=generator.with_repeats(
            [generator.selection(i) for i in range(60)]
        ),
    )


class _RandomRowGenerator(Random):
    def rarely(self, default, edge_cases: list, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def with_repeats(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 4)
        )
        return self.sample(rows, len(rows))

    def device(self) -> str:
        return self.choice(DEVICES)

    def device_or_none(self) -> str | None:
        return self.rarely(self.device(), [None])

    def time(self) -> datetime:
        """Return a timestamp near midnight or 02:00, with occasional microsecond jitter."""
        base_seconds = self.choice([0, 0, 7200, 86400, 172800])
        jitter = timedelta(microseconds=self.rarely(0, [-1, 1, 500], 0.2))
        return at(base_seconds + 60 * self.randint(-12, 18)) + jitter

    def climate(self) -> tuple[float | None, float | None]:
        return (
            self.rarely(self.choice(_TEMPERATURES), _NOT_FINITE),
            self.rarely(self.choice(_HUMIDITIES), _NOT_FINITE),
        )

    def body(self, time: datetime) -> bytes | None:
        device_time = time + timedelta(
            seconds=self.choice([0, 0, -60, -61, 3600, -7200])
        )
        timestamp_str = self.rarely(
            device_time.strftime("%Y-%m-%d\n%H:%M:%S"), _EDGE_CASE_TIMESTAMPS
        )
        fields = self.choice(
            [
                {"messageId": self.randint(0, 5), "deviceId": self.device()},
                {"messageCount": self.randint(0, 5), "timestamp": timestamp_str},
                {
                    "timestamp": timestamp_str,
                    "prediction": self.randint(0, 2),
                    "probability": 0.75,
                },
            ]
        )
        fields["temperature"], fields["humidity"] = self.climate()
        fuzzed_fields = {
            self.rarely(name, [name.upper()], 0.03): self.rarely(
                value, _EDGE_CASE_VALUES, 0.05
            )
            for name, value in fields.items()
        }
        text = json.dumps(
            fuzzed_fields,
            indent=self.rarely(None, [1]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.rarely(text.encode(), _MALFORMED_BODIES)

    def hub_messages(self) -> list[tuple]:
        messages = []
        for message_id in range(600):
            time = self.time()
            alert_flag = self.choice(["true", "false", "false", "TRUE", None])
            app_properties = [
                ("temperatureAlert", alert_flag),
                ("firmware", self.choice(["1.0", "1.1"])),
            ]
            system_properties = [
                ("message-id", self.rarely(str(message_id), [None])),
                (DEVICE_PROPERTY, self.device()),
            ]
            properties = (
                self.rarely(entries, [None, []])
                for entries in (app_properties, system_properties)
            )
            messages.append((time, self.body(time), *properties))
        duplicates = self.choices(messages, k=100) + [messages[0]] * 150
        messages += [(self.time(), *content) for _, *content in duplicates]
        messages.sort(
            key=lambda message: message[0] + timedelta(seconds=self.randint(0, 200))
        )
        rows = [
            (
                3 * i,
                self.randint(0, 2 + i // 700),
                time,
                self.rarely("key", [None]),
                *content,
            )
            for i, (time, *content) in enumerate(messages)
        ]
        return self.sample(rows, len(rows))

    def telemetry_history(self) -> list[tuple]:
        rows = [
            (
                self.device_or_none(),
                self.time(),
                self.choice([1, 2, None]),
                *self.climate(),
            )
            for _ in range(800)
        ]
        for device, num_readings in [
            ("gateway", 150),
            ("a", 20),
            ("b", 19),
            ("stuck", 40),
        ]:
            rows += [
                (device, at(30000 + 7 * i), i, 25.0, 50.0) for i in range(num_readings)
            ]
        rows += [("once", at(5), None, 20.0 + i, 50.0) for i in range(3)]
        rows += [
            ("brief", at(1e-3 * i), None, 20.0 + i * i, 50.0 - i) for i in range(3)
        ]
        return self.with_repeats([("gateway", at(60), 7, 31.0, 40.0), *rows])

    def edge_message(self, entry_id: int) -> tuple:
        sent_at = self.time()
        delay_seconds = self.choice(
            [0, 0.0015, -0.0015, 60, 300, 7200, 7200.000001, None]
        )
        return (
            entry_id,
            self.device(),
            self.choice(["sensor", "sensor", "Sensor", "probe", "classification"]),
            self.choice(["out", "out", "spare", "upstream_sink", "*", "", None]),
            sent_at,
            (
                None
                if delay_seconds is None
                else sent_at + timedelta(seconds=delay_seconds)
            ),
            self.choice(["m1", "m2", None]),
            None,
            self.body(sent_at),
        )

    def sensor_read(self, read_id: int) -> tuple:
        error = self.rarely(
            None, ["", "timeout", "timeout\nagain", "Timeout\r\n", "\nlate"], 0.4
        )
        producer = self.choice(["basic", "timed"])
        return read_id, self.device(), producer, self.time(), *self.climate(), error

    def command(self, command_id: int) -> tuple:
        command = self.rarely(
            self.choice(["start", "stop"]), ["STOP", "stop ", None, "reboot"]
        )
        return command_id, self.device(), self.time(), command, None

    def labeled_reading(self, sample_id: int) -> tuple:
        temperature, humidity = self.climate()
        anomaly = int(self.random() < (0.6 if (temperature or 0) > 30 else 0.15))
        return (
            sample_id,
            self.device_or_none(),
            self.rarely(self.time(), [None]),
            temperature,
            humidity,
            self.rarely(self.gauss(60, 5), _NOT_FINITE),
            self.rarely(self.gauss(6, 1), _NOT_FINITE),
            self.rarely(anomaly, [None, -1, 2]),
        )

    def position(self) -> tuple:
        consumer_group = self.choice(["ingest", "Ingest", "archive"])
        offset = self.choice([-1, 300, 301, 1500, 10**9])
        return (
            consumer_group,
            self.choice([0, 0, 0, 1, 7]),
            offset,
            at(self.randint(0, 1)),
        )

    def selection(self, selection_id: int) -> tuple:
        return (
            selection_id,
            self.choice([0] * 5 + list(range(12))),
            self.device(),
            self.time(),
        )
