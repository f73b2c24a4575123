"""Feed registry: one entry per telemetry topic, shared by producers and consumers.

Each feed lists its landed columns in order with a decoding kind:

- ``string``    a JSON string, kept exactly
- ``number``    any JSON number, as DOUBLE
- ``integer``   a JSON integer, as INT
- ``timestamp`` ISO-8601 text with optional fraction and zone (zone-less is UTC)
- ``location``  a JSON array of exactly two numbers, as STRUCT<latitude, longitude>

Humidity is a decimal number (``number``), and location is typed rather than
kept as text, so neither column is always NULL after decoding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOCATION_TYPE = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

_SPARK_TYPES = {
    "string": T.StringType(),
    "number": T.DoubleType(),
    "integer": T.IntegerType(),
    "timestamp": T.TimestampType(),
    "location": LOCATION_TYPE,
}


@dataclass(frozen=True)
class Feed:
    name: str
    topic: str
    fields: tuple[tuple[str, str], ...]

    @property
    def columns(self) -> list[str]:
        return [f for f, _ in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, _SPARK_TYPES[k]) for f, k in self.fields])

    def kind(self, field: str) -> str:
        return dict(self.fields)[field]


VEHICLE = Feed(
    "vehicle",
    "vehicle_data",
    (
        ("id", "string"),
        ("deviceId", "string"),
        ("timestamp", "timestamp"),
        ("location", "location"),
        ("speed", "number"),
        ("direction", "string"),
        ("make", "string"),
        ("model", "string"),
        ("year", "integer"),
        ("fuelType", "string"),
    ),
)

GPS = Feed(
    "gps",
    "gps_data",
    (
        ("id", "string"),
        ("deviceId", "string"),
        ("timestamp", "timestamp"),
        ("speed", "number"),
        ("direction", "string"),
        ("vehicleType", "string"),
    ),
)

TRAFFIC = Feed(
    "traffic",
    "traffic_data",
    (
        ("id", "string"),
        ("deviceId", "string"),
        ("timestamp", "timestamp"),
        ("cameraId", "string"),
        ("location", "location"),
        ("snapshot", "string"),
    ),
)

WEATHER = Feed(
    "weather",
    "weather_data",
    (
        ("id", "string"),
        ("deviceId", "string"),
        ("timestamp", "timestamp"),
        ("location", "location"),
        ("temperature", "number"),
        ("humidity", "number"),
        ("weatherCondition", "string"),
        ("precipitation", "number"),
        ("windSpeed", "number"),
        ("airQualityIndex", "number"),
    ),
)

EMERGENCY = Feed(
    "emergency",
    "emergency_data",
    (
        ("id", "string"),
        ("deviceId", "string"),
        ("incidentId", "string"),
        ("incidentType", "string"),
        ("timestamp", "timestamp"),
        ("location", "location"),
        ("incidentStatus", "string"),
        ("severity", "string"),
        ("description", "string"),
    ),
)

ALL_FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
BY_TOPIC = {f.topic: f for f in ALL_FEEDS}
TOPICS = [f.topic for f in ALL_FEEDS]

# Fields every feed record carries; used when the topic is not known in advance.
COMMON = Feed("common", "*", (("id", "string"), ("deviceId", "string"), ("timestamp", "timestamp")))


def feed_for(topic: str) -> Feed:
    return BY_TOPIC[topic]
