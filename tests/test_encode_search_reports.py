"""Encoders round-trip through decoding; search ties and misses; report appends; prompts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake import feeds
from fleetlake.operators import encode, search
from fleetlake.operators.decode import decode_feed

T = dt.datetime(2026, 3, 1, 10, 0, 0, 123456)


def test_clean_envelopes_decode_back(spark):
    rows = [("v1", "D", T, (48.1, 11.5), 12.5, "N", "M", "X", 2020, "EV"),
            ("v2", "D", T, None, None, None, None, None, None, None)]
    records = spark.createDataFrame(rows, feeds.VEHICLE.schema)
    env = encode.encode_records(records, feeds.VEHICLE).select(
        "topic", F.lit(0).alias("partition_id"), F.lit(0).cast("long").alias("log_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.lit(T).alias("log_time"))
    back = sorted(decode_feed(env, feeds.VEHICLE).collect())
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(records.collect())]


def test_fan_out_ids_are_stable_and_decodable(spark):
    readings = spark.createDataFrame(
        [("D", T, 48.1, 11.5, 10.0, 12.0, "cam", 1.5, 40.0, "Fog", "Fire", "Active")],
        "deviceId string, timestamp timestamp, latitude double, longitude double, speed double, gps_speed double, "
        "cameraId string, temperature double, humidity double, weatherCondition string, incidentType string, "
        "incidentStatus string")
    a = sorted(encode.fan_out(readings).collect())
    b = sorted(encode.fan_out(readings).collect())
    assert a == b and len(a) == 5
    env = encode.fan_out(readings).select(
        "topic", F.lit(0).alias("partition_id"), F.lit(0).cast("long").alias("log_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"), F.lit(T).alias("log_time"))
    gps = decode_feed(env.where("topic = 'gps_data'"), feeds.GPS).first()
    assert gps.speed == 12.0 and gps.timestamp == T and gps.deviceId == "D"
    w = decode_feed(env.where("topic = 'weather_data'"), feeds.WEATHER).first()
    assert (w.location.latitude, w.humidity, w.weatherCondition) == (48.1, 40.0, "Fog")


CORPUS = "doc_id long, url string, title string, body string, lang string, source string, fetched_at timestamp"


def test_nearby_vehicles_across_the_antimeridian(spark):
    import json

    from fleetlake.operators.telemetry import incident_nearby_vehicles
    from fleetlake.sources.topic_log import ENVELOPE_SCHEMA

    def msg(i, topic, rid, dev, lat, lon, **extra):
        value = {"id": rid, "deviceId": dev, "timestamp": "2026-03-01T10:00:00", "location": [lat, lon], **extra}
        return (topic, 0, i, rid.encode(), json.dumps(value).encode(), T)

    rows = [
        msg(0, "emergency_data", "e1", "A", 10.0, 179.999, incidentId="i1", incidentType="Fire",
            incidentStatus="Active"),
        msg(1, "vehicle_data", "v1", "B", 10.0, -179.999),     # about 0.2 km away across the antimeridian
        msg(2, "vehicle_data", "v2", "C", 10.02, 179.999),     # about 2.2 km north
        msg(3, "vehicle_data", "v3", "A", 10.0, 179.999),      # the reporting vehicle itself
    ]
    log = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.id: r.nearby_vehicles for r in incident_nearby_vehicles(log).collect()}
    assert got == {"e1": 1}
