"""Strict decoding of hand-built payloads, including malformed ones."""

from __future__ import annotations

import datetime as dt

from fleetlake import feeds
from fleetlake.operators.decode import decode_common, decode_feed, parse_locations
from fleetlake.sources.topic_log import ENVELOPE_SCHEMA


def _log(spark, payloads, topic="vehicle_data"):
    rows = [
        (topic, 0, i, None if p is None else f"k{i}".encode(), None if p is None else p.encode(),
         dt.datetime(2026, 3, 1, 0, 0, i))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_field_types_are_strict(spark):
    payloads = [
        '{"id": "a", "deviceId": "D", "speed": 12, "year": 2025, "timestamp": "2026-03-03T22:47:37"}',
        '{"id": 5, "deviceId": "D", "speed": "12.5", "year": 55.7, "timestamp": "2026-03-03T22:47:37.123456Z"}',
        '{"id": "c", "deviceid": "D", "speed": 1.5, "year": 55.0, "timestamp": "2026-03-03T23:47:37+01:00", "fw": "1"}',
        '{"id": "d", "timestamp": "03/03/2026"}',
    ]
    rows = decode_feed(_log(spark, payloads), feeds.VEHICLE).collect()
    assert (rows[0].id, rows[0].speed, rows[0].year) == ("a", 12.0, 2025)
    assert rows[0].timestamp == dt.datetime(2026, 3, 3, 22, 47, 37)
    assert (rows[1].id, rows[1].speed, rows[1].year) == (None, None, None)
    assert rows[1].deviceId == "D"
    assert rows[1].timestamp == dt.datetime(2026, 3, 3, 22, 47, 37, 123456)
    assert rows[2].deviceId is None and rows[2].speed == 1.5 and rows[2].year is None
    assert rows[2].timestamp == dt.datetime(2026, 3, 3, 22, 47, 37)
    assert rows[3].timestamp is None


def test_bad_payloads_give_null_rows_and_quarantine(spark):
    payloads = ["{bad", "[1]", "null", "", None, '"text"', '{"id": "ok"}', '{"id": "x", "deviceId": [1]}']
    rows = decode_common(_log(spark, payloads)).orderBy("log_offset").collect()
    corrupt = [r.corrupt for r in rows]
    assert corrupt == [True, True, True, False, False, True, False, False]
    assert [r.corrupt_text for r in rows[:3]] == ["{bad", "[1]", "null"]
    assert rows[3].corrupt_text is None and rows[4].corrupt_text is None
    assert all(r.id is None for r in rows[:6])
    assert rows[6].id == "ok" and rows[7].id == "x" and rows[7].deviceId is None


def test_locations_need_exactly_two_numbers(spark):
    payloads = [
        '{"location": [48.1, 11.5]}', '{"location": [48, 11]}', '{"location": []}', '{"location": [1]}',
        '{"location": [1, 2, 3]}', '{"location": null}', '{}', '{"location": "48.1,11.5"}',
        '{"location": ["48.1", 11.5]}', "not json",
    ]
    rows = parse_locations(_log(spark, payloads)).orderBy("log_offset").collect()
    assert len(rows) == 9
    assert (rows[0].latitude, rows[0].longitude) == (48.1, 11.5)
    assert (rows[1].latitude, rows[1].longitude) == (48.0, 11.0)
    assert all(r.latitude is None and r.longitude is None for r in rows[2:])


def test_emergency_keeps_the_text_none(spark):
    payload = '{"id": "e", "incidentType": "None", "humidity": 55.3}'
    row = decode_feed(_log(spark, [payload], "emergency_data"), feeds.EMERGENCY).first()
    assert row.incidentType == "None"
    w = decode_feed(_log(spark, [payload], "weather_data"), feeds.WEATHER).first()
    assert w.humidity == 55.3
