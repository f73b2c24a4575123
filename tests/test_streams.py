"""Streaming guarantees on a small hand-built log: late rows land, restarts add
nothing twice, late copies never add a row, and one failing feed stops the rest."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from fleetlake import feeds
from fleetlake.operators.decode import first_copies
from fleetlake.plans import feed_jobs, streaming_jobs
from fleetlake.sources.topic_log import ENVELOPE_SCHEMA, FileLog
from fleetlake.streaming import ingest as ing
from fleetlake.streaming import stateful

T = dt.datetime(2026, 3, 1, 10, 0, 0)


def _msg(offset, rid, device, ts, topic="vehicle_data", log_time=None, **extra):
    value = json.dumps({"id": rid, "deviceId": device, "timestamp": ts.isoformat(), "speed": 10.0} | extra)
    return (topic, 0, offset, rid.encode(), value.encode(), log_time or ts + dt.timedelta(seconds=1))


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_rows_land_and_restart_adds_only_new(spark, tmp_path):
    logdir, lake = str(tmp_path / "log"), ing.Lake(str(tmp_path / "lake"))
    source = FileLog(f"{logdir}/*")
    _write(spark, logdir, "a", [_msg(0, "r1", "D", T)])
    ing.run_bounded(spark, source, lake, (feeds.VEHICLE,))
    _write(spark, logdir, "b", [_msg(1, "r2", "D", T + dt.timedelta(minutes=10))])
    ing.run_bounded(spark, source, lake, (feeds.VEHICLE,))
    # far behind the watermark, and a repeat of the previous message
    _write(spark, logdir, "c", [_msg(2, "r3", "D", T - dt.timedelta(hours=1)),
                                _msg(3, "r2", "D", T + dt.timedelta(minutes=10))])
    ing.run_bounded(spark, source, lake, (feeds.VEHICLE,))
    ing.run_bounded(spark, source, lake, (feeds.VEHICLE,))
    landed = sorted(r.id for r in ing.read_landed(spark, lake, feeds.VEHICLE).collect())
    assert landed == ["r1", "r2", "r2", "r3"]


def test_the_earliest_copy_counts_whenever_it_is_read(spark, tmp_path):
    logdir = str(tmp_path / "log")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    source = FileLog(f"{logdir}/*")

    def run():
        updates = first_copies(source.stream(spark), feeds.VEHICLE)
        ing.await_all([stateful.upsert_stream(updates, table, ckpt, ing.BOUNDED)])
        return stateful.current_state(spark, table, ["id"])

    later = _msg(5, "r1", "OTHER", T, log_time=T + dt.timedelta(hours=5))
    _write(spark, logdir, "a", [later, _msg(1, "r2", "D", T)])
    assert {(r.id, r.deviceId, r.copies) for r in run().collect()} == {("r1", "OTHER", 1), ("r2", "D", 1)}
    _write(spark, logdir, "b", [_msg(0, "r1", "D", T + dt.timedelta(minutes=1), speed=50.0)])
    records = run()
    assert {(r.id, r.deviceId, r.copies) for r in records.collect()} == {("r1", "D", 2), ("r2", "D", 1)}
    assert [(r.deviceId, r.speed, r.readings) for r in stateful.device_state(records).collect()] == [("D", 50.0, 2)]
    assert [(r.readings, r.max_speed) for r in stateful.device_window_stats(records).collect()] == [(2, 50.0)]


def test_sql_over_distinct_records_takes_the_earliest_copy(spark, tmp_path):
    weather = json.dumps({"id": "w", "deviceId": "D", "timestamp": T.isoformat(), "weatherCondition": "Rain"})
    rows = [
        _msg(1, "v", "D", T, log_time=T + dt.timedelta(hours=1)),
        _msg(0, "v", "D", T, speed=50.0),
        ("weather_data", 0, 0, b"w", weather.encode(), T),
    ]
    pq.write_table(spark.createDataFrame(rows, ENVELOPE_SCHEMA).toArrow(), tmp_path / "feed_log.parquet")
    result = feed_jobs.sql_speed_by_weather(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in result] == [("Rain", 1, 50.0, 50.0)]


def test_failing_feed_stops_the_others(spark, tmp_path):
    logdir, lake = str(tmp_path / "log"), ing.Lake(str(tmp_path / "lake"))
    _write(spark, logdir, "a", [_msg(0, "r1", "D", T), _msg(0, "g1", "D", T, topic="gps_data")])
    (tmp_path / "lake" / "data").mkdir(parents=True)
    (tmp_path / "lake" / "data" / "gps_data").write_text("not a folder")
    with pytest.raises(Exception):
        ing.ingest_all(spark, FileLog(f"{logdir}/*"), lake, (feeds.VEHICLE, feeds.GPS),
                       trigger={"processingTime": "1 second"})
    assert not any(q.isActive for q in spark.streams.active)


def test_feeds_without_input_report_zeros(spark, tmp_path):
    from fleetlake.plans.feed_jobs import landed_counts

    logdir, lake = str(tmp_path / "log"), ing.Lake(str(tmp_path / "lake"))
    _write(spark, logdir, "a", [_msg(0, "r1", "D", T)])
    ing.run_bounded(spark, FileLog(f"{logdir}/*"), lake)
    counts = {r.feed: (r.rows_landed, r.null_records) for r in landed_counts(spark, lake).collect()}
    assert counts == {"vehicle_data": (1, 0), "gps_data": (0, 0), "traffic_data": (0, 0),
                      "weather_data": (0, 0), "emergency_data": (0, 0)}


def test_question_stream_goes_on_after_a_restart(spark, tmp_path):
    corpus = spark.createDataFrame([(1, "Red brick", "a wall"), (2, "Blue door", None)], "doc_id long, title string, body string")
    asked = str(tmp_path / "asked")
    schema = "question_id long, query string"

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{asked}/*")
        ing.await_all([streaming_jobs.answer_stream(stream, corpus, str(tmp_path / "answers"), ing.BOUNDED)])
        return sorted((r.question_id, r.doc_id) for r in spark.read.parquet(str(tmp_path / "answers/results")).collect())

    spark.createDataFrame([(1, "brick wall")], schema).coalesce(1).write.parquet(f"{asked}/a")
    assert run() == [(1, 1)]
    spark.createDataFrame([(2, "door")], schema).coalesce(1).write.parquet(f"{asked}/b")
    assert run() == [(1, 1), (2, 2)]
