"""Jobs over tables stored as folders of several files return what they return over single files."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlake.plans import feed_jobs, streaming_jobs

T = dt.datetime(2026, 3, 1, 10, 0, 0, tzinfo=dt.UTC)
FIELDS = {
    "vehicle_data": {"speed": 10.0, "location": [52.1, 4.2], "make": "M", "model": "N", "year": 2020, "fuelType": "Hybrid"},
    "gps_data": {"speed": 11.0, "direction": "North", "vehicleType": "private"},
    "traffic_data": {"cameraId": "C1", "location": [52.1, 4.2], "snapshot": "s"},
    "weather_data": {"location": [52.1, 4.2], "temperature": 9.5, "weatherCondition": "Rain", "precipitation": 1.0,
                     "windSpeed": 3.0, "humidity": 80, "airQualityIndex": 40.0},
    "emergency_data": {"incidentId": "I1", "incidentType": "Fire", "incidentStatus": "Active", "severity": "High",
                       "location": [52.1, 4.2], "description": "made up for this test"},
}


def _tables() -> dict[str, pa.Table]:
    log, questions, corpus = [], [], []
    for tick in range(4):
        at = T + dt.timedelta(minutes=tick)
        for topic, fields in FIELDS.items():
            record = {"id": f"{topic}{tick}", "deviceId": f"D{tick % 2}", "timestamp": at.replace(tzinfo=None).isoformat()}
            log.append({"topic": topic, "partition_id": 0, "log_offset": tick, "msg_key": record["id"].encode(),
                        "msg_value": json.dumps(record | fields).encode(), "log_time": at + dt.timedelta(seconds=1)})
        questions.append({"question_id": tick, "query": f"word{tick} common", "asked_at": at, "asked_by": "someone"})
        corpus.append({"doc_id": tick, "title": f"word{tick}", "body": "common text", "url": f"u{tick}"})
    log_schema = pa.schema([("topic", pa.string()), ("partition_id", pa.int32()), ("log_offset", pa.int64()),
                            ("msg_key", pa.binary()), ("msg_value", pa.binary()), ("log_time", pa.timestamp("us", "UTC"))])
    return {"feed_log": pa.Table.from_pylist(log, log_schema), "research_questions": pa.Table.from_pylist(questions),
            "corpus_docs": pa.Table.from_pylist(corpus)}


@pytest.fixture(scope="module")
def layouts(tmp_path_factory):
    """The same tables as single files and as folders of two files."""
    files, folders = tmp_path_factory.mktemp("files"), tmp_path_factory.mktemp("folders")
    for name, table in _tables().items():
        pq.write_table(table, files / f"{name}.parquet")
        (folders / f"{name}.parquet").mkdir()
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), folders / f"{name}.parquet" / "part-0.parquet")
        pq.write_table(table.slice(half), folders / f"{name}.parquet" / "part-1.parquet")
    return str(files), str(folders)


@pytest.mark.parametrize(
    "job",
    [
        feed_jobs.catalog_crawl,
        feed_jobs.ingest_vehicle,
        streaming_jobs.warehouse_load,
        streaming_jobs.device_state_upsert,
        streaming_jobs.incident_current_status,
        streaming_jobs.device_sessions,
        streaming_jobs.incident_window_counts,
        streaming_jobs.device_window_stats,
        streaming_jobs.reading_fan_out,
        streaming_jobs.republish_clean_feeds,
        streaming_jobs.speed_consistency_check,
        feed_jobs.sql_active_incidents,
        feed_jobs.sql_speed_by_weather,
        feed_jobs.sql_latest_position,
        streaming_jobs.research_stream,
        feed_jobs.sql_vehicle_summary,
        feed_jobs.sql_weather_daily,
        streaming_jobs.stream_dedup_by_id,
        streaming_jobs.weather_window_stats,
    ],
    ids=lambda job: job.__name__,
)
def test_tables_in_folders_are_read_whole(spark, layouts, job):
    one_file, folder = (sorted(map(str, job(spark, data).collect())) for data in layouts)
    assert folder and folder == one_file
