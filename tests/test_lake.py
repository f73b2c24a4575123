"""Catalog crawl refreshes and skips checkpoints; the warehouse load replaces its contents."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from fleetlake import feeds
from fleetlake.plans import catalog, day_tables
from fleetlake.sources.topic_log import ENVELOPE_SCHEMA, FileLog
from fleetlake.streaming import ingest as ing

T = dt.datetime(2026, 3, 1, 10, 0, 0)


def _write(spark, folder, name, ids):
    rows = [("vehicle_data", 0, i, r.encode(),
             json.dumps({"id": r, "deviceId": "D", "timestamp": T.isoformat(), "location": [48.0, 11.0]}).encode(),
             T) for i, r in enumerate(ids)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_crawl_registers_feeds_and_sees_new_rows(spark, tmp_path):
    logdir, lake = str(tmp_path / "log"), ing.Lake(str(tmp_path / "lake"))
    source = FileLog(f"{logdir}/*")
    _write(spark, logdir, "a", ["r1", "r2"])
    ing.run_bounded(spark, source, lake, (feeds.VEHICLE,))
    db = f"t_{uuid.uuid4().hex[:8]}"
    first = sorted(catalog.crawl(spark, lake, db).collect())
    assert {r.table_name for r in first} == {"vehicle_data"}
    assert [r.column_name for r in sorted(first, key=lambda r: r.ordinal)] == feeds.VEHICLE.columns
    assert spark.table(f"{db}.vehicle_data").count() == 2
    _write(spark, logdir, "b", ["r3"])
    ing.run_bounded(spark, source, lake, (feeds.VEHICLE,))
    assert spark.table(f"{db}.vehicle_data").count() == 3
    assert sorted(catalog.crawl(spark, lake, db).collect()) == first


def _log(spark, records):
    rows = [
        ("gps_data", 0, at, r[0].encode(), json.dumps({"id": r[0], "deviceId": "D", "timestamp": r[1]}).encode(), T + dt.timedelta(minutes=at))
        for at, r in enumerate(records)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_day_tables_take_late_records_and_repeated_loads(spark, tmp_path):
    lake, database = ing.Lake(str(tmp_path)), f"t_{uuid.uuid4().hex[:8]}"
    first = _log(spark, [("a", "2026-03-01T10:00:00"), ("b", "2026-03-02T10:00:00"), ("b", "2026-03-03T10:00:00"), ("c", None)])
    second = _log(spark, [("d", "2026-03-01T23:59:59"), ("b", "2026-03-04T10:00:00"), ("e", None)])

    def load(part, name):
        day_tables.load_day_tables(part, lake, database, name, (feeds.GPS,))
        files = {(f.parent.name, f.name) for f in tmp_path.rglob("*.parquet")}
        held = spark.sql(f"SELECT id, cast(day AS string), load_name FROM {database}.gps_data").collect()
        return files, sorted(map(tuple, held))

    files, held = load(first, "one")
    assert held == [("a", "2026-03-01", "one"), ("b", "2026-03-02", "one"), ("c", None, "one")]
    more_files, more = load(second, "two")
    assert more == sorted([*held, ("d", "2026-03-01", "two"), ("e", None, "two")], key=lambda r: r[0])
    assert files < more_files and "day=2026-03-02" not in {day for day, _ in more_files - files}
    assert load(first, "one") == load(second, "two") == (more_files, more)
    summary = day_tables.day_summary(spark, database, "two", (feeds.GPS,)).collect()
    assert {(str(r.day), r.records, r.devices, r.added) for r in summary} == {
        ("2026-03-01", 2, 1, 1), ("2026-03-02", 1, 1, 0), ("None", 2, 1, 1),
    }
