"""Exact percentiles against sorting, and trip arrival edge cases on hand-built trips."""

from __future__ import annotations

import datetime as dt
import math
import random

from fleetlake.functions.percentiles import nearest_rank
from fleetlake.operators import trips


def _nearest(values, q):
    v = sorted(values)
    return v[max(1, math.ceil(q * len(v))) - 1]


def test_nearest_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [("a", rng.randint(-5000, 50000)) for _ in range(500)] + [("b", 3), ("b", 1), ("b", 2)]
    rows += [("c", 10)] * 7
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, coarse=1000).collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g]
        assert got[g].n == len(vals)
        assert got[g].p50 == _nearest(vals, 0.5)
        assert got[g].p95 == _nearest(vals, 0.95)


PLAN = "trip_id long, device_id string, origin_lat_e6 long, origin_lon_e6 long, dest_lat_e6 long, " \
       "dest_lon_e6 long, planned_steps int, depart_at timestamp, created_at timestamp"
STEPS = "trip_id long, device_id string, seq int, gap_s int, dlat_e6 int, dlon_e6 int, uploaded_at timestamp"
T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def _plans(spark):
    return spark.createDataFrame([
        (1, "A", 0, 0, 100, -100, 2, T0, T0),     # arrives exactly on the destination at seq 2
        (2, "B", 0, 0, 100, -100, 2, T0, T0),     # passes one axis only, never arrives
        (3, "C", 0, 0, 10, 10, 1, T0, T0),        # arrives on its first step
        (4, "D", 0, 0, None, None, 1, T0, T0),    # open trip: never arrives
        (5, "E", 0, 0, 0, 50, 3, T0, T0),         # latitude axis has origin == destination
    ], PLAN)


def _steps(spark):
    u = T0 + dt.timedelta(hours=1)
    return spark.createDataFrame([
        (1, "A", 1, 30, 50, -50, u), (1, "A", 2, None, 50, -50, u), (1, "A", 3, 40, -60, 60, u),
        (1, "A", 2, 99, 0, 0, u + dt.timedelta(minutes=5)),               # later re-upload is ignored
        (2, "B", 1, 30, 200, 0, u), (2, "B", 3, 30, 0, 0, u),             # hole at seq 2
        (3, "C", 1, 30, 10, 10, u), (3, "C", 2, 30, 1, 1, u),
        (4, "D", 1, 30, 5, 5, u),
        (5, "E", 1, 30, 0, 25, u), (5, "E", 2, 30, 3, 25, u),
        (9, "Z", 1, 30, 1, 1, u),                                          # trip without a plan
    ], STEPS)


def test_arrival_flags_and_cut(spark):
    steps, plans = _steps(spark), _plans(spark)
    flags = {(r.trip_id, r.seq): r.arrived for r in trips.arrival_flags(steps, plans).collect()}
    assert flags == {
        (1, 1): False, (1, 2): True, (1, 3): False, (2, 1): False, (2, 3): False,
        (3, 1): True, (3, 2): True, (4, 1): False, (5, 1): False, (5, 2): True,
    }
    kept = sorted((r.trip_id, r.seq) for r in trips.until_arrival(steps, plans).collect())
    assert kept == [(1, 1), (2, 1), (2, 3), (4, 1), (5, 1)]


def test_clock_and_summary(spark):
    steps, plans = _steps(spark), _plans(spark)
    clock = {(r.trip_id, r.seq): (r.elapsed_s, r.event_time) for r in trips.running_clock(steps, plans).collect()}
    assert clock[(1, 2)] == (30, T0 + dt.timedelta(seconds=30))
    assert clock[(1, 3)] == (70, T0 + dt.timedelta(seconds=70))
    summary = {r.trip_id: r for r in trips.summary(steps, plans).collect()}
    assert summary[2].missing_steps == 1 and summary[2].arrival_seq is None
    assert summary[1].arrival_seq == 2 and summary[1].duration_s == 70
    assert set(summary) == {1, 2, 3, 4, 5}
