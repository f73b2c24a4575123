"""Chunked ordered scans agree with a plain in-memory scan, across chunk boundaries."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from fleetlake.functions import sequence

BASE = dt.datetime(2026, 3, 1)


def _brute_sessions(times, gap):
    out, start, prev, n = [], None, None, 0
    for t in sorted(times):
        if prev is None or (t - prev).total_seconds() > gap:
            if start is not None:
                out.append((start, prev, n))
            start, n = t, 0
        n += 1
        prev = t
    if start is not None:
        out.append((start, prev, n))
    return out


def _brute_runs(rows):
    out, cur = [], []
    for t, i, slow in sorted(rows):
        if slow:
            cur.append(t)
        else:
            if len(cur) >= 2:
                out.append((cur[0], cur[-1], len(cur)))
            cur = []
    if len(cur) >= 2:
        out.append((cur[0], cur[-1], len(cur)))
    return out


offsets = st.lists(st.integers(min_value=0, max_value=4000), min_size=1, max_size=40, unique=True)


@settings(max_examples=15, deadline=None)
@given(offsets)
def test_sessions_match_brute_force(spark, secs):
    times = [BASE + dt.timedelta(seconds=s) for s in secs]
    df = spark.createDataFrame([("d", t) for t in times], "k string, ts timestamp")
    s = sequence.sessions(df, "k", "ts", gap_seconds=300, chunk_seconds=600)
    got = sorted(
        (r[0], r[1], r[2])
        for r in s.groupBy("session_start").agg(F.max("ts"), F.count("*")).collect()
    )
    assert got == _brute_sessions(times, 300)


@settings(max_examples=15, deadline=None)
@given(offsets, st.lists(st.booleans(), min_size=40, max_size=40))
def test_runs_match_brute_force(spark, secs, flags):
    rows = [(BASE + dt.timedelta(seconds=s), f"id{j:03d}", flags[j]) for j, s in enumerate(secs)]
    df = spark.createDataFrame([("d", t, i, f) for t, i, f in rows], "k string, ts timestamp, id string, slow boolean")
    r = sequence.runs(df, "k", ["ts", "id"], F.col("slow"), "ts", chunk_seconds=300)
    got = sorted(
        (x[1], x[2], x[3])
        for x in r.groupBy("run_start").agg(F.min("ts"), F.max("ts"), F.count("*").alias("n")).collect()
        if x[3] >= 2
    )
    assert got == _brute_runs(rows)
