"""Convoys against a comparison of all points, and forecasts that must not see the future."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.graph import connected_groups
from fleetlake.operators.convoys import convoys
from fleetlake.operators.journeys import duration_forecast

PLANS = (
    "trip_id long, device_id string, origin_lat_e6 long, origin_lon_e6 long, dest_lat_e6 long, dest_lon_e6 long, "
    "planned_steps int, depart_at timestamp, created_at timestamp"
)
STEPS = "trip_id long, device_id string, seq int, gap_s int, dlat_e6 int, dlon_e6 int, uploaded_at timestamp"
START = dt.datetime(2026, 3, 20, 8)


def groups_of(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x / 1e6) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def made_up_trips(rng, count, lon):
    """Trips along a few shared roads, starting at one depot in three waves."""
    roads = [[(rng.randint(-4000, 4000), rng.randint(-9000, 9000)) for _ in range(24)] for _ in range(3)]
    plans, steps, tracks = [], [], {}
    for trip in rng.sample(range(10**6), count):
        device, late = f"V{rng.randrange(count)}", rng.choice([0, 4000, 9000]) + rng.randrange(0, 600)
        depart, at, place = START + dt.timedelta(seconds=late), late, (50_000_000, lon)
        plans.append((trip, device, *place, None, None, 24, depart, depart))
        tracks[trip] = (device, [])
        for seq, (dlat, dlon) in enumerate(rng.choice(roads)[: rng.randint(6, 24)], 1):
            gap, dlat, dlon = rng.randint(30, 60), dlat + rng.randint(-900, 900), dlon + rng.randint(-900, 900)
            at, place = at + gap, (place[0] + dlat, place[1] + dlon)
            steps.append((trip, device, seq, gap, dlat, dlon, depart))
            tracks[trip][1].append((at, place))
    return plans, steps, tracks


@pytest.mark.parametrize("lon", [11_000_000, 179_995_000])
def test_convoys_match_a_comparison_of_all_points(spark, lon):
    plans, steps, tracks = made_up_trips(random.Random(11), 45, lon)
    links = []
    for a in tracks:
        for b in tracks:
            if a < b and tracks[a][0] != tracks[b][0]:
                met = [(i, j) for i, (s, p) in enumerate(tracks[a][1]) for j, (t, q) in enumerate(tracks[b][1])
                       if abs(s - t) <= 120 and kilometres(p, q) <= 2]
                if min(len({i for i, _ in met}), len({j for _, j in met})) >= 10:
                    links.append((a, b))
    group = groups_of({x for link in links for x in link}, links)
    sizes = {g: list(group.values()).count(g) for g in group.values()}
    assert len(sizes) > 1 and max(sizes.values()) > 3
    got = convoys(spark.createDataFrame(steps, STEPS), spark.createDataFrame(plans, PLANS)).collect()
    assert {tuple(r) for r in got} == {(t, g, tracks[t][0], sizes[g]) for t, g in group.items()} and len(got) == len(group)


def test_connected_groups_of_chains_and_stars(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 130)] + [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(35)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups_of({x for link in links for x in link}, links)
    assert connected_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_forecasts_use_only_ended_trips(spark):
    rng, plans, steps = random.Random(1), [], []
    for trip in range(80):
        planned, depart = rng.randint(5, 60), START + dt.timedelta(days=trip // 20)
        plans.append((trip, "V", 0, 0, 9 * planned, 9, planned, depart, depart))
        steps += [(trip, "V", seq, rng.randint(30, 60), 9, 0, depart) for seq in range(1, planned + 1)]
    plan_table, now = spark.createDataFrame(plans, PLANS), "2026-03-22T00:00:00Z"
    future = F.col("trip_id") >= 40
    known = spark.createDataFrame(steps, STEPS)
    changed = known.withColumn("gap_s", F.when(future, F.lit(9999)).otherwise(F.col("gap_s")))
    forecast = duration_forecast(known, plan_table, now).toPandas().set_index("trip_id").sort_index()
    other = duration_forecast(changed, plan_table, now).toPandas().set_index("trip_id").sort_index()
    assert forecast.index.tolist() == list(range(40, 80))
    assert forecast.predicted_s.tolist() == pytest.approx(other.predicted_s.tolist())
    mean = sum(s[3] for s in steps if s[0] < 40) / 40
    assert (forecast.predicted_s - forecast.actual_s).abs().mean() < 0.3 * (forecast.actual_s - mean).abs().mean()
    nothing_learned = duration_forecast(known, plan_table, "2026-03-01T00:00:00Z").toPandas()
    assert len(nothing_learned) == 80 and nothing_learned.predicted_s.isna().all()
