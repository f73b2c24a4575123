"""The Fréchet distance of paths against its recursive definition."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest

from fleetlake.operators.deviation import frechet_km, route_deviation
from tests.test_journeys import PLANS, START, STEPS, kilometres


def recursive(a, b):
    @cache
    def least(i, j):
        here = kilometres(a[i], b[j])
        before = [least(x, y) for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0]
        return max(here, min(before)) if before else here

    return least(len(a) - 1, len(b) - 1)


def test_equals_the_recursive_definition():
    rng = random.Random(3)
    for _ in range(60):
        a, b = ([(rng.randint(-90, 90) * 10**6, rng.randint(-180, 180) * 10**6) for _ in range(rng.randint(1, 9))] for _ in "ab")
        found = frechet_km(np.array(a) / 1e6, np.array(b) / 1e6)
        assert found == pytest.approx(recursive(tuple(a), tuple(b)), abs=1e-6)
        assert found == pytest.approx(frechet_km(np.array(b) / 1e6, np.array(a) / 1e6), abs=1e-6)


def test_detour_and_trips_without_a_path(spark):
    # Made-up trips: 1 leaves the straight road by 0.02 degrees, 2 has no destination, 3 no steps.
    plan = lambda k, dest: (k, f"car{k}", 0, 0, dest, dest, 4, START, START)
    plans = spark.createDataFrame([plan(1, 40000), plan(2, None), plan(3, 40000)], PLANS)
    moves = [(10000, 10000), (30000, 10000), (-10000, 10000)]
    steps = [(k, f"car{k}", n + 1, 30, *move, START) for k in (1, 2) for n, move in enumerate(moves)]
    (row,) = route_deviation(spark.createDataFrame(steps, STEPS), plans).collect()
    planned = tuple((10000 * k, 10000 * k) for k in (1, 2, 3, 4))
    driven = ((10000, 10000), (40000, 20000), (30000, 30000))
    assert (row.trip_id, row.steps) == (1, 3) and row.deviation_km == pytest.approx(recursive(planned, driven), abs=1e-6)
