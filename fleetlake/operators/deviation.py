"""How far driven tracks stray from planned routes, both taken as paths driven in order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM
from fleetlake.operators import trips

_SCHEMA = "trip_id long, steps long, deviation_km double"


def _distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances between points in radians, row by row."""
    half = np.sin((b - a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half[:, 0] + np.cos(a[:, 0]) * np.cos(b[:, 0]) * half[:, 1])))


def frechet_km(a: np.ndarray, b: np.ndarray) -> float:
    """Discrete Fréchet distance of two paths of (latitude, longitude) in degrees.

    The table of best walks is filled along its diagonals, whose cells depend only on
    the two diagonals before.  So each is one array operation and no more than
    three are held.
    """
    a, b = np.radians(a), np.radians(b)
    n, m = len(a), len(b)
    before, last = np.full(n + 1, np.inf), np.full(n + 1, np.inf)
    before[0] = 0
    for diagonal in range(n + m - 1):
        low, high = max(0, diagonal - m + 1), min(n, diagonal + 1)
        apart = _distances_km(a[low:high], b[diagonal - high + 1 : diagonal - low + 1][::-1])
        reached = np.minimum(np.minimum(last[low:high], last[low + 1 : high + 1]), before[low:high])
        here = np.full(n + 1, np.inf)
        here[low + 1 : high + 1] = np.maximum(apart, reached)
        before, last = last, here
    return float(last[n])


def _path(points: DataFrame, order: str, name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(order, "latitude", "longitude")))
    return points.groupBy("trip_id").agg(ordered.alias(name)).select(
        "trip_id", F.flatten(F.transform(name, lambda p: F.array(p["latitude"], p["longitude"]))).alias(name)
    )


def _deviations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [[x.values.to_numpy().reshape(-1, 2) for x in batch.column(k)] for k in (1, 2)]
        apart = [frechet_km(planned, driven) for planned, driven in zip(*paths, strict=True)]
        steps = [len(driven) for driven in paths[1]]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(steps, pa.int64()), pa.array(apart, pa.float64())], names=["trip_id", "steps", "deviation_km"]
        )


def route_deviation(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Per trip with a planned and a driven path: points driven and the greatest stray from the plan in km.

    Both paths are walked from first to last point without going back; the stray is
    the greatest distance between the two walkers on the walk that keeps them closest.
    """
    planned = _path(trips.interpolate_route(plans), "step", "planned")
    driven = _path(trips.rebuild(steps, plans), "seq", "driven")
    return planned.join(driven, "trip_id").select("trip_id", "planned", "driven").mapInArrow(_deviations, _SCHEMA)
