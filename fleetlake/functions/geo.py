"""Geographic expressions: great-circle distance and grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius used for every distance here


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def grid_cell(degrees: Column) -> Column:
    """0.1-degree cell index: floor(round(deg * 1e6) / 100000), rounding half away from zero."""
    micro = F.round(degrees * F.lit(1e6)).cast("long")
    return F.floor(micro / F.lit(100000)).cast("long")


def cell_of(lat: Column, lon: Column, size_deg: float) -> Column:
    """The ``size_deg`` grid cell of a point as ``STRUCT<cy, cx>``; columns wrap around the globe."""
    around = round(360 / size_deg)
    return F.struct(
        F.floor(lat / size_deg).cast("long").alias("cy"),
        F.pmod(F.floor(lon / size_deg).cast("long"), F.lit(around)).alias("cx"),
    )


def cells_within(lat: Column, lon: Column, radius_km: float, size_deg: float) -> Column:
    """All grid cells that hold a point within ``radius_km`` of the given one, as an array like ``cell_of``."""
    around = round(360 / size_deg)
    reach = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6
    # The circle's reach in longitude; all longitudes when it holds a pole.
    at_pole = F.abs(lat) + reach >= 90
    wide = F.when(at_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(lat))))) + 1e-6
    )

    def span(centre: Column, half: Column) -> Column:
        return F.sequence(F.floor((centre - half) / size_deg).cast("long"), F.floor((centre + half) / size_deg).cast("long"))

    columns = F.array_distinct(F.transform(span(lon, wide), lambda x: F.pmod(x, F.lit(around))))
    return F.flatten(F.transform(span(lat, F.lit(reach)), lambda y: F.transform(columns, lambda x: F.struct(y.alias("cy"), x.alias("cx")))))
