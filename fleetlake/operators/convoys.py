"""Vehicles that travel in convoy: trips that stay close to each other along the way.

Two points of different vehicles meet when they are close in time and space.  Trips
with enough meeting points on both sides are companions, and convoys are the groups
that companions connect.  Points are joined by grid cell and time bucket only, never
trip by trip.

Where many vehicles start together, comparing every trip with every other would grow
with the square of the crowd.  So trips are first compared with one leading trip of
each cell, which connects most of a crowd.  After that only trips of different groups
are compared, and only near cells where different groups meet.  No companions are
lost: those left out are in the same convoy already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import geo
from fleetlake.functions.graph import connected_groups
from fleetlake.operators.trips import reckoned_steps
from fleetlake.session import run_folder

RADIUS_KM = 2.0
WITHIN_SECONDS = 120
LEAST_MEETINGS = 10
_CELL_DEG = 0.02
_POINT = ["trip_id", "seq", "device_id", "at", "lat", "lon"]


def _points(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Track points with their cell and time bucket."""
    points = reckoned_steps(steps, plans).select(
        "trip_id", "seq", "device_id", F.unix_micros("event_time").alias("at"),
        (F.col("lat_e6") / F.lit(1e6)).alias("lat"), (F.col("lon_e6") / F.lit(1e6)).alias("lon"),
    )
    bucket = F.floor(F.col("at") / (WITHIN_SECONDS * 1_000_000)).cast("long")
    return points.select("*", geo.cell_of(F.col("lat"), F.col("lon"), _CELL_DEG).alias("cell"), bucket.alias("bucket"))


def _reaching(points: DataFrame, radius_km: float) -> DataFrame:
    """Every point once for each cell and bucket in which it can meet another."""
    near = points.withColumn("cell", F.explode(geo.cells_within(F.col("lat"), F.col("lon"), radius_km, _CELL_DEG)))
    return near.withColumn("bucket", F.explode(F.sequence(F.col("bucket") - 1, F.col("bucket") + 1)))


def _meet(radius_km: float) -> Column:
    """Whether the points ``a`` and ``b`` of different vehicles are close in time and space."""
    close = geo.haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= radius_km
    in_time = F.abs(F.col("a.at") - F.col("b.at")) <= WITHIN_SECONDS * 1_000_000
    return (F.col("a.device_id") != F.col("b.device_id")) & in_time & close


def _companions(meetings: DataFrame, least: int) -> DataFrame:
    """Links between trips that have enough different meeting points on both sides."""
    points = [F.count_distinct("a.seq"), F.count_distinct("b.seq")]
    pairs = meetings.groupBy(F.col("a.trip_id").alias("a"), F.col("b.trip_id").alias("b")).agg(F.least(*points).alias("n"))
    return pairs.where(F.col("n") >= least).select("a", "b")


def convoys(
    steps: DataFrame, plans: DataFrame, radius_km: float = RADIUS_KM, least_meetings: int = LEAST_MEETINGS
) -> DataFrame:
    """One row per trip in a convoy: the convoy's smallest trip, the vehicle, and the number of trips."""
    spark = steps.sparkSession
    folder = run_folder(spark, "convoys")
    _points(steps, plans).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    place = ["cell", "bucket"]

    lead = F.min(F.struct(*_POINT)).alias("lead")
    leads = points.groupBy(*place).agg(lead).select(*place, "lead.*").alias("b")
    led = _reaching(points, radius_km).alias("a").join(leads, place).where(_meet(radius_km))
    _companions(led, least_meetings).write.parquet(f"{folder}/led")
    first_links = spark.read.parquet(f"{folder}/led")

    groups = connected_groups(first_links).withColumnRenamed("node", "trip_id")
    grouped = points.join(groups, "trip_id", "left").withColumn("group", F.coalesce("group", "trip_id"))
    grouped.write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    held = grouped.groupBy(*place).agg(F.min("group").alias("least"), F.max("group").alias("greatest"))
    mixed = _reaching(grouped, radius_km).join(held, place).where("least <> group or greatest <> group")
    others = (F.col("a.trip_id") < F.col("b.trip_id")) & (F.col("a.group") != F.col("b.group"))
    met = mixed.alias("a").join(grouped.alias("b"), place).where(others & _meet(radius_km))
    links = first_links.unionByName(_companions(met, least_meetings))

    members = connected_groups(links).select(F.col("node").alias("trip_id"), F.col("group").alias("convoy_id"))
    sizes = members.groupBy("convoy_id").agg(F.count(F.lit(1)).alias("trips"))
    return members.join(sizes, "convoy_id").join(plans.select("trip_id", "device_id"), "trip_id").select(
        "trip_id", "convoy_id", "device_id", "trips"
    )
