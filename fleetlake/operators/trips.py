"""Trip reconstruction from delta-encoded track uploads.

A trip's step ``seq`` happened at the departure time plus the gaps of steps
1..seq, at the origin plus the displacements of steps 1..seq.  Positions stay
in integer micro-degrees until the end, so running sums are exact and an
arrival test can never flip on floating-point rounding.

Every window here is partitioned by ``trip_id``: a trip's length is bounded by
its plan, so a vehicle with many trips still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions import geo

STEP_KEY = ["trip_id", "seq"]


def received_steps(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per (trip_id, seq) of planned trips; re-uploads collapse to the
    earliest upload (then the smallest gap and displacements)."""
    order = F.struct("uploaded_at", "gap_s", "dlat_e6", "dlon_e6")
    first = steps.groupBy(*STEP_KEY).agg(
        F.min_by(F.struct("gap_s", "dlat_e6", "dlon_e6"), order).alias("_s")
    ).select(*STEP_KEY, "_s.*")
    return first.join(plans.select("trip_id"), "trip_id", "left_semi")


def reckoned_steps(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Received steps with ``elapsed_s``, ``event_time``, ``lat_e6``, ``lon_e6`` and plan fields."""
    rec = received_steps(steps, plans)
    w = Window.partitionBy("trip_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rec = rec.select(
        *STEP_KEY,
        F.sum(F.coalesce(F.col("gap_s"), F.lit(0)).cast("long")).over(w).alias("elapsed_s"),
        F.sum(F.col("dlat_e6").cast("long")).over(w).alias("_dlat"),
        F.sum(F.col("dlon_e6").cast("long")).over(w).alias("_dlon"),
    )
    plan_cols = plans.select(
        "trip_id", "device_id", "origin_lat_e6", "origin_lon_e6", "dest_lat_e6", "dest_lon_e6", "depart_at"
    )
    out = rec.join(plan_cols, "trip_id")
    return out.select(
        "trip_id",
        "device_id",
        "seq",
        "elapsed_s",
        F.timestamp_add("SECOND", F.col("elapsed_s"), F.col("depart_at")).alias("event_time"),
        (F.col("origin_lat_e6") + F.col("_dlat")).alias("lat_e6"),
        (F.col("origin_lon_e6") + F.col("_dlon")).alias("lon_e6"),
        "origin_lat_e6",
        "origin_lon_e6",
        "dest_lat_e6",
        "dest_lon_e6",
        "depart_at",
    )


def arrival_flag() -> F.Column:
    """Reached or passed the destination on both axes, direction taken from origin to destination."""
    def axis(pos: str, origin: str, dest: str) -> F.Column:
        return (F.col(pos) - F.col(dest)) * F.signum(F.col(dest) - F.col(origin)) >= 0

    has_dest = F.col("dest_lat_e6").isNotNull() & F.col("dest_lon_e6").isNotNull()
    flag = has_dest & axis("lat_e6", "origin_lat_e6", "dest_lat_e6") & axis("lon_e6", "origin_lon_e6", "dest_lon_e6")
    return F.coalesce(flag, F.lit(False))


def flagged_steps(steps: DataFrame, plans: DataFrame) -> DataFrame:
    return reckoned_steps(steps, plans).withColumn("arrived", arrival_flag())


def running_clock(steps: DataFrame, plans: DataFrame) -> DataFrame:
    return reckoned_steps(steps, plans).select("trip_id", "seq", "elapsed_s", "event_time")


def dead_reckon(steps: DataFrame, plans: DataFrame) -> DataFrame:
    return reckoned_steps(steps, plans).select("trip_id", "seq", "lat_e6", "lon_e6")


def arrival_flags(steps: DataFrame, plans: DataFrame) -> DataFrame:
    return flagged_steps(steps, plans).select("trip_id", "seq", "arrived")


def _before_first_arrival(flagged: DataFrame) -> DataFrame:
    w = Window.partitionBy("trip_id")
    first = F.min(F.when(F.col("arrived"), F.col("seq"))).over(w)
    return flagged.withColumn("_first_arrival", first).where(
        F.col("_first_arrival").isNull() | (F.col("seq") < F.col("_first_arrival"))
    ).drop("_first_arrival")


def until_arrival(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Each trip's steps strictly before its first arrival (all of them if it never arrives)."""
    return _before_first_arrival(flagged_steps(steps, plans)).select("trip_id", "seq")


def rebuild(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """The fleet's timed tracks, cut at first arrival, in degrees."""
    kept = _before_first_arrival(flagged_steps(steps, plans))
    return kept.select(
        "trip_id",
        "device_id",
        "seq",
        "event_time",
        (F.col("lat_e6") / F.lit(1e6)).alias("latitude"),
        (F.col("lon_e6") / F.lit(1e6)).alias("longitude"),
    )


def interpolate_route(plans: DataFrame) -> DataFrame:
    """Straight-line waypoints 1..planned_steps from origin to destination."""
    p = plans.where(
        F.col("dest_lat_e6").isNotNull() & F.col("dest_lon_e6").isNotNull() & (F.col("planned_steps") >= 1)
    )
    p = p.select("*", F.explode(F.sequence(F.lit(1), F.col("planned_steps"))).alias("step"))
    n = F.col("planned_steps").cast("double")
    i = F.col("step").cast("double")

    def coord(o: str, d: str) -> F.Column:
        return (F.col(o).cast("double") + i * (F.col(d) - F.col(o)).cast("double") / n) / F.lit(1e6)

    return p.select(
        "trip_id", "step", coord("origin_lat_e6", "dest_lat_e6").alias("latitude"),
        coord("origin_lon_e6", "dest_lon_e6").alias("longitude"),
    )


def summary(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """One line per planned trip: steps received, holes, arrival, end time and duration."""
    f = flagged_steps(steps, plans)
    per_trip = f.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("steps_received"),
        F.max("seq").alias("last_seq"),
        F.min(F.when(F.col("arrived"), F.col("seq"))).alias("arrival_seq"),
        F.max_by("event_time", "seq").alias("end_time"),
        F.max_by("elapsed_s", "seq").alias("duration_s"),
    )
    out = plans.select("trip_id", "device_id").join(per_trip, "trip_id", "left")
    return out.select(
        "trip_id",
        "device_id",
        F.coalesce(F.col("steps_received"), F.lit(0)).cast("long").alias("steps_received"),
        "last_seq",
        (F.col("last_seq") - F.col("steps_received")).cast("long").alias("missing_steps"),
        "arrival_seq",
        "end_time",
        F.col("duration_s").cast("long").alias("duration_s"),
    )


def distance(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Distance along each trip's dead-reckoned track, from the origin through every step."""
    r = reckoned_steps(steps, plans)
    w = Window.partitionBy("trip_id").orderBy("seq")
    prev_lat = F.coalesce(F.lag("lat_e6").over(w), F.col("origin_lat_e6"))
    prev_lon = F.coalesce(F.lag("lon_e6").over(w), F.col("origin_lon_e6"))
    legs = r.select(
        "trip_id",
        geo.haversine_km(prev_lat / F.lit(1e6), prev_lon / F.lit(1e6),
                         F.col("lat_e6") / F.lit(1e6), F.col("lon_e6") / F.lit(1e6)).alias("km"),
    )
    return legs.groupBy("trip_id").agg(F.count(F.lit(1)).alias("steps"), F.sum("km").alias("distance_km"))


def feed_reconcile(steps: DataFrame, plans: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Per trip: steps, steps with a vehicle record at the same time, and those whose position differs."""
    r = reckoned_steps(steps, plans).select("trip_id", "seq", "device_id", "event_time", "lat_e6", "lon_e6")
    v = vehicle.where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("location").isNotNull()
    ).select(
        F.col("deviceId").alias("device_id"),
        F.col("timestamp").alias("event_time"),
        F.round(F.col("location.latitude") * F.lit(1e6)).cast("long").alias("v_lat"),
        F.round(F.col("location.longitude") * F.lit(1e6)).cast("long").alias("v_lon"),
    ).distinct()
    j = r.join(v, ["device_id", "event_time"], "left")
    per_step = j.groupBy("trip_id", "seq").agg(
        F.max(F.col("v_lat").isNotNull()).alias("matched"),
        F.max(F.coalesce((F.col("v_lat") == F.col("lat_e6")) & (F.col("v_lon") == F.col("lon_e6")), F.lit(False)))
        .alias("same_place"),
    )
    return per_step.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(F.col("matched") & ~F.col("same_place")).alias("mismatched"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECKONED_SQL = """
WITH s AS (
  SELECT trip_id, seq, arg_min_null(gap_s, (uploaded_at, gap_s, dlat_e6, dlon_e6)) AS gap_s,
         arg_min_null(dlat_e6, (uploaded_at, gap_s, dlat_e6, dlon_e6)) AS dlat_e6,
         arg_min_null(dlon_e6, (uploaded_at, gap_s, dlat_e6, dlon_e6)) AS dlon_e6
  FROM track_steps WHERE trip_id IN (SELECT trip_id FROM trip_plans) GROUP BY trip_id, seq
), c AS (
  SELECT trip_id, seq,
         CAST(sum(coalesce(gap_s, 0)) OVER w AS BIGINT) AS elapsed_s,
         CAST(sum(dlat_e6) OVER w AS BIGINT) AS dlat, CAST(sum(dlon_e6) OVER w AS BIGINT) AS dlon
  FROM s WINDOW w AS (PARTITION BY trip_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT c.trip_id, p.device_id, c.seq, c.elapsed_s,
       ((p.depart_at AT TIME ZONE 'UTC') + to_seconds(c.elapsed_s)) AS event_time,
       p.origin_lat_e6 + c.dlat AS lat_e6, p.origin_lon_e6 + c.dlon AS lon_e6,
       p.origin_lat_e6, p.origin_lon_e6, p.dest_lat_e6, p.dest_lon_e6,
       coalesce(p.dest_lat_e6 IS NOT NULL AND p.dest_lon_e6 IS NOT NULL
         AND (p.origin_lat_e6 + c.dlat - p.dest_lat_e6) * sign(p.dest_lat_e6 - p.origin_lat_e6) >= 0
         AND (p.origin_lon_e6 + c.dlon - p.dest_lon_e6) * sign(p.dest_lon_e6 - p.origin_lon_e6) >= 0, false) AS arrived
FROM c JOIN trip_plans p USING (trip_id)
"""

TRIP_RUNNING_CLOCK_SQL = f"SELECT trip_id, seq, elapsed_s, event_time FROM ({_RECKONED_SQL})"
TRIP_DEAD_RECKON_SQL = f"SELECT trip_id, seq, lat_e6, lon_e6 FROM ({_RECKONED_SQL})"
TRIP_ARRIVAL_FLAG_SQL = f"SELECT trip_id, seq, arrived FROM ({_RECKONED_SQL})"

_KEPT_SQL = f"""
SELECT * FROM (SELECT *, min(CASE WHEN arrived THEN seq END) OVER (PARTITION BY trip_id) AS first_arrival
               FROM ({_RECKONED_SQL}))
WHERE first_arrival IS NULL OR seq < first_arrival
"""

TRIP_UNTIL_ARRIVAL_SQL = f"SELECT trip_id, seq FROM ({_KEPT_SQL})"
TRIP_REBUILD_SQL = f"""
SELECT trip_id, device_id, seq, event_time, lat_e6 / 1e6 AS latitude, lon_e6 / 1e6 AS longitude FROM ({_KEPT_SQL})
"""

ROUTE_INTERPOLATE_SQL = """
SELECT trip_id, CAST(i AS INTEGER) AS step,
       (origin_lat_e6 + i * (dest_lat_e6 - origin_lat_e6) / planned_steps) / 1e6 AS latitude,
       (origin_lon_e6 + i * (dest_lon_e6 - origin_lon_e6) / planned_steps) / 1e6 AS longitude
FROM trip_plans, range(1, planned_steps + 1) AS r(i)
WHERE dest_lat_e6 IS NOT NULL AND dest_lon_e6 IS NOT NULL AND planned_steps >= 1
"""

TRIP_SUMMARY_SQL = f"""
WITH r AS ({_RECKONED_SQL}),
t AS (SELECT trip_id, count(*) AS steps_received, max(seq) AS last_seq,
             min(CASE WHEN arrived THEN seq END) AS arrival_seq,
             arg_max(event_time, seq) AS end_time, arg_max(elapsed_s, seq) AS duration_s
      FROM r GROUP BY trip_id)
SELECT p.trip_id, p.device_id, coalesce(t.steps_received, 0) AS steps_received, t.last_seq,
       t.last_seq - t.steps_received AS missing_steps, t.arrival_seq, t.end_time, t.duration_s
FROM trip_plans p LEFT JOIN t USING (trip_id)
"""

TRIP_DISTANCE_SQL = f"""
WITH r AS ({_RECKONED_SQL}),
l AS (SELECT trip_id,
             coalesce(lag(lat_e6) OVER w, origin_lat_e6) / 1e6 AS lat1, coalesce(lag(lon_e6) OVER w, origin_lon_e6) / 1e6 AS lon1,
             lat_e6 / 1e6 AS lat2, lon_e6 / 1e6 AS lon2
      FROM r WINDOW w AS (PARTITION BY trip_id ORDER BY seq))
SELECT trip_id, count(*) AS steps,
       sum(2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))) AS distance_km
FROM l GROUP BY trip_id
"""


def track_feed_reconcile_sql(vehicle_records_sql: str) -> str:
    """DuckDB: per trip, steps matched by a located vehicle record at the same device and time,
    and matched steps whose rounded position differs from every such record."""
    return f"""
WITH r AS ({_RECKONED_SQL}),
v AS (SELECT DISTINCT "deviceId" AS device_id, "timestamp" AS event_time,
             CAST(round(location.latitude * 1e6) AS BIGINT) AS v_lat,
             CAST(round(location.longitude * 1e6) AS BIGINT) AS v_lon
      FROM ({vehicle_records_sql})
      WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL AND location IS NOT NULL),
s AS (SELECT r.trip_id, r.seq, bool_or(v.v_lat IS NOT NULL) AS matched,
             coalesce(bool_or(v.v_lat = r.lat_e6 AND v.v_lon = r.lon_e6), false) AS same_place
      FROM r LEFT JOIN v ON v.device_id = r.device_id AND v.event_time = r.event_time
      GROUP BY r.trip_id, r.seq)
SELECT trip_id, count(*) AS steps, count_if(matched) AS matched, count_if(matched AND NOT same_place) AS mismatched
FROM s GROUP BY trip_id
"""


def speed_profile(steps: DataFrame, plans: DataFrame) -> DataFrame:
    """Per trip: mean and top speed (km/h) between consecutive points of the dead-reckoned track.

    Legs run from the origin through every received step in seq order; a leg
    with no elapsed time (a NULL or zero gap) has no speed.  Useful to check
    reported vehicle speeds against the tracks.
    """
    r = reckoned_steps(steps, plans)
    w = Window.partitionBy("trip_id").orderBy("seq")
    prev_lat = F.coalesce(F.lag("lat_e6").over(w), F.col("origin_lat_e6"))
    prev_lon = F.coalesce(F.lag("lon_e6").over(w), F.col("origin_lon_e6"))
    secs = F.col("elapsed_s") - F.coalesce(F.lag("elapsed_s").over(w), F.lit(0))
    km = geo.haversine_km(prev_lat / F.lit(1e6), prev_lon / F.lit(1e6),
                          F.col("lat_e6") / F.lit(1e6), F.col("lon_e6") / F.lit(1e6))
    legs = r.select("trip_id", km.alias("km"), secs.alias("secs"))
    speed = F.when(F.col("secs") > 0, F.col("km") / (F.col("secs") / F.lit(3600.0)))
    return legs.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("legs"), F.avg(speed).alias("mean_kmh"), F.max(speed).alias("top_kmh")
    )


TRIP_SPEED_PROFILE_SQL = f"""
WITH r AS ({_RECKONED_SQL}),
l AS (SELECT trip_id,
             coalesce(lag(lat_e6) OVER w, origin_lat_e6) / 1e6 AS lat1, coalesce(lag(lon_e6) OVER w, origin_lon_e6) / 1e6 AS lon1,
             lat_e6 / 1e6 AS lat2, lon_e6 / 1e6 AS lon2, elapsed_s - coalesce(lag(elapsed_s) OVER w, 0) AS secs
      FROM r WINDOW w AS (PARTITION BY trip_id ORDER BY seq)),
k AS (SELECT trip_id, secs, 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))) AS km FROM l)
SELECT trip_id, count(*) AS legs, avg(CASE WHEN secs > 0 THEN km / (secs / 3600.0) END) AS mean_kmh,
       max(CASE WHEN secs > 0 THEN km / (secs / 3600.0) END) AS top_kmh
FROM k GROUP BY trip_id
"""
