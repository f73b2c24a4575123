"""Fleet analytics over decoded feed records (batch).

Inputs are the landed feed records (``feed_records``: one row per record id).
Joins between feeds are equi-joins on (deviceId, timestamp): a reading of a
vehicle emits one record per feed with the same device and event time, so
these keys are nearly unique and never skewed by a busy device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import feeds
from fleetlake.functions import geo, sequence
from fleetlake.operators.decode import (
    COMMON_RECORDS_SQL,
    decode_feed,
    distinct_records_sql,
    feed_records,
    first_copy_per_id,
)

TICK = ["deviceId", "timestamp"]


def _one_per_tick(records: DataFrame, cols: list[str]) -> DataFrame:
    """Per (deviceId, timestamp), the record with the smallest id."""
    pick = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("id"))
    return (
        records.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("id").isNotNull())
        .groupBy(*TICK)
        .agg(pick.alias("_r"))
        .select(*TICK, *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def readings_join(envelopes: DataFrame) -> DataFrame:
    """One wide reading per vehicle tick, joined from the five feeds."""
    def ticks(feed: feeds.Feed, cols: list[str]) -> DataFrame:
        return _one_per_tick(feed_records(envelopes, feed, columns=[*TICK, *cols]), cols)

    veh = ticks(feeds.VEHICLE, ["id", "location", "speed"])
    gps = ticks(feeds.GPS, ["speed"]).withColumnRenamed("speed", "gps_speed")
    cam = ticks(feeds.TRAFFIC, ["cameraId"])
    wea = ticks(feeds.WEATHER, ["temperature", "humidity", "weatherCondition"])
    emg = ticks(feeds.EMERGENCY, ["incidentType", "incidentStatus"])
    out = veh.join(gps, TICK, "left").join(cam, TICK, "left").join(wea, TICK, "left").join(emg, TICK, "left")
    return out.select(
        "deviceId",
        "timestamp",
        F.col("id").alias("vehicle_id"),
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        "speed",
        "gps_speed",
        "cameraId",
        "temperature",
        "humidity",
        "weatherCondition",
        "incidentType",
        "incidentStatus",
    )


def tick_completeness(envelopes: DataFrame) -> DataFrame:
    """Per vehicle: ticks, ticks with all five feeds, the rest, and the feed most often missing."""
    dec = decode_feed(envelopes, feeds.COMMON, keep=["topic", "log_time", "partition_id", "log_offset"])
    recs = first_copy_per_id(
        dec.where(F.col("id").isNotNull()),
        ["topic", "id"],
        ["log_time", "partition_id", "log_offset"],
        ["deviceId", "timestamp"],
    ).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    has = [F.max(F.col("topic") == t).alias(t) for t in feeds.TOPICS]
    ticks = recs.groupBy(*TICK).agg(*has)
    complete = F.lit(True)
    for t in feeds.TOPICS:
        complete = complete & F.col(t)
    per_dev = ticks.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(complete).alias("complete_ticks"),
        *[F.count_if(~F.col(t)).alias(f"miss_{t}") for t in feeds.TOPICS],
    )
    ranked = F.sort_array(F.array(*[F.struct((-F.col(f"miss_{t}")).alias("n"), F.lit(t).alias("topic"))
                                    for t in feeds.TOPICS]))
    incomplete = F.col("ticks") - F.col("complete_ticks")
    return per_dev.select(
        "deviceId",
        "ticks",
        "complete_ticks",
        incomplete.alias("incomplete_ticks"),
        F.when(incomplete > 0, ranked[0]["topic"]).alias("most_missing"),
    )


def camera_activity(envelopes: DataFrame) -> DataFrame:
    """Per camera and UTC hour: records and distinct vehicles."""
    cam = feed_records(envelopes, feeds.TRAFFIC, columns=["cameraId", *TICK]).where(
        F.col("cameraId").isNotNull() & F.col("timestamp").isNotNull()
    )
    return cam.groupBy("cameraId", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("deviceId").alias("devices")
    )


def geo_grid_density(envelopes: DataFrame) -> DataFrame:
    """Daily readings and distinct vehicles per 0.1-degree cell."""
    veh = feed_records(envelopes, feeds.VEHICLE).where(
        F.col("timestamp").isNotNull() & F.col("location").isNotNull()
    )
    return veh.groupBy(
        geo.grid_cell(F.col("location.latitude")).alias("cell_lat"),
        geo.grid_cell(F.col("location.longitude")).alias("cell_lon"),
        F.to_date("timestamp").alias("day"),
    ).agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("deviceId").alias("devices"))


def air_quality_hotspots(envelopes: DataFrame, top: int = 20, min_readings: int = 5) -> DataFrame:
    """The ``top`` 0.1-degree cells by average air quality index (at least ``min_readings``)."""
    wea = feed_records(envelopes, feeds.WEATHER, columns=["location", "airQualityIndex"]).where(
        F.col("location").isNotNull() & F.col("airQualityIndex").isNotNull()
    )
    cells = wea.groupBy(
        geo.grid_cell(F.col("location.latitude")).alias("cell_lat"),
        geo.grid_cell(F.col("location.longitude")).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("airQualityIndex").alias("avg_aqi"),
        F.max("airQualityIndex").alias("max_aqi"),
    ).where(F.col("readings") >= min_readings)
    order = [F.col("avg_aqi").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    best = cells.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cell_lat", "cell_lon", "readings", "avg_aqi", "max_aqi",
    )


def fleet_mix_summary(envelopes: DataFrame) -> DataFrame:
    """Distinct vehicles and records per make, model and fuel type."""
    veh = feed_records(envelopes, feeds.VEHICLE).where(
        F.col("deviceId").isNotNull() & F.col("make").isNotNull() & F.col("model").isNotNull()
        & F.col("fuelType").isNotNull()
    )
    return veh.groupBy("make", "model", "fuelType").agg(
        F.count_distinct("deviceId").alias("devices"), F.count(F.lit(1)).alias("readings")
    )


def stop_detection(envelopes: DataFrame, below_mph: float = 5.0, min_readings: int = 2) -> DataFrame:
    """Runs of at least ``min_readings`` consecutive vehicle records slower than ``below_mph``."""
    veh = feed_records(envelopes, feeds.VEHICLE).where(
        F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("speed").isNotNull()
    ).select("deviceId", "timestamp", "id", "speed")
    flagged = sequence.runs(veh, "deviceId", ["timestamp", "id"], F.col("speed") < below_mph, "timestamp")
    stops = flagged.groupBy("deviceId", "run_start").agg(
        F.min("timestamp").alias("stop_start"),
        F.max("timestamp").alias("stop_end"),
        F.count(F.lit(1)).alias("readings"),
    )
    return stops.where(F.col("readings") >= min_readings).select("deviceId", "stop_start", "stop_end", "readings")


def device_sessions(records: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Activity sessions per vehicle separated by silences longer than ``gap_minutes``."""
    recs = records.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()).select(
        "deviceId", "timestamp"
    )
    s = sequence.sessions(recs, "deviceId", "timestamp", gap_minutes * 60)
    return s.groupBy("deviceId", "session_start").agg(
        F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("readings")
    ).select("deviceId", "session_start", "session_end", "readings")


def speed_pairs(vehicle: DataFrame, gps: DataFrame) -> DataFrame:
    """Vehicle and GPS speed of the same tick (smallest id per feed and tick), both non-null."""
    v = _one_per_tick(vehicle, ["speed"]).withColumnRenamed("speed", "vehicle_speed")
    g = _one_per_tick(gps, ["speed"]).withColumnRenamed("speed", "gps_speed")
    return (
        v.join(g, TICK)
        .where(F.col("vehicle_speed").isNotNull() & F.col("gps_speed").isNotNull())
        .select(*TICK, "vehicle_speed", "gps_speed", F.abs(F.col("vehicle_speed") - F.col("gps_speed")).alias("abs_diff"))
    )


# Grid for the proximity join: cells of CELL_DEG degrees, time buckets of the window width.
CELL_DEG = 0.01
LON_CELLS = 36000  # cells around a circle of latitude; cell indexes wrap at the antimeridian


def incident_nearby_vehicles(envelopes: DataFrame, radius_km: float = 1.0, window_minutes: int = 10) -> DataFrame:
    """For every active incident report, distinct other vehicles seen within the radius and time window.

    A range join done as an equi-join: each sighting sits in one (lat cell, lon
    cell, time bucket); each report is copied to the few cells and buckets its
    radius and window can reach, then exact distance and time filter the
    candidates.  No pair outside neighbouring cells is ever formed.
    """
    located = F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull() & F.col("location").isNotNull()
    reports = feed_records(envelopes, feeds.EMERGENCY).where(
        located & (F.col("incidentStatus") == "Active") & ~F.col("incidentType").eqNullSafe("None")
    ).select(
        "id", "incidentId", F.col("deviceId").alias("r_dev"), F.col("timestamp").alias("r_ts"),
        F.col("location.latitude").alias("r_lat"), F.col("location.longitude").alias("r_lon"),
    )
    sightings = feed_records(envelopes, feeds.VEHICLE, columns=[*TICK, "location"]).where(located).select(
        F.col("deviceId").alias("s_dev"), F.col("timestamp").alias("s_ts"),
        F.col("location.latitude").alias("s_lat"), F.col("location.longitude").alias("s_lon"),
    )
    bucket_us = window_minutes * 60 * 1_000_000
    deg_lat = radius_km / (geo.EARTH_RADIUS_KM * 3.141592653589793 / 180.0)
    s = sightings.select(
        "*",
        F.floor(F.col("s_lat") / CELL_DEG).cast("long").alias("cy"),
        F.pmod(F.floor(F.col("s_lon") / CELL_DEG).cast("long"), F.lit(LON_CELLS)).alias("cx"),
        F.floor(F.unix_micros("s_ts") / F.lit(bucket_us)).cast("long").alias("cb"),
    )
    # The circle's reach in longitude, a little more for rounding; all longitudes when it holds a pole.
    reach = F.degrees(F.asin(F.sin(F.radians(F.lit(deg_lat))) / F.cos(F.radians("r_lat")))) + 1e-6
    deg_lon = F.when(F.abs(F.col("r_lat")) + deg_lat >= 90, 180.0).otherwise(reach)
    r = reports.select(
        "*",
        F.explode(F.sequence(F.floor((F.col("r_lat") - deg_lat) / CELL_DEG).cast("long"),
                             F.floor((F.col("r_lat") + deg_lat) / CELL_DEG).cast("long"))).alias("cy"),
    ).select(
        "*",
        F.explode(F.array_distinct(F.transform(
            F.sequence(F.floor((F.col("r_lon") - deg_lon) / CELL_DEG).cast("long"),
                       F.floor((F.col("r_lon") + deg_lon) / CELL_DEG).cast("long")),
            lambda c: F.pmod(c, F.lit(LON_CELLS))))).alias("cx"),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.unix_micros("r_ts") / F.lit(bucket_us)).cast("long") - 1,
                             F.floor(F.unix_micros("r_ts") / F.lit(bucket_us)).cast("long") + 1)).alias("cb"),
    )
    near = r.join(s, ["cy", "cx", "cb"]).where(
        (F.abs(F.unix_micros("s_ts") - F.unix_micros("r_ts")) <= F.lit(window_minutes * 60 * 1_000_000))
        & (geo.haversine_km(F.col("r_lat"), F.col("r_lon"), F.col("s_lat"), F.col("s_lon")) <= radius_km)
        & (F.col("s_dev") != F.col("r_dev"))
    ).select("id", "s_dev").distinct()
    counts = near.groupBy("id").agg(F.count(F.lit(1)).alias("nearby_vehicles"))
    return reports.select("id", "incidentId").join(counts, "id", "left").select(
        "id", "incidentId", F.coalesce(F.col("nearby_vehicles"), F.lit(0)).cast("long").alias("nearby_vehicles")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_V = distinct_records_sql(feeds.VEHICLE)
_G = distinct_records_sql(feeds.GPS)
_T = distinct_records_sql(feeds.TRAFFIC)
_W = distinct_records_sql(feeds.WEATHER)
_E = distinct_records_sql(feeds.EMERGENCY)


def _tick_sql(src: str, cols: str) -> str:
    return (f"SELECT \"deviceId\", \"timestamp\", arg_min(({cols}), id) AS r FROM ({src}) "
            f"WHERE \"deviceId\" IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY 1, 2")


READINGS_JOIN_SQL = f"""
WITH v AS ({_tick_sql(_V, "id, location, speed")}),
     g AS ({_tick_sql(_G, "speed,")}),
     c AS ({_tick_sql(_T, '"cameraId",')}),
     w AS ({_tick_sql(_W, 'temperature, humidity, "weatherCondition"')}),
     e AS ({_tick_sql(_E, '"incidentType", "incidentStatus"')})
SELECT v."deviceId", v."timestamp", v.r[1] AS vehicle_id, v.r[2].latitude AS latitude, v.r[2].longitude AS longitude,
       v.r[3] AS speed, g.r[1] AS gps_speed, c.r[1] AS "cameraId", w.r[1] AS temperature, w.r[2] AS humidity,
       w.r[3] AS "weatherCondition", e.r[1] AS "incidentType", e.r[2] AS "incidentStatus"
FROM v LEFT JOIN g USING ("deviceId", "timestamp") LEFT JOIN c USING ("deviceId", "timestamp")
       LEFT JOIN w USING ("deviceId", "timestamp") LEFT JOIN e USING ("deviceId", "timestamp")
"""

_FIRST_COPIES_SQL = f"""
SELECT topic, id, arg_min_null("deviceId", (log_time, partition_id, log_offset)) AS "deviceId",
       arg_min_null("timestamp", (log_time, partition_id, log_offset)) AS "timestamp", count(*) AS copies
FROM ({COMMON_RECORDS_SQL}) WHERE id IS NOT NULL GROUP BY topic, id
"""

STREAM_DEDUP_BY_ID_SQL = _FIRST_COPIES_SQL

TICK_COMPLETENESS_SQL = f"""
WITH r AS (SELECT * FROM ({_FIRST_COPIES_SQL}) WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
t AS (SELECT "deviceId", "timestamp", count(DISTINCT topic) AS n,
             bool_or(topic = 'vehicle_data') AS v, bool_or(topic = 'gps_data') AS g,
             bool_or(topic = 'traffic_data') AS c, bool_or(topic = 'weather_data') AS w,
             bool_or(topic = 'emergency_data') AS e
      FROM r GROUP BY 1, 2),
d AS (SELECT "deviceId", count(*) AS ticks, count_if(n = 5) AS complete_ticks,
             count_if(NOT e) AS me, count_if(NOT g) AS mg, count_if(NOT c) AS mt, count_if(NOT v) AS mv,
             count_if(NOT w) AS mw
      FROM t GROUP BY 1)
SELECT "deviceId", ticks, complete_ticks, ticks - complete_ticks AS incomplete_ticks,
       CASE WHEN ticks > complete_ticks THEN
         (list_sort([(-me, 'emergency_data'), (-mg, 'gps_data'), (-mt, 'traffic_data'),
                     (-mv, 'vehicle_data'), (-mw, 'weather_data')])[1])[2] END AS most_missing
FROM d
"""

CAMERA_ACTIVITY_SQL = f"""
SELECT "cameraId", date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings,
       count(DISTINCT "deviceId") AS devices
FROM ({_T}) WHERE "cameraId" IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
"""

_CELL = "CAST(floor(round({c} * 1e6) / 100000) AS BIGINT)"

GEO_GRID_DENSITY_SQL = f"""
SELECT {_CELL.format(c='location.latitude')} AS cell_lat, {_CELL.format(c='location.longitude')} AS cell_lon,
       CAST("timestamp" AS DATE) AS day, count(*) AS readings, count(DISTINCT "deviceId") AS devices
FROM ({_V}) WHERE "timestamp" IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2, 3
"""

AIR_QUALITY_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT {_CELL.format(c='location.latitude')} AS cell_lat, {_CELL.format(c='location.longitude')} AS cell_lon,
         count(*) AS readings, avg("airQualityIndex") AS avg_aqi, max("airQualityIndex") AS max_aqi
  FROM ({_W}) WHERE location IS NOT NULL AND "airQualityIndex" IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY avg_aqi DESC, cell_lat, cell_lon) AS INTEGER) AS rank,
       cell_lat, cell_lon, readings, avg_aqi, max_aqi
FROM c ORDER BY rank LIMIT 20
"""

FLEET_MIX_SUMMARY_SQL = f"""
SELECT make, model, "fuelType", count(DISTINCT "deviceId") AS devices, count(*) AS readings
FROM ({_V}) WHERE "deviceId" IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL AND "fuelType" IS NOT NULL
GROUP BY 1, 2, 3
"""

STOP_DETECTION_SQL = f"""
WITH v AS (SELECT "deviceId", "timestamp", id, speed < 5 AS slow FROM ({_V})
           WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL AND speed IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY "deviceId" ORDER BY "timestamp", id)
              - row_number() OVER (PARTITION BY "deviceId", slow ORDER BY "timestamp", id) AS island FROM v)
SELECT "deviceId", min("timestamp") AS stop_start, max("timestamp") AS stop_end, count(*) AS readings
FROM g WHERE slow GROUP BY "deviceId", island HAVING count(*) >= 2
"""

DEVICE_SESSIONS_SQL = f"""
WITH v AS (SELECT "deviceId", "timestamp" FROM ({_V}) WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL),
s AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                       OR "timestamp" - lag("timestamp") OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS brk
      FROM v WINDOW w AS (PARTITION BY "deviceId" ORDER BY "timestamp")),
n AS (SELECT *, sum(brk) OVER (PARTITION BY "deviceId" ORDER BY "timestamp", brk DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM s)
SELECT "deviceId", min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS readings
FROM n GROUP BY "deviceId", sid
"""

SPEED_CONSISTENCY_CHECK_SQL = f"""
WITH v AS ({_tick_sql(_V, "speed,")}), g AS ({_tick_sql(_G, "speed,")})
SELECT "deviceId", "timestamp", v.r[1] AS vehicle_speed, g.r[1] AS gps_speed, abs(v.r[1] - g.r[1]) AS abs_diff
FROM v JOIN g USING ("deviceId", "timestamp") WHERE v.r[1] IS NOT NULL AND g.r[1] IS NOT NULL
"""

INCIDENT_NEARBY_VEHICLES_SQL = f"""
WITH r AS (SELECT id, "incidentId", "deviceId", "timestamp", location FROM ({_E})
           WHERE "incidentStatus" = 'Active' AND "incidentType" IS DISTINCT FROM 'None' AND "deviceId" IS NOT NULL
             AND "timestamp" IS NOT NULL AND location IS NOT NULL),
s AS (SELECT "deviceId", "timestamp", location FROM ({_V})
      WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL AND location IS NOT NULL),
n AS (SELECT r.id, count(DISTINCT s."deviceId") AS k FROM r JOIN s
        ON abs(epoch_us(s."timestamp") - epoch_us(r."timestamp")) <= 600000000 AND s."deviceId" <> r."deviceId"
      WHERE 2 * 6371.0088 * asin(least(1, sqrt(pow(sin(radians(s.location.latitude - r.location.latitude) / 2), 2)
            + cos(radians(r.location.latitude)) * cos(radians(s.location.latitude))
            * pow(sin(radians(s.location.longitude - r.location.longitude) / 2), 2)))) <= 1.0
      GROUP BY r.id)
SELECT r.id, r."incidentId", coalesce(n.k, 0) AS nearby_vehicles FROM r LEFT JOIN n USING (id)
"""

_WIN_V = f"""SELECT * FROM ({_V}) WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL"""

DEVICE_WINDOW_STATS_SQL = f"""
SELECT "deviceId", time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS max_speed
FROM ({_WIN_V}) GROUP BY 1, 2, 3
"""

WEATHER_WINDOW_STATS_SQL = f"""
WITH w AS (SELECT * FROM ({_W}) WHERE "timestamp" IS NOT NULL AND "weatherCondition" IS NOT NULL),
x AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") - INTERVAL 5 MINUTE * k AS window_start
      FROM w, range(0, 3) AS t(k))
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, "weatherCondition", count(*) AS readings,
       avg(temperature) AS avg_temperature, max(precipitation) AS max_precipitation,
       avg("airQualityIndex") AS avg_air_quality
FROM x GROUP BY 1, 2, 3
"""

INCIDENT_WINDOW_COUNTS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS window_start, "incidentType", count(*) AS reports,
       count(DISTINCT "incidentId") AS incidents
FROM ({_E}) WHERE "timestamp" IS NOT NULL AND "incidentStatus" = 'Active' AND "incidentType" IS NOT NULL
  AND "incidentType" <> 'None'
GROUP BY 1, 2
"""

INCIDENT_CURRENT_STATUS_SQL = f"""
WITH r AS (SELECT * FROM ({_E}) WHERE "incidentId" IS NOT NULL AND "timestamp" IS NOT NULL AND "incidentType" IS DISTINCT FROM 'None'),
o AS (SELECT *, row_number() OVER (PARTITION BY "incidentId" ORDER BY "timestamp" DESC,
                CASE WHEN "incidentStatus" = 'Resolved' THEN 0 ELSE 1 END, id) AS rn,
             min("timestamp") OVER (PARTITION BY "incidentId") AS first_reported,
             max("timestamp") OVER (PARTITION BY "incidentId") AS last_update,
             count(*) OVER (PARTITION BY "incidentId") AS reports
      FROM r)
SELECT "incidentId", "incidentType", severity, "incidentStatus" AS status, first_reported, last_update, reports
FROM o WHERE rn = 1
"""

DEVICE_STATE_UPSERT_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY "deviceId" ORDER BY "timestamp" DESC, id) AS rn,
                  count(*) OVER (PARTITION BY "deviceId") AS readings
           FROM ({_WIN_V}))
SELECT "deviceId", "timestamp" AS last_time, location.latitude AS latitude, location.longitude AS longitude,
       speed, make, model, readings
FROM o WHERE rn = 1
"""

