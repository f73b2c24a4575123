"""Trips as driven, and how long the next ones will take."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import geo
from fleetlake.operators import trips
from fleetlake.operators.telemetry import READINGS_JOIN_SQL
from fleetlake.session import run_folder

#: Readings meet trips by device and time bucket; longer trips are copied to more buckets.
BUCKET_SECONDS = 3600


def _bucket(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / (BUCKET_SECONDS * 1_000_000)).cast("long")


def readings_of_trips(summaries: DataFrame, plans: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings of a trip's vehicle from its departure to its end, with ``trip_id``.

    A reading within two trips comes twice.  The join's key holds a time bucket, so a
    vehicle that sends most of the readings spreads over many tasks.
    """
    spans = summaries.join(plans.select("trip_id", "depart_at"), "trip_id").where(F.col("end_time") >= F.col("depart_at"))
    spans = spans.select(
        "trip_id", F.col("device_id").alias("deviceId"), "depart_at", "end_time",
        F.explode(F.sequence(_bucket(F.col("depart_at")), _bucket(F.col("end_time")))).alias("bucket"),
    )
    placed = readings.withColumn("bucket", _bucket(F.col("timestamp")))
    during = F.col("timestamp").between(F.col("depart_at"), F.col("end_time"))
    return placed.join(spans, ["deviceId", "bucket"]).where(during).drop("bucket", "depart_at", "end_time")


def journey_report(steps: DataFrame, plans: DataFrame, readings: DataFrame) -> DataFrame:
    """Every planned trip with its distance, duration, speeds, weather, cameras and incidents."""
    spark = steps.sparkSession
    folder = run_folder(spark, "journeys")
    summaries = trips.summary(steps, plans).select("trip_id", "device_id", "duration_s", "end_time")
    distances = trips.distance(steps, plans).select("trip_id", "distance_km")
    summaries.join(distances, "trip_id", "left").write.parquet(f"{folder}/trips")
    driven = spark.read.parquet(f"{folder}/trips")
    incident = (F.col("incidentStatus") == "Active") & ~F.col("incidentType").eqNullSafe("None")
    readings_of_trips(driven, plans, readings).select(
        "trip_id", "speed", "temperature", "weatherCondition", "cameraId", incident.alias("incident")
    ).write.parquet(f"{folder}/readings")
    met = spark.read.parquet(f"{folder}/readings")
    figures = met.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        F.min("temperature").alias("min_temperature"),
        F.count_distinct("cameraId").alias("cameras"),
        F.count_if("incident").alias("incidents"),
    )
    weather = (
        met.where(F.col("weatherCondition").isNotNull()).groupBy("trip_id", "weatherCondition").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("trip_id").agg(F.min_by("weatherCondition", F.struct(-F.col("n"), "weatherCondition")).alias("main_weather"))
    )
    out = driven.join(figures, "trip_id", "left").join(weather, "trip_id", "left")
    return out.select(
        "trip_id", "device_id", "distance_km", "duration_s", _count("readings"), "avg_speed", "max_speed", "min_temperature",
        "main_weather", _count("cameras"), _count("incidents"),
    )


def _count(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


# ---------------------------------------------------------------- forecasts

_FEATURES = ["planned_steps", "planned_km", "open_end", "rush", "night"]


def _known_at_departure(plans: DataFrame) -> DataFrame:
    """What a plan says about a trip before it starts, as a feature vector."""
    degrees = [F.col(c) / F.lit(1e6) for c in ("origin_lat_e6", "origin_lon_e6", "dest_lat_e6", "dest_lon_e6")]
    hour = F.hour("depart_at")
    known = plans.select(
        "trip_id", "depart_at", F.col("planned_steps").cast("double"),
        F.coalesce(geo.haversine_km(*degrees), F.lit(0.0)).alias("planned_km"),
        (F.col("dest_lat_e6").isNull() | F.col("dest_lon_e6").isNull()).cast("double").alias("open_end"),
        hour.isin(7, 8, 9, 16, 17, 18).cast("double").alias("rush"),
        (hour.between(0, 5) | (hour >= 22)).cast("double").alias("night"),
    )
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(known).select("trip_id", "depart_at", "features")


def duration_forecast(steps: DataFrame, plans: DataFrame, now: str) -> DataFrame:
    """Seconds that trips departing from ``now`` (a UTC time) on will take, and what they took.

    A linear regression on what plans say, fitted on the trips that ended before.  Steps of
    forecast trips are only read for ``actual_s``.  Without ended trips forecasts are null.
    """
    spark = steps.sparkSession
    folder = run_folder(spark, "forecast")
    cut = F.lit(now).cast("timestamp")
    trips.summary(steps, plans).select("trip_id", "duration_s", "end_time").write.parquet(folder)
    driven = spark.read.parquet(folder)
    known = _known_at_departure(plans)
    past = known.join(driven.where(F.col("end_time") < cut), "trip_id").select("features", F.col("duration_s").cast("double").alias("label"))
    coming = known.where(F.col("depart_at") >= cut).join(driven.select("trip_id", "duration_s"), "trip_id")
    if past.isEmpty():
        forecast = coming.withColumn("prediction", F.lit(None).cast("double"))
    else:
        forecast = LinearRegression(regParam=1e-3, solver="normal").fit(past).transform(coming)
    not_negative = F.when(F.col("prediction") < 0, 0.0).otherwise(F.col("prediction"))
    return forecast.select("trip_id", not_negative.alias("predicted_s"), F.col("duration_s").alias("actual_s"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

JOURNEY_REPORT_SQL = f"""
WITH r AS ({READINGS_JOIN_SQL}), t AS ({trips.TRIP_SUMMARY_SQL}), d AS ({trips.TRIP_DISTANCE_SQL}),
m AS (SELECT t.trip_id, r.* FROM t JOIN trip_plans p USING (trip_id)
      JOIN r ON r."deviceId" = t.device_id AND r."timestamp" BETWEEN (p.depart_at AT TIME ZONE 'UTC') AND t.end_time),
w AS (SELECT trip_id, "weatherCondition", row_number() OVER (PARTITION BY trip_id ORDER BY count(*) DESC, "weatherCondition") AS k
      FROM m WHERE "weatherCondition" IS NOT NULL GROUP BY 1, 2),
f AS (SELECT trip_id, count(*) AS readings, avg(speed) AS avg_speed, max(speed) AS max_speed,
             min(temperature) AS min_temperature, count(DISTINCT "cameraId") AS cameras,
             count_if("incidentStatus" = 'Active' AND "incidentType" IS DISTINCT FROM 'None') AS incidents
      FROM m GROUP BY 1)
SELECT t.trip_id, t.device_id, d.distance_km, t.duration_s, coalesce(f.readings, 0) AS readings, f.avg_speed, f.max_speed,
       f.min_temperature, w."weatherCondition" AS main_weather, coalesce(f.cameras, 0) AS cameras,
       coalesce(f.incidents, 0) AS incidents
FROM t LEFT JOIN d USING (trip_id) LEFT JOIN f USING (trip_id) LEFT JOIN (SELECT * FROM w WHERE k = 1) w USING (trip_id)
"""
