"""De-duplicated feed tables that streams keep up to date, and the tables built on them.

A redelivered copy may be read before the copy that stands first in the log, and
copies come however late, so no watermark may close an id.  The streams
therefore aggregate in *update* mode: the state store keeps one row per id
and each micro-batch emits only the ids it changed.  Those go to a changelog
table through ``foreachBatch``: batch ``n`` is written to ``<table>/batch_id=n``
in overwrite mode, so a replayed batch rewrites the same files and changes
nothing.  The table's current state is, per key, the row of the latest batch.

Window statistics and the incident and device tables aggregate that state, so a
late record counts in them and an earlier copy takes the place of a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def changelog_writer(table: str):
    """foreachBatch function that writes each batch's changed rows idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return write


def upsert_stream(updates: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start a query that merges an update-mode aggregation into a keyed changelog table."""
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(table))
    )
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_state(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """Per key, the row written by the latest micro-batch."""
    log = spark.read.parquet(table)
    cols = [c for c in log.columns if c not in key and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id"))
    return log.groupBy(*key).agg(latest.alias("_r")).select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def device_window_stats(vehicle: DataFrame, minutes: int = 5) -> DataFrame:
    """Readings, average and top speed per vehicle and window."""
    records = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return records.groupBy("deviceId", F.window("timestamp", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("speed").alias("avg_speed"), F.max("speed").alias("max_speed")
    ).select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "readings", "avg_speed", "max_speed")


def weather_window_stats(weather: DataFrame, minutes: int = 15, slide: int = 5) -> DataFrame:
    """Weather statistics per sliding window and condition."""
    records = weather.where(F.col("timestamp").isNotNull() & F.col("weatherCondition").isNotNull())
    window = F.window("timestamp", f"{minutes} minutes", f"{slide} minutes")
    return records.groupBy(window.alias("w"), "weatherCondition").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("precipitation").alias("max_precipitation"),
        F.avg("airQualityIndex").alias("avg_air_quality"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "weatherCondition",
             "readings", "avg_temperature", "max_precipitation", "avg_air_quality")


def incident_window_counts(emergency: DataFrame) -> DataFrame:
    """Active reports and distinct incidents per hour and incident type."""
    records = emergency.where(
        F.col("timestamp").isNotNull() & (F.col("incidentStatus") == "Active") & (F.col("incidentType") != "None")
    )
    return records.groupBy(F.window("timestamp", "1 hour").alias("w"), "incidentType").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("incidentId").alias("incidents")
    ).select(F.col("w.start").alias("window_start"), "incidentType", "reports", "incidents")


def incident_status(emergency: DataFrame) -> DataFrame:
    """Per incident its current report (the latest, then a resolved one, then the smallest id), times and reports."""
    records = emergency.where(
        F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull() & ~F.col("incidentType").eqNullSafe("None")
    )
    order = F.struct(
        (-F.unix_micros("timestamp")).alias("t"),
        F.when(F.col("incidentStatus") == "Resolved", 0).otherwise(1).alias("r"),
        F.col("id").alias("id"),
    )
    current = F.min_by(F.struct("incidentType", "severity", F.col("incidentStatus").alias("status")), order)
    return records.groupBy("incidentId").agg(
        current.alias("c"),
        F.min("timestamp").alias("first_reported"),
        F.max("timestamp").alias("last_update"),
        F.count(F.lit(1)).alias("reports"),
    ).select("incidentId", "c.incidentType", "c.severity", "c.status", "first_reported", "last_update", "reports")


def device_state(vehicle: DataFrame) -> DataFrame:
    """Per vehicle its latest record (ties by smallest id) and the number of readings."""
    records = vehicle.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct((-F.unix_micros("timestamp")).alias("t"), F.col("id").alias("id"))
    latest = F.min_by(
        F.struct(F.col("timestamp").alias("last_time"), F.col("location.latitude").alias("latitude"),
                 F.col("location.longitude").alias("longitude"), "speed", "make", "model"),
        order,
    )
    return records.groupBy("deviceId").agg(latest.alias("l"), F.count(F.lit(1)).alias("readings")).select(
        "deviceId", "l.last_time", "l.latitude", "l.longitude", "l.speed", "l.make", "l.model", "readings"
    )
