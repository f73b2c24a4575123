"""Runnable telemetry, log-audit and trip jobs over a data folder.

Feed records are decoded straight from the stored log with the same
expressions ingestion uses, so each job equals running it over the landed
tables, without landing first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake import feeds
from fleetlake.operators import convoys, deviation, journeys, log_audit, telemetry, trips
from fleetlake.operators.decode import feed_records, feed_records_sql
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.tables import read_table
from fleetlake.sources.topic_log import table_log


def _log(spark: SparkSession, sf_dir: str, topics: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return table_log(sf_dir).batch(spark, topics)


def readings_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One wide row per vehicle tick from the five feeds."""
    return telemetry.readings_join(_log(spark, sf_dir))


def tick_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle: complete and incomplete ticks and the feed most often missing."""
    return telemetry.tick_completeness(_log(spark, sf_dir))


def camera_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly records and distinct vehicles per traffic camera."""
    return telemetry.camera_activity(_log(spark, sf_dir, [feeds.TRAFFIC.topic]))


def geo_grid_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily readings and distinct vehicles per 0.1-degree cell."""
    return telemetry.geo_grid_density(_log(spark, sf_dir, [feeds.VEHICLE.topic]))


def air_quality_hotspots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twenty cells with the worst average air quality."""
    return telemetry.air_quality_hotspots(_log(spark, sf_dir, [feeds.WEATHER.topic]))


def fleet_mix_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct vehicles and readings per make, model and fuel type."""
    return telemetry.fleet_mix_summary(_log(spark, sf_dir, [feeds.VEHICLE.topic]))


def stop_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs of two or more consecutive slow vehicle readings."""
    return telemetry.stop_detection(_log(spark, sf_dir, [feeds.VEHICLE.topic]))


def incident_nearby_vehicles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Other vehicles within 1 km and 10 minutes of each active incident report."""
    return telemetry.incident_nearby_vehicles(_log(spark, sf_dir, [feeds.VEHICLE.topic, feeds.EMERGENCY.topic]))


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Offset holes per topic partition."""
    return log_audit.topic_offset_gaps(_log(spark, sf_dir))


def event_latency_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event-to-storage delay percentiles per topic."""
    return log_audit.event_latency_profile(_log(spark, sf_dir))


def late_row_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices whose records reach the log late, per topic."""
    return log_audit.late_row_audit(_log(spark, sf_dir))


def decode_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload problems per topic."""
    return log_audit.decode_error_summary(_log(spark, sf_dir))


def schema_drift_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unknown, missing and mistyped fields per topic."""
    return log_audit.schema_drift_audit(_log(spark, sf_dir))


def delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sent versus stored keys per topic."""
    return log_audit.delivery_report(read_table(spark, sf_dir, "send_ledger"), _log(spark, sf_dir))


def ledger_reconcile_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One reconciliation row per message key."""
    return log_audit.ledger_reconcile_keys(read_table(spark, sf_dir, "send_ledger"), _log(spark, sf_dir))


def feed_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest event and append time per topic partition, and their gap."""
    return log_audit.feed_freshness(_log(spark, sf_dir))


def _trip_inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return read_table(spark, sf_dir, "track_steps"), read_table(spark, sf_dir, "trip_plans")


def trip_running_clock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event time of every received step."""
    return trips.running_clock(*_trip_inputs(spark, sf_dir))


def trip_dead_reckon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dead-reckoned position of every received step."""
    return trips.dead_reckon(*_trip_inputs(spark, sf_dir))


def trip_arrival_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrival flag of every received step."""
    return trips.arrival_flags(*_trip_inputs(spark, sf_dir))


def trip_until_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Steps strictly before each trip's first arrival."""
    return trips.until_arrival(*_trip_inputs(spark, sf_dir))


def trip_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fleet's timed tracks, cut at first arrival and written as a table."""
    folder = run_folder(spark, "tracks")
    trips.rebuild(*_trip_inputs(spark, sf_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


def route_interpolate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Straight-line waypoints of every planned trip."""
    use_utc(spark)
    return trips.interpolate_route(read_table(spark, sf_dir, "trip_plans"))


def route_deviation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far every trip strayed from its planned route, to find detours."""
    return deviation.route_deviation(*_trip_inputs(spark, sf_dir))


def trip_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per planned trip."""
    return trips.summary(*_trip_inputs(spark, sf_dir))


def trip_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distance along each trip's dead-reckoned track."""
    return trips.distance(*_trip_inputs(spark, sf_dir))


def trip_speed_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and top speed between consecutive track points per trip."""
    return trips.speed_profile(*_trip_inputs(spark, sf_dir))


def track_feed_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuilt steps checked against the vehicle feed."""
    steps, plans = _trip_inputs(spark, sf_dir)
    vehicle = feed_records(_log(spark, sf_dir, [feeds.VEHICLE.topic]), feeds.VEHICLE, distinct_ids=False)
    return trips.feed_reconcile(steps, plans, vehicle)


def convoy_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trips that travelled together, grouped into convoys."""
    return convoys.convoys(*_trip_inputs(spark, sf_dir))


def journey_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every planned trip as driven, with the weather, cameras and incidents on its way."""
    return journeys.journey_report(*_trip_inputs(spark, sf_dir), readings_join(spark, sf_dir))


#: The moment up to which the stored trips are history.
FORECAST_FROM = "2026-03-22T00:00:00Z"


def trip_duration_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long trips will take, forecast at departure from trips that have ended."""
    return journeys.duration_forecast(*_trip_inputs(spark, sf_dir), FORECAST_FROM)


TRACK_FEED_RECONCILE_SQL = trips.track_feed_reconcile_sql(feed_records_sql(feeds.VEHICLE))
