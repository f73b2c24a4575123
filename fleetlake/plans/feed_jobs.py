"""Runnable feed jobs: each takes a session and a data folder and returns a DataFrame.

Jobs that land data run their streams to completion in a fresh folder under
the cluster's shared root (``spark.checkpoint.dir``) and return what landed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import feeds
from fleetlake.feeds import Feed
from fleetlake.operators import decode
from fleetlake.plans import catalog, day_tables
from fleetlake.session import run_folder, use_rocksdb_state, use_utc
from fleetlake.sources.topic_log import table_log
from fleetlake.streaming import ingest as ing
from fleetlake.streaming import stateful


def new_lake(spark: SparkSession, purpose: str) -> ing.Lake:
    return ing.Lake(run_folder(spark, purpose))


def land_feeds(spark: SparkSession, sf_dir: str, selected: tuple[Feed, ...], purpose: str) -> ing.Lake:
    """Land ``selected`` feeds from the stored log in a bounded run; return the lake."""
    use_utc(spark)
    lake = new_lake(spark, purpose)
    ing.run_bounded(spark, table_log(sf_dir), lake, selected)
    return lake


def distinct_feeds(spark: SparkSession, sf_dir: str, selected: tuple[Feed, ...], purpose: str) -> list[DataFrame]:
    """Feeds read as streams into tables that hold the earliest copy of each id, with all fields and ``copies``."""
    use_utc(spark)
    use_rocksdb_state(spark)
    folder = run_folder(spark, purpose)
    queries = [
        stateful.upsert_stream(
            decode.first_copies(table_log(sf_dir).stream(spark, [feed.topic]), feed),
            f"{folder}/changes/{feed.topic}", f"{folder}/checkpoints/{feed.topic}", ing.BOUNDED,
        )
        for feed in selected
    ]
    ing.await_all(queries)
    return [stateful.current_state(spark, f"{folder}/changes/{feed.topic}", ["id"]) for feed in selected]


def _landed(spark: SparkSession, sf_dir: str, feed: Feed) -> DataFrame:
    lake = land_feeds(spark, sf_dir, (feed,), f"ingest-{feed.name}")
    return ing.read_landed(spark, lake, feed)


def ingest_vehicle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the vehicle feed as a stream and return the landed rows."""
    return _landed(spark, sf_dir, feeds.VEHICLE)


def ingest_gps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the GPS feed as a stream and return the landed rows."""
    return _landed(spark, sf_dir, feeds.GPS)


def ingest_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the traffic-camera feed as a stream and return the landed rows."""
    return _landed(spark, sf_dir, feeds.TRAFFIC)


def ingest_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the weather feed as a stream and return the landed rows."""
    return _landed(spark, sf_dir, feeds.WEATHER)


def ingest_emergency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the emergency feed as a stream and return the landed rows."""
    return _landed(spark, sf_dir, feeds.EMERGENCY)


def landed_counts(spark: SparkSession, lake: ing.Lake, selected: tuple[Feed, ...] = feeds.ALL_FEEDS) -> DataFrame:
    """Per feed: rows in its landed folder and rows whose every column is NULL."""
    parts = []
    for feed in selected:
        df = ing.read_landed(spark, lake, feed)
        all_null = F.lit(True)
        for c in feed.columns:
            all_null = all_null & F.col(c).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_landed"),
                F.count_if(all_null).alias("null_records"),
            ).select(F.lit(feed.topic).alias("feed"), "rows_landed", "null_records")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_all_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all five feeds concurrently; report rows landed and all-NULL rows per feed."""
    lake = land_feeds(spark, sf_dir, feeds.ALL_FEEDS, "ingest-all")
    return landed_counts(spark, lake)


def catalog_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land all feeds, crawl the data root and list every registered column."""
    lake = land_feeds(spark, sf_dir, feeds.ALL_FEEDS, "crawl")
    return catalog.crawl(spark, lake, database=f"lake_{uuid.uuid4().hex[:8]}")


def _sql_over(spark: SparkSession, lake: ing.Lake, query: str) -> DataFrame:
    database = f"lake_{uuid.uuid4().hex[:8]}"
    catalog.crawl(spark, lake, database)
    return catalog.run_sql(spark, query, database)


def _sql_over_landed(spark: SparkSession, sf_dir: str, selected: tuple[Feed, ...], query: str) -> DataFrame:
    return _sql_over(spark, land_feeds(spark, sf_dir, selected, f"sql-{query}"), query)


def _sql_over_distinct(spark: SparkSession, sf_dir: str, selected: tuple[Feed, ...], query: str) -> DataFrame:
    """The same over tables that hold each record id once."""
    lake = new_lake(spark, f"sql-{query}")
    for feed, records in zip(selected, distinct_feeds(spark, sf_dir, selected, f"distinct-{query}"), strict=True):
        records.select(*feed.columns).write.parquet(lake.data(feed.topic))
    return _sql_over(spark, lake, query)


def sql_vehicle_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle: readings, first and last seen and top speed, by SQL over the landed table."""
    return _sql_over_landed(spark, sf_dir, (feeds.VEHICLE,), "vehicle_summary")


def sql_speed_by_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average and top vehicle speed per weather condition over matching ticks."""
    return _sql_over_distinct(spark, sf_dir, (feeds.VEHICLE, feeds.WEATHER), "speed_by_weather")


def sql_active_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incidents currently Active, by type and severity."""
    return _sql_over_distinct(spark, sf_dir, (feeds.EMERGENCY,), "active_incidents")


def sql_latest_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vehicle's latest known position."""
    return _sql_over_landed(spark, sf_dir, (feeds.VEHICLE,), "latest_position")


def sql_weather_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily weather statistics per condition."""
    return _sql_over_distinct(spark, sf_dir, (feeds.WEATHER,), "weather_daily")


#: The log arrives in two loads; this is where the second one starts (UTC).
SECOND_LOAD = "2026-03-17 12:00:00"


def lake_daily_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the log in two parts into tables by day, and report records, devices and late additions per feed and day."""
    use_utc(spark)
    lake, database = new_lake(spark, "daily"), f"lake_{uuid.uuid4().hex[:8]}"
    log = table_log(sf_dir).batch(spark)
    second = F.col("log_time") >= F.lit(SECOND_LOAD).cast("timestamp")
    day_tables.load_day_tables(log.where(~second), lake, database, "first")
    day_tables.load_day_tables(log.where(second), lake, database, "second")
    return day_tables.day_summary(spark, database, "second")


def decode_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every log message with its common fields decoded and bad payloads quarantined."""
    use_utc(spark)
    return decode.decode_common(table_log(sf_dir).batch(spark))


def location_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed coordinates of every decodable vehicle record."""
    use_utc(spark)
    return decode.parse_locations(table_log(sf_dir).batch(spark, [feeds.VEHICLE.topic]))


# ---------------------------------------------------------------- reference SQL (DuckDB over feed_log)

def _landed_sql(feed: Feed) -> str:
    cols = ", ".join(f'"{c}"' for c in feed.columns)
    return f"SELECT {cols} FROM ({decode.feed_records_sql(feed)})"


VEHICLE_LANDED_SQL = _landed_sql(feeds.VEHICLE)
GPS_LANDED_SQL = _landed_sql(feeds.GPS)
TRAFFIC_LANDED_SQL = _landed_sql(feeds.TRAFFIC)
WEATHER_LANDED_SQL = _landed_sql(feeds.WEATHER)
EMERGENCY_LANDED_SQL = _landed_sql(feeds.EMERGENCY)

INGEST_ALL_FEEDS_SQL = f"""
WITH d AS ({decode.PARSED_LOG_SQL}),
     t(feed) AS (VALUES ('vehicle_data'), ('gps_data'), ('traffic_data'), ('weather_data'), ('emergency_data'))
SELECT t.feed, count(d.topic) AS rows_landed, count_if(d.topic IS NOT NULL AND d._t IS NULL) AS null_records
FROM t LEFT JOIN d ON d.topic = t.feed
GROUP BY t.feed
"""

VEHICLE_SUMMARY_REFERENCE_SQL = f"""
SELECT "deviceId", count(DISTINCT id) AS readings, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen, max(speed) AS top_speed
FROM ({VEHICLE_LANDED_SQL})
WHERE id IS NOT NULL AND "deviceId" IS NOT NULL
GROUP BY "deviceId"
"""

SPEED_BY_WEATHER_REFERENCE_SQL = f"""
WITH v AS ({decode.distinct_records_sql(feeds.VEHICLE)}),
     w AS ({decode.distinct_records_sql(feeds.WEATHER)})
SELECT w."weatherCondition", count(*) AS readings, avg(v.speed) AS avg_speed, max(v.speed) AS max_speed
FROM v JOIN w ON v."deviceId" = w."deviceId" AND v."timestamp" = w."timestamp"
WHERE w."weatherCondition" IS NOT NULL
GROUP BY w."weatherCondition"
"""

ACTIVE_INCIDENTS_REFERENCE_SQL = f"""
WITH e AS ({decode.distinct_records_sql(feeds.EMERGENCY)}),
r AS (SELECT * FROM e WHERE "incidentId" IS NOT NULL AND "timestamp" IS NOT NULL AND "incidentType" IS DISTINCT FROM 'None'),
c AS (SELECT *, row_number() OVER (PARTITION BY "incidentId" ORDER BY "timestamp" DESC,
                 CASE WHEN "incidentStatus" = 'Resolved' THEN 0 ELSE 1 END, id) AS rn FROM r)
SELECT "incidentType", severity, count(*) AS active_incidents
FROM c WHERE rn = 1 AND "incidentStatus" = 'Active'
GROUP BY "incidentType", severity
"""

LATEST_POSITION_REFERENCE_SQL = f"""
WITH v AS (SELECT * FROM ({VEHICLE_LANDED_SQL})
           WHERE "deviceId" IS NOT NULL AND "timestamp" IS NOT NULL AND location IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY "deviceId" ORDER BY "timestamp" DESC, id ASC NULLS LAST) AS rn FROM v)
SELECT "deviceId", "timestamp" AS latest_time, location.latitude AS latitude, location.longitude AS longitude
FROM r WHERE rn = 1
"""

WEATHER_DAILY_REFERENCE_SQL = f"""
WITH w AS ({decode.distinct_records_sql(feeds.WEATHER)})
SELECT CAST("timestamp" AS DATE) AS day, "weatherCondition", count(*) AS readings,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, sum(precipitation) AS total_precipitation
FROM w WHERE "timestamp" IS NOT NULL AND "weatherCondition" IS NOT NULL
GROUP BY 1, 2
"""

DAILY_TABLES_SQL = day_tables.day_summary_sql(SECOND_LOAD)

CATALOG_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('vehicle_data', 'id', 'string', 1), ('vehicle_data', 'deviceId', 'string', 2),
  ('vehicle_data', 'timestamp', 'timestamp', 3),
  ('vehicle_data', 'location', 'struct<latitude:double,longitude:double>', 4),
  ('vehicle_data', 'speed', 'double', 5), ('vehicle_data', 'direction', 'string', 6),
  ('vehicle_data', 'make', 'string', 7), ('vehicle_data', 'model', 'string', 8),
  ('vehicle_data', 'year', 'int', 9), ('vehicle_data', 'fuelType', 'string', 10),
  ('gps_data', 'id', 'string', 1), ('gps_data', 'deviceId', 'string', 2), ('gps_data', 'timestamp', 'timestamp', 3),
  ('gps_data', 'speed', 'double', 4), ('gps_data', 'direction', 'string', 5), ('gps_data', 'vehicleType', 'string', 6),
  ('traffic_data', 'id', 'string', 1), ('traffic_data', 'deviceId', 'string', 2),
  ('traffic_data', 'timestamp', 'timestamp', 3), ('traffic_data', 'cameraId', 'string', 4),
  ('traffic_data', 'location', 'struct<latitude:double,longitude:double>', 5), ('traffic_data', 'snapshot', 'string', 6),
  ('weather_data', 'id', 'string', 1), ('weather_data', 'deviceId', 'string', 2),
  ('weather_data', 'timestamp', 'timestamp', 3),
  ('weather_data', 'location', 'struct<latitude:double,longitude:double>', 4),
  ('weather_data', 'temperature', 'double', 5), ('weather_data', 'humidity', 'double', 6),
  ('weather_data', 'weatherCondition', 'string', 7), ('weather_data', 'precipitation', 'double', 8),
  ('weather_data', 'windSpeed', 'double', 9), ('weather_data', 'airQualityIndex', 'double', 10),
  ('emergency_data', 'id', 'string', 1), ('emergency_data', 'deviceId', 'string', 2),
  ('emergency_data', 'incidentId', 'string', 3), ('emergency_data', 'incidentType', 'string', 4),
  ('emergency_data', 'timestamp', 'timestamp', 5),
  ('emergency_data', 'location', 'struct<latitude:double,longitude:double>', 6),
  ('emergency_data', 'incidentStatus', 'string', 7), ('emergency_data', 'severity', 'string', 8),
  ('emergency_data', 'description', 'string', 9)
) AS t(table_name, column_name, data_type, ordinal)
"""
