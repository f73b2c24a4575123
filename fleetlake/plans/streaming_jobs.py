"""Runnable streaming, publishing and warehouse jobs over a data folder.

Each job reads the stored log (or the questions table) as a file stream, runs
its queries to completion on a bounded trigger in a fresh folder under the
shared root, and returns the resulting table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import feeds
from fleetlake.operators import approx, encode, log_audit, search, telemetry
from fleetlake.plans import warehouse
from fleetlake.plans.feed_jobs import distinct_feeds, land_feeds
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.tables import read_table, stream_path
from fleetlake.sources.topic_log import FileLog, table_log
from fleetlake.streaming import ingest as ing
from fleetlake.streaming import stateful

BOUNDED = ing.BOUNDED


def stream_dedup_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every feed landed once per record id as it streams in, with copy counts."""
    tables = distinct_feeds(spark, sf_dir, feeds.ALL_FEEDS, "dedup")
    parts = [
        table.select(F.lit(feed.topic).alias("topic"), "id", "deviceId", "timestamp", "copies")
        for feed, table in zip(feeds.ALL_FEEDS, tables, strict=True)
    ]
    return reduce(DataFrame.unionByName, parts)


def device_window_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per vehicle and 5-minute window: readings, average and top speed."""
    return stateful.device_window_stats(*distinct_feeds(spark, sf_dir, (feeds.VEHICLE,), "device-windows"))


def weather_window_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per 15-minute window sliding by 5 minutes and weather condition."""
    return stateful.weather_window_stats(*distinct_feeds(spark, sf_dir, (feeds.WEATHER,), "weather-windows"))


def incident_window_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly active reports and distinct incidents per incident type."""
    return stateful.incident_window_counts(*distinct_feeds(spark, sf_dir, (feeds.EMERGENCY,), "incident-windows"))


def incident_current_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current status of every incident in the emergency stream."""
    return stateful.incident_status(*distinct_feeds(spark, sf_dir, (feeds.EMERGENCY,), "incidents"))


def device_state_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest state of every vehicle in the vehicle stream."""
    return stateful.device_state(*distinct_feeds(spark, sf_dir, (feeds.VEHICLE,), "device-state"))


def device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Activity sessions in the vehicle stream, split by silences over 10 minutes."""
    return telemetry.device_sessions(*distinct_feeds(spark, sf_dir, (feeds.VEHICLE,), "sessions"))


def speed_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vehicle and GPS streams paired per tick; how far the two speeds disagree."""
    return telemetry.speed_pairs(*distinct_feeds(spark, sf_dir, (feeds.VEHICLE, feeds.GPS), "speed-pairs"))


def answer_stream(questions: DataFrame, corpus: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Search a fixed corpus for a stream of questions; the best five documents go to ``<folder>/results``.

    Started again with the same folder, it goes on after the last question it answered.
    """
    scored = search.store_scores(corpus, f"{folder}/index")

    def answer(batch: DataFrame, batch_id: int) -> None:
        found = search.search(batch, corpus, scored=scored)
        found.write.mode("overwrite").parquet(f"{folder}/results/batch_id={batch_id}")

    writer = questions.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(answer)
    return (writer.trigger(**trigger) if trigger else writer).start()


def research_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Questions read as a stream, searched against the fixed corpus, top five appended per batch."""
    use_utc(spark)
    folder = run_folder(spark, "research-stream")
    schema = read_table(spark, sf_dir, "research_questions").schema
    questions = spark.readStream.schema(schema).parquet(stream_path(sf_dir, "research_questions"))
    ing.await_all([answer_stream(questions, read_table(spark, sf_dir, "corpus_docs"), folder, BOUNDED)])
    return spark.read.parquet(f"{folder}/results").select("question_id", "rank", "doc_id", "score")


def stream_watermark_late(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late rows (far behind their topic's event time so far) still land under the watermark."""
    use_utc(spark)
    lake = land_feeds(spark, sf_dir, feeds.ALL_FEEDS, "watermark")
    log = table_log(sf_dir).batch(spark)
    parts = []
    for feed in feeds.ALL_FEEDS:
        only = log.where(F.col("topic") == feed.topic)
        decoded = ing.decode_feed(only, feed, keep=["topic", "log_time", "partition_id", "log_offset"])
        flagged = log_audit.late_flags(decoded)
        landed = ing.read_landed(spark, lake, feed)
        sig = F.xxhash64(*[F.col(c) for c in feed.columns])
        late_sig = flagged.where("late").groupBy(sig.alias("sig")).agg(F.count(F.lit(1)).alias("n_late"))
        landed_sig = landed.groupBy(sig.alias("sig")).agg(F.count(F.lit(1)).alias("n_landed"))
        late_landed = late_sig.join(landed_sig, "sig").agg(
            F.coalesce(F.sum(F.least("n_late", "n_landed")), F.lit(0)).cast("long").alias("late_landed")
        )
        counts = flagged.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if("late").alias("late_rows"))
        landed_n = landed.agg(F.count(F.lit(1)).alias("rows_landed"))
        parts.append(
            counts.crossJoin(landed_n).crossJoin(late_landed).select(  # single-row aggregates
                F.lit(feed.topic).alias("topic"), "rows_in", "late_rows", "rows_landed", "late_landed"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reading_fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wide readings split into five keyed JSON envelopes each and published by topic."""
    use_utc(spark)
    readings = telemetry.readings_join(table_log(sf_dir).batch(spark))
    folder = run_folder(spark, "fan-out")
    encode.publish(encode.fan_out(readings), FileLog(folder))
    return spark.read.parquet(folder).select("topic", "key", "value")


def republish_clean_feeds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid, de-duplicated records of every feed published to the clean topics."""
    use_utc(spark)
    folder = run_folder(spark, "clean-feeds")
    encode.publish(encode.clean_envelopes(table_log(sf_dir).batch(spark)), FileLog(folder))
    return spark.read.parquet(folder).select("topic", "key", "value")


def warehouse_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed vehicle table copied into an in-process JDBC database, replacing its contents."""
    lake = land_feeds(spark, sf_dir, (feeds.VEHICLE,), "warehouse")
    flat = warehouse.flatten_location(ing.read_landed(spark, lake, feeds.VEHICLE))
    url = f"jdbc:derby:memory:fleet_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    warehouse.load_warehouse(flat, url, "vehicle_data", props)
    low, high = flat.agg(F.min("year"), F.max("year")).first()
    return warehouse.read_warehouse(spark, url, "vehicle_data", props, "year", None if low is None else (low, high))


def approx_distinct_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct reporting vehicles per hour across all feeds."""
    use_utc(spark)
    return approx.distinct_devices_per_hour(table_log(sf_dir).batch(spark))


def approx_speed_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of speed per vehicle."""
    use_utc(spark)
    return approx.speed_quantiles(table_log(sf_dir).batch(spark, [feeds.VEHICLE.topic]))


def approx_top_cameras(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten busiest traffic cameras."""
    use_utc(spark)
    return approx.top_cameras(table_log(sf_dir).batch(spark, [feeds.TRAFFIC.topic]))


STREAM_WATERMARK_LATE_SQL = f"""
WITH d AS ({log_audit.COMMON_RECORDS_SQL}),
m AS (SELECT topic, "timestamp",
             max("timestamp") OVER (PARTITION BY topic ORDER BY log_time, partition_id, log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d)
SELECT topic, count(*) AS rows_in,
       count_if(epoch_us("timestamp") < epoch_us(prior) - 120000000) AS late_rows,
       count(*) AS rows_landed,
       count_if(epoch_us("timestamp") < epoch_us(prior) - 120000000) AS late_landed
FROM m GROUP BY topic
"""
