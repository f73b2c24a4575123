"""Approximate answers stay inside their stated error; published envelopes decode back."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlake import feeds
from fleetlake.operators import approx, encode, telemetry
from fleetlake.operators.decode import decode_feed, feed_records
from fleetlake.sources.topic_log import table_log
from tests.conftest import data_root


def test_distinct_devices_within_five_percent(spark):
    log = table_log(f"{data_root()}/sf0.1").batch(spark)
    est = {r.hour_start: r.devices_est for r in approx.distinct_devices_per_hour(log).collect()}
    dec = decode_feed(log, feeds.COMMON).where("deviceId IS NOT NULL AND timestamp IS NOT NULL")
    exact = {r.h: r.n for r in dec.groupBy(F.date_trunc("hour", "timestamp").alias("h"))
             .agg(F.count_distinct("deviceId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_speed_quantiles_within_rank_error(spark):
    log = table_log(f"{data_root()}/sf0.1").batch(spark, [feeds.VEHICLE.topic])
    got = {r.deviceId: r for r in approx.speed_quantiles(log).collect()}
    recs = feed_records(log, feeds.VEHICLE).where("deviceId IS NOT NULL AND speed IS NOT NULL")
    speeds = {}
    for r in recs.select("deviceId", "speed").collect():
        speeds.setdefault(r.deviceId, []).append(r.speed)
    assert got.keys() == speeds.keys()
    for dev, vals in speeds.items():
        n = len(vals)
        assert got[dev].readings == n
        for q, v in ((0.5, got[dev].p50), (0.9, got[dev].p90)):
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_top_cameras_within_error(spark):
    log = table_log(f"{data_root()}/sf0.1").batch(spark, [feeds.TRAFFIC.topic])
    got = {r.cameraId: r.readings_est for r in approx.top_cameras(log).collect()}
    counts = {r.cameraId: r.n for r in feed_records(log, feeds.TRAFFIC).where("cameraId IS NOT NULL")
              .groupBy("cameraId").agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    assert len(got) == min(10, len(counts))
    assert all(counts[c] >= c10 - 0.001 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)
    assert all(c in got for c, k in counts.items() if k > c10 + 0.001 * n)


def _as_log(env):
    return env.select("topic", F.lit(0).alias("partition_id"), F.lit(0).cast("long").alias("log_offset"),
                      F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                      F.current_timestamp().alias("log_time"))


def test_clean_feeds_decode_to_the_same_records(spark):
    log = table_log(f"{data_root()}/odd").batch(spark)
    env = encode.clean_envelopes(log)
    for feed in feeds.ALL_FEEDS:
        want = feed_records(log, feed).where("id IS NOT NULL AND deviceId IS NOT NULL AND timestamp IS NOT NULL")
        back = decode_feed(_as_log(env.where(F.col("topic") == feed.topic + "_clean")), feed)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
        keys = env.where(F.col("topic") == feed.topic + "_clean").select(F.col("key").cast("string").alias("id"))
        assert keys.exceptAll(want.select("id")).count() == 0


def test_fan_out_decodes_to_the_readings(spark):
    log = table_log(f"{data_root()}/odd").batch(spark)
    readings = telemetry.readings_join(log)
    env = encode.fan_out(readings)
    assert env.count() == 5 * readings.count()
    veh = decode_feed(_as_log(env.where("topic = 'vehicle_data'")), feeds.VEHICLE).select(
        "deviceId", "timestamp", "speed", F.col("location.latitude").alias("latitude"))
    want = readings.select("deviceId", "timestamp", "speed",
                           F.when(F.col("longitude").isNotNull(), F.col("latitude")).alias("latitude"))
    assert veh.exceptAll(want).count() == 0 and want.exceptAll(veh).count() == 0
