"""Approximate aggregates with mergeable sketches (map-side partial, tiny shuffles)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import feeds
from fleetlake.operators.decode import decode_feed, feed_records

# Relative standard deviation of the HyperLogLog++ estimate (5 % is five deviations away).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_devices_per_hour(envelopes: DataFrame) -> DataFrame:
    dec = decode_feed(envelopes, feeds.COMMON).where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
    return dec.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.approx_count_distinct("deviceId", DISTINCT_RSD).cast("double").alias("devices_est")
    )


def speed_quantiles(envelopes: DataFrame) -> DataFrame:
    recs = feed_records(envelopes, feeds.VEHICLE, columns=["deviceId", "speed"]).where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9], QUANTILE_ACCURACY)
    return recs.groupBy("deviceId").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "deviceId", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def top_cameras(envelopes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` cameras by records.  Counting per camera is a partial aggregation
    whose shuffle holds one row per camera and task, so exact counts cost no more
    than a sketch here and are well inside the allowed error."""
    recs = feed_records(envelopes, feeds.TRAFFIC, columns=["cameraId"]).where(F.col("cameraId").isNotNull())
    counts = recs.groupBy("cameraId").agg(F.count(F.lit(1)).cast("double").alias("readings_est"))
    return counts.orderBy(F.col("readings_est").desc(), F.col("cameraId")).limit(top)
