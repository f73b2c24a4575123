"""Encoding feed records as keyed JSON envelopes and publishing them by topic.

Values are UTF-8 JSON objects with camelCase fields, NULLs written as null,
event times as zone-less UTC text with six fractional digits and locations as
``[latitude, longitude]``, so decoding a value with the feed's schema gives
the record back.  Ids derived from content (an MD5 of topic, device and time)
are stable across replays, so a re-run publishes identical keys and values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import feeds
from fleetlake.feeds import Feed
from fleetlake.operators.decode import feed_records

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}
ENVELOPE = ["topic", "key", "value"]


def location_array(lat: Column, lon: Column) -> Column:
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat, lon))


def json_value(fields: list[Column]) -> Column:
    return F.to_json(F.struct(*fields), JSON_OPTIONS).cast("binary")


def encode_records(records: DataFrame, feed: Feed, topic: str | None = None) -> DataFrame:
    """Envelopes ``topic, key, value`` for landed records of ``feed`` (key is the id)."""
    fields = []
    for name, kind in feed.fields:
        if kind == "location":
            fields.append(location_array(F.col(f"{name}.latitude"), F.col(f"{name}.longitude")).alias(name))
        else:
            fields.append(F.col(name))
    return records.select(
        F.lit(topic or feed.topic).alias("topic"), F.col("id").cast("binary").alias("key"), json_value(fields).alias("value")
    )


def clean_envelopes(envelopes: DataFrame, suffix: str = "_clean") -> DataFrame:
    """Each feed's valid records (id, device and time present), one per id, for the clean topics."""
    parts = []
    for feed in feeds.ALL_FEEDS:
        recs = feed_records(envelopes, feed).where(
            F.col("id").isNotNull() & F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull()
        )
        parts.append(encode_records(recs, feed, feed.topic + suffix))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stamp(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def fan_out(readings: DataFrame) -> DataFrame:
    """Five envelopes per wide reading, one per topic, with replay-stable ids."""
    loc = location_array(F.col("latitude"), F.col("longitude"))
    per_topic = {
        "vehicle_data": [F.col("speed").alias("speed"), loc.alias("location")],
        "gps_data": [F.col("gps_speed").alias("speed")],
        "traffic_data": [F.col("cameraId").alias("cameraId"), loc.alias("location")],
        "weather_data": [loc.alias("location"), F.col("temperature").alias("temperature"),
                         F.col("humidity").alias("humidity"), F.col("weatherCondition").alias("weatherCondition")],
        "emergency_data": [loc.alias("location"), F.col("incidentType").alias("incidentType"),
                           F.col("incidentStatus").alias("incidentStatus")],
    }
    rows = []
    for topic, extra in per_topic.items():
        rid = F.md5(F.concat(F.lit(f"{topic}:"), F.col("deviceId"), F.lit(":"), _stamp(F.col("timestamp"))))
        value = json_value([rid.alias("id"), F.col("deviceId"), F.col("timestamp"), *extra])
        rows.append(F.struct(F.lit(topic).alias("topic"), rid.cast("binary").alias("key"), value.alias("value")))
    return readings.select(F.inline(F.array(*rows)))


def publish(envelopes: DataFrame, sink) -> None:
    """Write envelopes routed by their topic column.

    ``sink`` is a ``FileLog`` (Parquet partitioned by topic) or a ``KafkaLog``.
    """
    from fleetlake.sources.topic_log import FileLog, KafkaLog

    if isinstance(sink, KafkaLog):
        envelopes.select("topic", "key", "value").write.format("kafka").options(**sink.writer_options()).save()
    elif isinstance(sink, FileLog):
        envelopes.select("topic", "key", "value").write.mode("append").partitionBy("topic").parquet(sink.folder)
    else:
        raise TypeError(f"unsupported sink: {sink!r}")
