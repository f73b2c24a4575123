"""Streaming ingestion: topic log -> decoded feed records -> Parquet, one query per feed.

Each feed is its own streaming query with its own checkpoint and data folder,
so feeds land and recover independently.  The plan per micro-batch is a scan of
new log messages, the decoding projection, an event-time watermark and a file
write: no shuffle and no state.  The watermark (2 minutes on ``timestamp``)
drops nothing, because no stateful operator follows it; late and repeated
messages are landed as they come.  The Parquet file sink commits each batch
to its ``_spark_metadata`` log, so a restart from the checkpoint lands exactly
the messages not landed before.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import ALL_FEEDS, Feed
from fleetlake.operators.decode import decode_feed

WATERMARK_DELAY = "2 minutes"
BOUNDED = {"availableNow": True}


@dataclass(frozen=True)
class Lake:
    """Folder layout of the lake: ``<root>/data/<topic>`` and ``<root>/checkpoints/<name>``.

    ``root`` may be any Hadoop file system URI (``file:``, ``hdfs:``, ``s3a:``);
    object-store credentials come from the Spark configuration.
    """

    root: str

    @property
    def data_root(self) -> str:
        return f"{self.root.rstrip('/')}/data"

    def data(self, name: str) -> str:
        return f"{self.data_root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/checkpoints/{name}"


def decode_stream(envelopes: DataFrame, feed: Feed, watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """Decoded records of one feed with the event-time watermark."""
    records = decode_feed(envelopes, feed)
    if watermark:
        records = records.withWatermark("timestamp", watermark)
    return records


def read_feed(spark: SparkSession, log, feed: Feed, watermark: str | None = WATERMARK_DELAY) -> DataFrame:
    """A feed's decoded record stream, aliased by its topic so joins can qualify columns."""
    return decode_stream(log.stream(spark, [feed.topic]), feed, watermark).alias(feed.topic)


def land(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder with a checkpoint (exactly-once file sink).

    ``trigger`` defaults to Spark's default micro-batch trigger; pass
    ``{"availableNow": True}`` for a bounded run or ``{"processingTime": "1 minute"}``
    to limit small files.
    """
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def ingest(spark: SparkSession, log, lake: Lake, feed: Feed, trigger: dict | None = None) -> StreamingQuery:
    """Start landing one feed from the log (earliest offset on a first run)."""
    records = read_feed(spark, log, feed)
    return land(records, lake.data(feed.topic), lake.checkpoint(feed.topic), trigger,
                query_name=f"ingest_{feed.topic}")


def await_all(queries: list[StreamingQuery], poll_s: float = 0.5) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error."""
    try:
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            if not any(q.isActive for q in queries):
                return
            time.sleep(poll_s)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def ingest_all(
    spark: SparkSession, log, lake: Lake, feeds: tuple[Feed, ...] = ALL_FEEDS, trigger: dict | None = None,
    wait: bool = True,
) -> list[StreamingQuery]:
    """Run the feed ingestions concurrently in one session, one query per feed."""
    queries: list[StreamingQuery] = []
    try:
        for feed in feeds:
            queries.append(ingest(spark, log, lake, feed, trigger))
    except BaseException:
        for q in queries:
            q.stop()
        raise
    if wait:
        await_all(queries)
    return queries


def run_bounded(spark: SparkSession, log, lake: Lake, feeds: tuple[Feed, ...] = ALL_FEEDS) -> dict[str, int]:
    """Land everything currently in the log for ``feeds`` and stop.

    Returns each feed's last committed micro-batch id (-1 when nothing ran).
    """
    queries = ingest_all(spark, log, lake, feeds, trigger=BOUNDED)
    out = {}
    for feed, q in zip(feeds, queries):
        progress = q.lastProgress
        out[feed.topic] = progress["batchId"] if progress else -1
    return out


def read_landed(spark: SparkSession, lake: Lake, feed: Feed) -> DataFrame:
    """The landed folder of a feed as one batch table (files committed by the sink)."""
    return spark.read.schema(feed.schema).parquet(lake.data(feed.topic))
