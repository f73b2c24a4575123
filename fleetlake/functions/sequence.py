"""Skew-safe ordered scans per entity (vehicle) over time.

A plain ``Window.partitionBy(device).orderBy(time)`` sorts each device in one
task, so one very busy device becomes one enormous task.  These helpers cut
each device's time line into fixed-width chunks, do the ordered work inside
each (device, chunk) with windows, and carry what crosses a chunk boundary
(the previous record, an open run or session) through a small per-chunk
summary table ordered with its own window.  Task size is then bounded by how
many records one device emits per chunk, not by how many it emits in total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 3600


def chunk_of(ts: Column, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def sessions(
    records: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``session_start``: a new session starts when a record is more than
    ``gap_seconds`` after the previous record of its key (equal gaps continue)."""
    df = records.withColumn("_chunk", chunk_of(F.col(ts), chunk_seconds))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(ts))
    gap = F.lit(gap_seconds * 1_000_000)
    prev = F.lag(F.col(ts)).over(w)
    df = df.withColumn(
        "_internal_start",
        prev.isNotNull() & ((F.unix_micros(F.col(ts)) - F.unix_micros(prev)) > gap),
    )
    df = df.withColumn(
        "_local_start",
        F.last(F.when(F.col("_internal_start"), F.col(ts)), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    summary = df.groupBy(key, "_chunk").agg(
        F.min(ts).alias("_first_ts"),
        F.max(ts).alias("_last_ts"),
        F.max(F.when(F.col("_internal_start"), F.col(ts))).alias("_last_internal"),
    )
    ws = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.lag("_last_ts").over(ws)
    summary = summary.withColumn(
        "_first_starts",
        prev_last.isNull() | ((F.unix_micros("_first_ts") - F.unix_micros(prev_last)) > gap),
    )
    summary = summary.withColumn(
        "_chunk_last_start",
        F.coalesce(F.col("_last_internal"), F.when(F.col("_first_starts"), F.col("_first_ts"))),
    )
    summary = summary.withColumn(
        "_open",
        F.last("_chunk_last_start", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    ).withColumn("_carried", F.lag("_open").over(ws))
    joined = df.join(summary.select(key, "_chunk", "_first_ts", "_first_starts", "_carried"), [key, "_chunk"])
    start = F.coalesce(
        F.col("_local_start"),
        F.when(F.col("_first_starts"), F.col("_first_ts")),
        F.col("_carried"),
    )
    return joined.withColumn("session_start", start).drop(
        "_chunk", "_internal_start", "_local_start", "_first_ts", "_first_starts", "_carried"
    )


def runs(
    records: DataFrame,
    key: str,
    order: list[str],
    flag: Column,
    chunk_ts: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Flagged records with ``run_start``: the ordering key (a struct of ``order``)
    of the first record of the maximal run of consecutive flagged records they
    belong to.  Unflagged records are dropped."""
    okey = F.struct(*[F.col(c) for c in order])
    df = records.withColumn("_flag", F.coalesce(flag, F.lit(False))).withColumn(
        "_chunk", chunk_of(F.col(chunk_ts), chunk_seconds)
    ).withColumn("_okey", okey)
    w = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c) for c in order])
    prev_flag = F.lag("_flag").over(w)
    # a run starts inside the chunk: flagged and the previous record in the chunk is not
    df = df.withColumn("_starts", F.col("_flag") & (prev_flag.isNull() | ~prev_flag))
    df = df.withColumn(
        "_local_start",
        F.last(F.when(F.col("_starts"), F.col("_okey")), ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    summary = df.groupBy(key, "_chunk").agg(
        F.min("_okey").alias("_first_key"),
        F.min_by("_flag", "_okey").alias("_first_flag"),
        F.max_by("_flag", "_okey").alias("_last_flag"),
        F.min(F.col("_flag").cast("int")).alias("_full"),
        F.max_by("_local_start", "_okey").alias("_suffix_start"),
    )
    ws = Window.partitionBy(key).orderBy("_chunk")
    prev_last = F.coalesce(F.lag("_last_flag").over(ws), F.lit(False))
    summary = summary.withColumn("_prev_last_flag", prev_last)
    candidate = F.when(~((F.col("_full") == 1) & F.col("_prev_last_flag")), F.col("_suffix_start"))
    summary = summary.withColumn(
        "_open", F.last(candidate, ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    summary = summary.withColumn(
        "_incoming", F.when(F.col("_first_flag") & F.col("_prev_last_flag"), F.lag("_open").over(ws))
    )
    flagged = df.where(F.col("_flag")).join(
        summary.select(key, "_chunk", "_first_key", "_incoming"), [key, "_chunk"]
    )
    start = F.when(
        (F.col("_local_start") == F.col("_first_key")) & F.col("_incoming").isNotNull(), F.col("_incoming")
    ).otherwise(F.col("_local_start"))
    return flagged.withColumn("run_start", start).drop(
        "_flag", "_chunk", "_okey", "_starts", "_local_start", "_first_key", "_incoming"
    )
