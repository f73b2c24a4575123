"""Decoding of log envelopes into typed feed records.

The same expressions serve batch reads of the log, streaming ingestion and the
audits, so every job sees a payload the same way.  Decoding is a projection:
it never shuffles and never drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import COMMON, Feed
from fleetlake.functions import json_fields as J

LOG_POSITION = ["topic", "partition_id", "log_offset", "log_time"]


def _object(df_value: Column) -> Column:
    return J.parse_object(J.payload_text(df_value))


def decoded_columns(obj: Column, feed: Feed) -> list[Column]:
    return [J.read_field(obj, name, kind) for name, kind in feed.fields]


def decode_feed(envelopes: DataFrame, feed: Feed, keep: list[str] | None = None) -> DataFrame:
    """Feed records in the feed's landed column order.

    A NULL, empty, non-JSON or non-object payload gives a row of NULLs; a
    wrongly typed field is NULL on its own.  ``keep`` carries envelope columns
    (for instance the log position) in front of the record.
    """
    keep = keep or []
    with_obj = envelopes.select(*keep, _object(F.col("msg_value")).alias("_obj"))
    return with_obj.select(*keep, *decoded_columns(F.col("_obj"), feed))


def decode_common(envelopes: DataFrame) -> DataFrame:
    """Every envelope with the fields all feeds share, and a quarantine of bad payloads.

    ``corrupt`` is true for a non-empty payload that is not one JSON object
    (malformed, truncated, a scalar, ``null`` or an array); ``corrupt_text``
    then holds the payload text.  NULL or empty payloads are not corrupt.
    """
    text = J.payload_text(F.col("msg_value"))
    base = envelopes.select(
        "topic", "partition_id", "log_offset", text.alias("_text"), J.parse_object(text).alias("_obj")
    )
    corrupt = (F.length(F.col("_text")) > 0) & F.col("_obj").isNull()
    return base.select(
        "topic",
        "partition_id",
        "log_offset",
        *decoded_columns(F.col("_obj"), COMMON),
        F.coalesce(corrupt, F.lit(False)).alias("corrupt"),
        F.when(corrupt, F.col("_text")).alias("corrupt_text"),
    )


def parse_locations(envelopes: DataFrame) -> DataFrame:
    """Typed coordinates of every record that is a JSON object.

    latitude and longitude come from a ``location`` array of exactly two
    numbers; any other value (absent, null, empty, one or three elements, text
    such as "48.1,11.5") gives NULLs.
    """
    objs = envelopes.select("partition_id", "log_offset", _object(F.col("msg_value")).alias("_obj"))
    loc = J.location_field(F.col("_obj"))
    return objs.where(F.col("_obj").isNotNull()).select(
        "partition_id",
        "log_offset",
        loc.getField("latitude").alias("latitude"),
        loc.getField("longitude").alias("longitude"),
    )


def first_copy_per_id(records: DataFrame, key: list[str], order: list[str], fields: list[str]) -> DataFrame:
    """One row per key, fields taken from the earliest copy in ``order``; adds ``copies``.

    Copies are reduced before the shuffle, so a key stored many times never
    gathers them in one task.  Only ``fields`` travel: leave out what is not needed.
    """
    pick = F.min_by(F.struct(*[F.col(c) for c in fields]), F.struct(*[F.col(c) for c in order]))
    return records.groupBy(*key).agg(pick.alias("_first"), F.count(F.lit(1)).alias("copies")).select(
        *key, *[F.col(f"_first.{c}").alias(c) for c in fields if c not in key], "copies"
    )


def first_copies(envelopes: DataFrame, feed: Feed, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null id of a feed: the fields of its earliest copy in log order, and ``copies``.

    Copies are redeliveries of the same message.  Takes a batch of the log or, for
    update mode, a stream of it.  ``columns`` are the wanted fields besides the id.
    """
    order = ["log_time", "partition_id", "log_offset"]
    decoded = decode_feed(envelopes.where(F.col("topic") == feed.topic), feed, keep=order)
    fields = [c for c in feed.columns if c != "id" and (columns is None or c in columns)]
    return first_copy_per_id(decoded.where(F.col("id").isNotNull()), ["id"], order, fields)


def feed_records(
    envelopes: DataFrame, feed: Feed, distinct_ids: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Decoded records of one feed; with ``distinct_ids`` the earliest copy of each non-null id.

    ``envelopes`` may hold every topic; only the feed's topic is read, and that
    filter reaches the Parquet scan.  ``columns`` are the wanted fields besides the id.
    """
    wanted = [c for c in feed.columns if c == "id" or columns is None or c in columns]
    if not distinct_ids:
        return decode_feed(envelopes.where(F.col("topic") == feed.topic), feed).select(*wanted)
    return first_copies(envelopes, feed, columns).select(*wanted)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same decoding written for DuckDB over a ``feed_log`` view, used by tests
# as an independent statement of what decoding returns.  Times come out as
# naive UTC timestamps.

_SQL_NUMBER_TYPES = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"
_SQL_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"


def sql_field(name: str, kind: str) -> str:
    p = f"'$.\"{name}\"'"
    if kind == "string":
        return f"CASE WHEN json_type(_t, {p}) = 'VARCHAR' THEN json_extract_string(_t, {p}) END"
    if kind == "number":
        return f"CASE WHEN json_type(_t, {p}) IN {_SQL_NUMBER_TYPES} THEN CAST(json_extract(_t, {p}) AS DOUBLE) END"
    if kind == "integer":
        return f"CASE WHEN json_type(_t, {p}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(_t, {p}) AS INTEGER) END"
    if kind == "timestamp":
        s = f"(CASE WHEN json_type(_t, {p}) = 'VARCHAR' THEN json_extract_string(_t, {p}) END)"
        zoned = f"(CASE WHEN regexp_matches({s}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {s} ELSE {s} || 'Z' END)"
        return (f"CASE WHEN regexp_full_match({s}, '{_SQL_ISO}') "
                f"THEN (TRY_CAST({zoned} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END")
    if kind == "location":
        e0, e1 = f"'$.\"{name}\"[0]'", f"'$.\"{name}\"[1]'"
        return (f"CASE WHEN json_type(_t, {p}) = 'ARRAY' AND json_array_length(_t, {p}) = 2 "
                f"AND json_type(_t, {e0}) IN {_SQL_NUMBER_TYPES} AND json_type(_t, {e1}) IN {_SQL_NUMBER_TYPES} "
                f"THEN {{'latitude': CAST(json_extract(_t, {e0}) AS DOUBLE), "
                f"'longitude': CAST(json_extract(_t, {e1}) AS DOUBLE)}} END")
    raise ValueError(kind)


# Each message with its text (_t) when the payload is one JSON object.
PARSED_LOG_SQL = """
SELECT topic, partition_id, log_offset, msg_key, msg_value, (log_time AT TIME ZONE 'UTC') AS log_time,
       CASE WHEN json_valid(decode(msg_value)) AND json_type(decode(msg_value)) = 'OBJECT'
            THEN decode(msg_value) END AS _t
FROM feed_log
"""


def _decoded_sql(feed: Feed, where: str) -> str:
    cols = ",\n       ".join(f"{sql_field(n, k)} AS \"{n}\"" for n, k in feed.fields)
    return (f"SELECT topic, partition_id, log_offset, log_time,\n       {cols}\n"
            f"FROM ({PARSED_LOG_SQL}) {where}")


def feed_records_sql(feed: Feed) -> str:
    """DuckDB: every message of a feed decoded (log position columns first)."""
    return _decoded_sql(feed, f"WHERE topic = '{feed.topic}'")


def distinct_records_sql(feed: Feed) -> str:
    """DuckDB: one record per non-null id of a feed, the earliest copy in log order."""
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY id "
            f"ORDER BY log_time, partition_id, log_offset) AS _rn FROM ({feed_records_sql(feed)}) WHERE id IS NOT NULL) "
            f"WHERE _rn = 1")


COMMON_RECORDS_SQL = _decoded_sql(COMMON, "")

DECODE_JSON_SQL = f"""
WITH d AS ({PARSED_LOG_SQL})
SELECT topic, partition_id, log_offset,
       {sql_field('id', 'string')} AS id,
       {sql_field('deviceId', 'string')} AS "deviceId",
       {sql_field('timestamp', 'timestamp')} AS "timestamp",
       (octet_length(msg_value) > 0 AND _t IS NULL) IS TRUE AS corrupt,
       CASE WHEN octet_length(msg_value) > 0 AND _t IS NULL THEN decode(msg_value) END AS corrupt_text
FROM d
"""

LOCATION_PARSE_SQL = f"""
WITH d AS ({PARSED_LOG_SQL})
SELECT partition_id, log_offset, loc.latitude AS latitude, loc.longitude AS longitude
FROM (SELECT partition_id, log_offset, {sql_field('location', 'location')} AS loc
      FROM d WHERE topic = 'vehicle_data' AND _t IS NOT NULL)
"""
