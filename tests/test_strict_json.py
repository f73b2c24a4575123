"""Payloads and model answers must be exactly one JSON object."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from fleetlake import session
from fleetlake.functions.json_fields import location_field, parse_object, string_field


def decoded(spark, texts):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    obj = parse_object(F.col("t"))
    out = rows.select("k", string_field(obj, "id").alias("id"), location_field(obj).alias("location")).orderBy("k")
    return [(r.id, r.location and tuple(r.location)) for r in out.collect()]


def test_only_a_single_object_decodes(spark):
    bad = ['{"id":"c"} trailing', '{"id":"c"} {"id":"d"}', '{"id":"c"},{"id":"d"}', '{"id":"c"}] x', '{"id":"c"}} x', "[1]", "null", "", None]
    assert decoded(spark, bad) == [(None, None)] * len(bad)
    assert decoded(spark, [' {"id":"c"}\n']) == [("c", None)]


def test_locations_need_both_numbers(spark):
    texts = ['{"location":[null,11.5]}', '{"location":[47.1,null]}', '{"location":[47.1,11.5]}']
    assert [x[1] for x in decoded(spark, texts)] == [None, None, (47.1, 11.5)]


def test_long_text_values_decode(spark):
    row = spark.range(1).select(F.concat(F.lit('{"id":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')).alias("t"))
    assert row.select(F.length(string_field(parse_object(F.col("t")), "id"))).first()[0] == 21_000_000


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
