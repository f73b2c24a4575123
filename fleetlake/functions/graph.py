"""Connected groups of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import run_folder


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every node of the links ``a, b``: the smallest node it is connected to.

    In each pass a node takes the smallest group among its neighbours and then the
    group of that one, so chains halve.  Passes are written to the shared folder, which
    keeps the plan short and lets a lost executor repeat one pass only.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "groups")
    both = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")), F.struct(F.col("b").alias("node"), F.col("a").alias("near")))
    links.select(F.inline(both)).distinct().write.parquet(f"{folder}/links")
    neighbours = spark.read.parquet(f"{folder}/links")
    neighbours.groupBy("node").agg(F.least("node", F.min("near")).alias("group")).write.parquet(f"{folder}/0")
    done, number = False, 0
    while not done:
        groups = spark.read.parquet(f"{folder}/{number}")
        reached = (
            neighbours.join(groups.select(F.col("node").alias("near"), F.col("group").alias("offered")), "near")
            .groupBy("node").agg(F.min("offered").alias("offered"))
        )
        chosen = groups.join(reached, "node").select("node", F.col("group").alias("before"), F.least("group", "offered").alias("via"))
        onward = groups.select(F.col("node").alias("via"), "group")
        number += 1
        chosen.join(onward, "via").select("node", "group", "before").write.parquet(f"{folder}/{number}")
        done = spark.read.parquet(f"{folder}/{number}").where(F.col("group") < F.col("before")).isEmpty()
    return spark.read.parquet(f"{folder}/{number}").select("node", "group")
