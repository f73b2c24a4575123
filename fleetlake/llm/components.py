"""Connected components of a link table, by spreading smallest labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``a, b`` links with the smallest node it is connected to: ``node, component``.

    Each step takes the smallest label among a node's neighbours and then the
    label of that label, so long chains halve.  Every step is written to the
    shared folder, which keeps the lineage short and survives lost executors.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    links.selectExpr("a node", "b other").unionAll(links.selectExpr("b", "a")).distinct().write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    edges.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).write.parquet(f"{folder}/0")
    step = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{step}")
        near = (
            edges.join(labels.withColumnRenamed("node", "other"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        least = labels.join(near, "node").select("node", F.least("component", "near").alias("least"), "component")
        jumps = labels.selectExpr("node least", "component jump")
        moved = least.join(jumps, "least").select(
            "node", F.col("jump").alias("component"), (F.col("jump") < F.col("component")).alias("moved")
        )
        step += 1
        moved.write.parquet(f"{folder}/{step}")
        written = spark.read.parquet(f"{folder}/{step}")
        if not written.where("moved").limit(1).count():
            return written.select("node", "component")
