"""Exact nearest-rank percentiles that scale with the data.

The nearest-rank p-quantile of a group is the smallest value d such that at
least p of the group's values are <= d.  Holding every value of a group in one
buffer (what an exact percentile aggregate does) breaks when a group has
billions of rows, so this is done in two distributed passes over integer
values (microseconds):

1. count values per (group, coarse bucket of ``coarse`` units) and find, with a
   cumulative window over that small histogram, the bucket holding the target
   rank and the rank inside it;
2. count exact values inside only those target buckets and pick the value at
   that rank the same way.

Pass 2 sees at most ``coarse`` distinct values per group and quantile, however
large the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import shared_root


def nearest_rank(
    df: DataFrame, group: list[str], value: str, quantiles: dict[str, float], coarse: int = 1_000_000
) -> DataFrame:
    """Per group: ``n`` and one column per quantile name holding the nearest-rank value.

    ``value`` must be an integral column (for instance microseconds).
    """
    vals = df.select(*group, F.col(value).cast("long").alias("_v")).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", F.floor(F.col("_v") / F.lit(coarse)).cast("long"))
    # both passes read the values: cut the lineage once, in the shared checkpoint folder
    shared_root(vals.sparkSession)
    vals = vals.checkpoint(eager=True)
    hist = vals.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wcum = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(wcum)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*group))
    )
    qs = F.explode(F.array(*[F.struct(F.lit(k).alias("q"), F.lit(v).alias("p")) for k, v in quantiles.items()]))
    targets = hist.select("*", qs.alias("_q")).select(
        *group, "_b", "_c", "_cum", "_n", F.col("_q.q").alias("_qname"),
        F.greatest(F.lit(1), F.ceil(F.col("_q.p") * F.col("_n"))).cast("long").alias("_k"),
    )
    targets = targets.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))).select(
        *group, "_b", "_qname", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"), "_n"
    )
    # pass 2: exact values inside the target buckets only (one bucket per group and quantile;
    # AQE broadcasts it when its measured size is small)
    exact = vals.join(targets.select(*group, "_b").distinct(), [*group, "_b"], "left_semi")
    counts = exact.groupBy(*group, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w2 = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumn("_cum", F.sum("_c").over(w2))
    picked = counts.join(targets, [*group, "_b"]).where(
        (F.col("_cum") >= F.col("_r")) & (F.col("_cum") - F.col("_c") < F.col("_r"))
    )
    wide = picked.groupBy(*group).pivot("_qname", list(quantiles)).agg(F.first("_v"))
    sizes = hist.groupBy(*group).agg(F.first("_n").alias("n"))
    return sizes.join(wide, group, "left")


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)
