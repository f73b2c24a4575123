"""Feed tables partitioned by day, filled by loads that can be repeated.

Each feed has one table in the catalog, stored under the lake's data root with a folder
per UTC day of ``timestamp``.  A load adds the records whose id the table doesn't hold
yet, as new files in the folders of their days; it never rewrites a file.  So late
records reach their own day, days without new records stay as they are, and a load that
is repeated, or was broken off, adds just what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import ALL_FEEDS, Feed
from fleetlake.operators.decode import distinct_records_sql, feed_records
from fleetlake.streaming.ingest import Lake

#: Columns that a day table has besides those of its feed.
LOAD_COLUMN, DAY_COLUMN = "load_name", "day"


def load_day_table(envelopes: DataFrame, feed: Feed, lake: Lake, database: str, load_name: str) -> None:
    """Add one feed's new records from a part of the log to its day table, creating the table if needed.

    Of several copies of an id the earliest in log order counts, and a stored record stays
    what it is.  Records without an id are left out; those without a timestamp are kept
    under a NULL day.  load_name tells later which load brought a record.
    """
    spark = envelopes.sparkSession
    table = f"{database}.{feed.topic}"
    records = feed_records(envelopes, feed)
    if spark.catalog.tableExists(table):
        # The table's ids come from one narrow column, whatever their days: a copy may carry another timestamp.
        records = records.join(spark.table(table).select("id"), "id", "left_anti")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    (
        records.select(*feed.columns, F.lit(load_name).alias(LOAD_COLUMN), F.to_date("timestamp").alias(DAY_COLUMN))
        # One or a few files a day: large days are split, small ones are put together.
        .hint("rebalance", DAY_COLUMN)
        .write.format("parquet")
        .mode("append")
        .partitionBy(DAY_COLUMN)
        .option("path", lake.data(feed.topic))
        .saveAsTable(table)
    )


def load_day_tables(
    envelopes: DataFrame, lake: Lake, database: str, load_name: str, selected: tuple[Feed, ...] = ALL_FEEDS
) -> None:
    """Add a part of the log to the day tables of the selected feeds."""
    for feed in selected:
        load_day_table(envelopes, feed, lake, database, load_name)


def day_summary(spark: SparkSession, database: str, load_name: str, selected: tuple[Feed, ...] = ALL_FEEDS) -> DataFrame:
    """Records and devices of every feed and day, and how many records the named load added."""
    parts = [
        f"""SELECT '{feed.topic}' AS feed, {DAY_COLUMN} AS day, count(*) AS records, count(DISTINCT deviceId) AS devices,
                   count_if({LOAD_COLUMN} = :load) AS added
            FROM {database}.{feed.topic} GROUP BY {DAY_COLUMN}"""
        for feed in selected
    ]
    return spark.sql(" UNION ALL ".join(parts), args={"load": load_name})


# ---------------------------------------------------------------- reference SQL (DuckDB)


def day_summary_sql(second_load: str) -> str:
    """DuckDB: the summary after two loads, the second one with the messages from a given UTC time on."""
    return " UNION ALL ".join(
        f"""SELECT '{feed.topic}' AS feed, CAST("timestamp" AS DATE) AS day, count(*) AS records,
                   count(DISTINCT "deviceId") AS devices, count_if(log_time >= TIMESTAMP '{second_load}') AS added
            FROM ({distinct_records_sql(feed)}) GROUP BY 2"""
        for feed in ALL_FEEDS
    )
