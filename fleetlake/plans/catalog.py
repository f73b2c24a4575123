"""Catalog crawl and SQL over the landed feed tables.

A crawl lists the folders under the lake's data root (checkpoints live
elsewhere and are never registered) and registers each as a view over its Parquet
files.  A view looks its folder up on every query, so rows that land after the
crawl are seen at once.  The schema comes from the landed files themselves.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.streaming.ingest import Lake

SQL_DIR = Path(__file__).with_name("sql")


def list_folders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(name, uri) of the sub-folders of ``root`` on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            out.append((name, status.getPath().toString()))
    return sorted(out)


def crawl(spark: SparkSession, lake: Lake, database: str) -> DataFrame:
    """Register one table per landed folder; return ``table_name, column_name, data_type, ordinal``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, uri in list_folders(spark, lake.data_root):
        table = f"`{database}`.`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{uri}`")
        for i, col in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name, col.name, col.dataType, i))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("ordinal", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_sql(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Run a stored query over the crawled tables of ``database``."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(sql_text(name))
    finally:
        spark.catalog.setCurrentDatabase(previous)
