"""Readers for the Parquet tables of a data folder: ``<name>.parquet`` each, a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table's path for file streams, which take a plain path for a folder; a pattern matches a single file too."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
