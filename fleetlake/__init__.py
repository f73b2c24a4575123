"""fleetlake: connected-vehicle telemetry and research-assistant analytics on Spark.

The package turns a keyed message log of vehicle feeds into checkpointed Parquet
tables, audits the log, rebuilds trips from delta-encoded tracks, and runs the
search / validation / reporting jobs of a research assistant, all as DataFrame,
SQL and Structured Streaming plans.
"""

__all__ = ["feeds", "session"]
