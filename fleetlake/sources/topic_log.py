"""The topic log as a DataFrame of envelopes, from Kafka or from stored log files.

An envelope row is ``topic, partition_id, log_offset, msg_key, msg_value, log_time``:
the position of a message in the log, its key and value bytes, and the broker's
append time.  Both transports produce exactly this shape, so decoding, landing
and auditing do not care where the log lives.

- ``KafkaLog`` subscribes to topics on a broker (needs the Kafka connector on
  the classpath).
- ``FileLog`` reads envelopes stored as Parquet files in a folder, as a batch
  table or as a file stream that picks up new files as they appear.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.sources.tables import stream_path

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("log_time", T.TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def log_order() -> list[Column]:
    """Order of messages in the log: append time, then partition, then offset."""
    return [F.col("log_time"), F.col("partition_id"), F.col("log_offset")]


@dataclass(frozen=True)
class FileLog:
    """Envelopes stored as Parquet files in ``folder``.

    ``file_glob`` selects the log files inside the folder (a streaming file source
    reads folders, not single files).  ``max_files_per_trigger`` bounds the
    size of one micro-batch.
    """

    folder: str
    file_glob: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def batch(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        df = (
            spark.read.schema(ENVELOPE_SCHEMA)
            .option("pathGlobFilter", self.file_glob)
            .parquet(self.folder)
        )
        return _only_topics(df, topics)

    def stream(self, spark: SparkSession, topics: list[str] | None = None) -> DataFrame:
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return _only_topics(reader.parquet(self.folder), topics)


@dataclass(frozen=True)
class KafkaLog:
    """Topics on a Kafka cluster.  Credentials and TLS go in ``options``."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)
    starting_offsets: str = "earliest"

    def reader_options(self, topics: list[str]) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "true",
        }
        opts.update(self.options)
        return opts

    def _envelopes(self, df: DataFrame) -> DataFrame:
        return df.select(
            "topic",
            F.col("partition").alias("partition_id"),
            F.col("offset").alias("log_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("log_time"),
        )

    def batch(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        opts = self.reader_options(topics)
        opts.setdefault("endingOffsets", "latest")
        return self._envelopes(spark.read.format("kafka").options(**opts).load())

    def stream(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        return self._envelopes(spark.readStream.format("kafka").options(**self.reader_options(topics)).load())

    def writer_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        opts.update(self.options)
        return opts


def _only_topics(df: DataFrame, topics: list[str] | None) -> DataFrame:
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df


def table_log(base_dir: str, table: str = "feed_log") -> FileLog:
    """The stored topic log table ``<table>.parquet`` of a data folder, a file or a folder of files."""
    return FileLog(stream_path(base_dir, table), file_glob="*")
