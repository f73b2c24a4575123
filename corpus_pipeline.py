"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and encode documents.

Each stage takes the documents its predecessor kept.  ``run`` writes every stage's
result to the shared folder and reads it back, so a lost executor costs no more than
one stage.

All stages take null and empty texts, repeated rows and empty tables, and pass further
columns through.  Rows without an id are judged by their text for toxicity and stay in
the other stages.  Of documents under five words, or without text, exact copies go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.decontaminate import benchmark_overlaps
from fleetlake.llm.line_templates import drop_recurring_lines
from fleetlake.llm.near_duplicates import near_duplicate_classes
from fleetlake.llm.piece_encoding import encode_with_hashes
from fleetlake.llm.pieces import default_model, load_vocabulary
from fleetlake.llm.toxicity import fit_grades, harmless_texts
from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; rows without an id stay."""
    kept = documents.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.select([F.col(f"`{name}`") for name in documents.columns])


def remove_toxic(spark: SparkSession, documents: DataFrame, data: str) -> DataFrame:
    """Keep documents without toxic language, by a model fitted on the labelled ones."""
    labels = read_table(spark, data, "labels").select("doc_id", F.col("toxic").alias("grade"))
    return harmless_texts(documents, fit_grades(documents, labels))


def remove_recurring_lines(spark: SparkSession, documents: DataFrame, data: str) -> DataFrame:
    """Take lines out of documents that earlier ones have, and count characters anew."""
    shorter = drop_recurring_lines(documents, with_counts=False).withColumn("n_chars", F.length("text").cast("long"))
    return shorter.select([F.col(f"`{name}`") for name in documents.columns])


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, data: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return _without(documents, near_duplicate_classes(documents).where("doc_id <> class_id"))


def remove_contaminated(spark: SparkSession, documents: DataFrame, data: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item."""
    return _without(documents, benchmark_overlaps(documents, read_table(spark, data, "benchmark")))


def encode(spark: SparkSession, documents: DataFrame, data: str) -> DataFrame:
    """Token ids of the documents that are left, and the hash of the text they decode to."""
    return encode_with_hashes(documents, load_vocabulary(default_model()))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_recurring_lines),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    folder = run_folder(spark, "corpus")
    documents = read_table(spark, data, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
