"""Removal of lines that recur across documents, by a tree of line templates.

A line's template is found in a tree of fixed depth: by its number of words, by its
leading words, and by the line with its variable fields (words with a digit, such as
dates, counts and identifiers) replaced by a mark.  So ``Page 3 of 12`` and
``Page 10 of 12`` are the same template.  A template that occurs in several
documents stays where it came first, in the smallest id, and is dropped elsewhere.

All steps are DataFrame functions.  What is shuffled for the search are short keys;
templates are pre-aggregated before they meet, and whole texts move once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

#: Shorter lines, such as list marks and single words, recur by chance.
MIN_WORDS = 4
LEADING_WORDS = 2
_VARIABLE_FIELD = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_KEY = ["n_words", "leading", "template"]


def template_key(line: Column) -> list[Column]:
    """The path of a line through the template tree; words are what spaces separate."""
    words = F.trim(line)
    generalised = F.when(words.rlike("[0-9]"), F.regexp_replace(words, _VARIABLE_FIELD, "<*>")).otherwise(words)
    return [
        (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit(""))) + 1).alias("n_words"),
        F.xxhash64(F.substring_index(generalised, " ", LEADING_WORDS)).alias("leading"),
        F.xxhash64(generalised).alias("template"),
    ]


def drop_recurring_lines(documents: DataFrame, min_words: int = MIN_WORDS, with_counts: bool = True) -> DataFrame:
    """Documents without the lines whose template an earlier document has.

    Returns all columns of the input with a shorter ``text``, and with_counts also
    ``n_lines`` and ``n_dropped`` (replaced if the input has columns of these names).  Lines under
    min_words words stay, and so do all lines of a document's own that only
    repeat within it.  A null text stays null with 0 lines; a text of which
    nothing is left is empty.  Rows without an id keep their lines.  An id must
    not stand for different texts.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "line-templates")
    lines = documents.where("doc_id is not null and text is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")
    )
    keyed = lines.select("doc_id", "line_no", *template_key(F.col("line"))).where(F.col("n_words") >= min_words)
    keyed.write.parquet(folder)
    keyed = spark.read.parquet(folder)
    recurring = (
        keyed.groupBy(*_KEY)
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
        .drop("last_doc")
    )
    dropped = (
        keyed.join(recurring, _KEY)
        .where("doc_id <> first_doc")
        .groupBy(F.col("doc_id").alias("_dropped_of"))
        .agg(F.collect_set("line_no").alias("_dropped"))
    )
    all_lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_dropped"))
    shorter = F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
    found = documents.join(dropped, F.col("doc_id") == F.col("_dropped_of"), "left").withColumn(
        "_lines", F.when(F.col("_dropped").isNotNull(), all_lines)
    )
    if with_counts:
        found = found.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(all_lines))).withColumn(
            "n_dropped", F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped"))
        )
    return (
        found.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(shorter))
        .drop("_dropped_of", "_dropped", "_lines")
    )


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Every document without boilerplate: menus, notices and passages that other documents already have."""
    return drop_recurring_lines(read_table(spark, data, "documents").select("doc_id", "text"))
