"""How much of an answer its own evidence backs.

Terms of an answer are matched with those of its tool results and cited documents as
rows.  The evidence of an answer is never gathered in one place, so neither a long
document nor one that many answers cite makes a large row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import terms


def answer_terms(validated: DataFrame) -> DataFrame:
    """Valid answers with the distinct terms of their summaries and their distinct sources."""
    return validated.where("valid").select(
        "output_id",
        "question_id",
        F.array_distinct(terms(F.col("summary"))).alias("terms"),
        F.array_distinct("sources").alias("sources"),
    )


def _distinct_terms(rows: DataFrame, key: str, texts: list[str]) -> DataFrame:
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in texts])
    return rows.select(key, F.explode(F.array_distinct(terms(text))).alias("term")).distinct()


def grounding(answers: DataFrame, tool_calls: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per answer of ``answer_terms``: its terms, how many of them the evidence holds, their share, and the others.

    Evidence are the non-null results of all tool calls for the answer's question, and
    title and body of every document whose url is one of its sources, all crawls included.
    An answer without evidence has no backed term; one without terms has a NULL share.
    """
    by_term = answers.select("output_id", "question_id", "sources", F.explode("terms").alias("term"))
    results = tool_calls.where("tool_output is not null").join(answers.select("question_id"), "question_id", "left_semi")
    by_tools = by_term.join(_distinct_terms(results, "question_id", ["tool_output"]), ["question_id", "term"], "left_semi")
    cited = corpus.join(answers.select(F.explode("sources").alias("url")), "url", "left_semi")
    by_source = by_term.select("output_id", "term", F.explode("sources").alias("url")).join(
        _distinct_terms(cited, "url", ["title", "body"]), ["url", "term"], "left_semi"
    )
    found = reduce(DataFrame.unionAll, [rows.select("output_id", "term") for rows in (by_tools, by_source)]).distinct()
    backed = found.groupBy("output_id").agg(F.collect_list("term").alias("found"))
    n_terms, n_backed = F.size("terms").cast("long"), F.coalesce(F.size("found"), F.lit(0)).cast("long")
    return (
        answers.dropDuplicates(["output_id"])
        .join(backed, "output_id", "left")
        .select(
            "output_id",
            "question_id",
            n_terms.alias("terms"),
            n_backed.alias("backed"),
            F.when(n_terms > 0, n_backed / n_terms).alias("backed_share"),
            F.array_sort(F.array_except("terms", F.coalesce("found", F.array().cast("array<string>")))).alias("unbacked"),
        )
    )
