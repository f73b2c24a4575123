"""Questions answered by a language model that asks for tools, all open questions one turn at a time.

Each pass sends every open question's messages to the model, runs the tools that the
replies ask for as joins over whole tables, and adds their results to the messages.
Questions whose reply asks for no tool are done.  The model is a function from
open questions to replies, so a service and a table of recorded replies serve alike.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.json_fields import parse_value
from fleetlake.operators import research, search

#: Takes open questions (``question_id, messages``) and the turn, from 1; returns ``question_id, content``.
Model = Callable[[DataFrame, int], DataFrame]

#: Turns after which a question that still asks for tools is given up.
MAX_TURNS = 20
NOTHING_FOUND = "Nothing found."
NO_INPUT = "The input is missing."
SAVED = "Saved."


def recorded_model(replies: DataFrame) -> Model:
    """A model that gives recorded replies (``question_id, turn, content``), copies counted once."""

    def reply(open_questions: DataFrame, turn: int) -> DataFrame:
        said = replies.where(F.col("turn") == turn).groupBy("question_id").agg(F.min("content").alias("content"))
        return said.join(open_questions.select("question_id"), "question_id", "left_semi")

    return reply


def tool_requests(replies: DataFrame) -> DataFrame:
    """question_id, place, tool, input: the tools that replies ask for, in order; a blank input is null."""
    blocks = F.try_variant_get(parse_value(F.col("content")), "$", "array<variant>")

    def text(path: str) -> Column:
        return F.try_variant_get("block", path, "string")

    given = F.coalesce(text("$.input.query"), text("$.input.data"))
    return (
        replies.select("question_id", F.posexplode(blocks).alias("place", "block"))
        .where(text("$.type") == "tool_use")
        .select("question_id", "place", text("$.name").alias("tool"), F.when(F.trim(given) != "", given).alias("input"))
    )


def run_tools(requests: DataFrame, corpus: DataFrame, scored: DataFrame, found_folder: str) -> DataFrame:
    """question_id, place, tool, input, output for every request.

    ``web_search`` lists title and url of the best documents, ``encyclopedia_lookup``
    gives the start of the best one, ``save_report`` confirms.  Unknown tools and missing
    inputs get a message that says so.  What the searches find is kept in found_folder.
    """
    sought = requests.where(F.col("tool").isin("web_search", "encyclopedia_lookup") & F.col("input").isNotNull())
    # Equal inputs are searched once; their hash serves as the question's id.
    asked = sought.select(F.col("input").alias("query")).distinct().select(F.xxhash64("query").alias("question_id"), "query")
    search.search(asked, corpus, scored=scored).write.parquet(found_folder)
    ranked = requests.sparkSession.read.parquet(found_folder)
    listed = ranked.join(corpus.select("doc_id", "title", "url"), "doc_id").groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.concat_ws(" ", "title", "url").alias("line")))).alias("lines")
    )
    found = (
        listed.select("question_id", F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("web_search"))
        .join(search.lookup(asked, corpus, ranked=ranked).select("question_id", "snippet"), "question_id", "left")
        .withColumnRenamed("question_id", "asked_id")
    )
    output = (
        F.when(~F.coalesce(F.col("tool").isin("web_search", "encyclopedia_lookup", "save_report"), F.lit(False)),
               F.concat(F.lit("There is no tool "), F.coalesce("tool", F.lit("without a name")), F.lit(".")))
        .when(F.col("input").isNull(), NO_INPUT)
        .when(F.col("tool") == "save_report", SAVED)
        .otherwise(F.coalesce(F.when(F.col("tool") == "web_search", F.col("web_search")).otherwise(F.col("snippet")), F.lit(NOTHING_FOUND)))
    )
    return requests.join(found, F.xxhash64("input") == F.col("asked_id"), "left").select(
        "question_id", "place", "tool", "input", output.alias("output")
    )


def answer_questions(prompts: DataFrame, corpus: DataFrame, model: Model, folder: str, max_turns: int = MAX_TURNS) -> DataFrame:
    """One structured response for each of the prompts (``question_id, messages``).

    ``status`` is ``answered``, ``invalid`` for an answer without the four fields
    (``error`` says why), ``no reply`` if the model stays silent, or ``unfinished`` after
    max_turns.  ``turns`` counts replies and ``tool_calls`` requests.  Every turn is written
    under folder, the requests with their results as ``<folder>/calls``.
    """
    spark = prompts.sparkSession
    scored = search.store_scores(corpus, f"{folder}/index")
    prompts.select("question_id", "messages").write.parquet(f"{folder}/open/turn=1")
    last = []
    for turn in range(1, max_turns + 1):
        waiting = spark.read.parquet(f"{folder}/open/turn={turn}")
        model(waiting, turn).select("question_id", "content").write.parquet(f"{folder}/replies/turn={turn}")
        replies = spark.read.parquet(f"{folder}/replies/turn={turn}")
        run_tools(tool_requests(replies), corpus, scored, f"{folder}/found/turn={turn}").write.parquet(f"{folder}/calls/turn={turn}")
        calls = spark.read.parquet(f"{folder}/calls/turn={turn}")
        results = calls.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("place", "tool", "output"))).alias("results"))
        said = F.array(F.struct(F.lit("ai").alias("role"), "content"))
        heard = F.transform("results", lambda r: F.struct(r["tool"].alias("role"), r["output"].alias("content")))
        last.append(waiting.join(calls, "question_id", "left_anti").select("question_id", F.lit(turn).alias("turn")))
        (
            waiting.join(results, "question_id").join(replies, "question_id")
            .select("question_id", F.concat("messages", said, heard).alias("messages"))
            .write.parquet(f"{folder}/open/turn={turn + 1}")
        )
        still_open = spark.read.parquet(f"{folder}/open/turn={turn + 1}")
        if still_open.isEmpty():
            break
    ended = reduce(DataFrame.unionAll, last).unionAll(still_open.select("question_id", F.lit(None).cast("int")))
    replies = spark.read.parquet(f"{folder}/replies")
    final = replies.join(ended, ["question_id", "turn"], "left_semi")
    checked = research.validate_responses(
        final.select(F.col("question_id").alias("output_id"), "question_id", F.col("content").alias("raw"))
    ).drop("output_id", "raw")
    n_replies = replies.groupBy("question_id").agg(F.count("*").alias("turns"))
    n_calls = spark.read.parquet(f"{folder}/calls").groupBy("question_id").agg(F.count("*").alias("tool_calls"))
    status = (
        F.when(F.col("turn").isNull(), "unfinished").when(F.col("valid").isNull(), "no reply")
        .when(F.col("valid"), "answered").otherwise("invalid")
    )
    return (
        ended.join(checked, "question_id", "left").join(n_replies, "question_id", "left").join(n_calls, "question_id", "left")
        .select(
            "question_id", status.alias("status"), "topic", "summary", "sources", "tools_used",
            F.coalesce("turns", F.lit(0)).alias("turns"), F.coalesce("tool_calls", F.lit(0)).alias("tool_calls"), "error",
        )
    )


def saved_reports(calls: DataFrame, questions: DataFrame) -> DataFrame:
    """question_id, report: a dated report for everything that the model asked to save."""
    kept = calls.where((F.col("tool") == "save_report") & F.col("input").isNotNull())
    return kept.join(questions.select("question_id", "asked_at"), "question_id").select(
        "question_id", research.render_report(F.col("asked_at"), F.col("input")).alias("report")
    )
