"""Runnable research-assistant jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import assistant, grounding, research, search
from fleetlake.session import run_folder, use_utc
from fleetlake.sources.tables import read_table


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, name)


def search_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five best corpus documents per question by BM25, written as a table that later steps reuse."""
    questions, corpus = _t(spark, sf_dir, "research_questions"), _t(spark, sf_dir, "corpus_docs")
    folder = run_folder(spark, "search")
    scored = search.store_scores(corpus, folder, search.question_terms(questions))
    search.search(questions, corpus, scored=scored).write.parquet(f"{folder}/ranked")
    return spark.read.parquet(f"{folder}/ranked")


def lookup_snippet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best document and its first 100 characters per question."""
    questions, corpus = _t(spark, sf_dir, "research_questions"), _t(spark, sf_dir, "corpus_docs")
    return search.lookup(questions, corpus, ranked=search_top_k(spark, sf_dir))


def corpus_index_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inverted index of the corpus, written with a document-length table; returns the index."""
    corpus = _t(spark, sf_dir, "corpus_docs")
    folder = run_folder(spark, "corpus-index")
    doc_terms = search.document_terms(corpus)
    search.postings(doc_terms).write.mode("overwrite").parquet(f"{folder}/postings")
    search.doc_lengths(doc_terms).write.mode("overwrite").parquet(f"{folder}/doc_lengths")
    return spark.read.parquet(f"{folder}/postings").select("term", "doc_id", "tf")


def corpus_term_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Document frequency, collection frequency and idf per term."""
    return search.term_stats(_t(spark, sf_dir, "corpus_docs"))


def research_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Structured research response per question, from search and lookup."""
    questions, corpus = _t(spark, sf_dir, "research_questions"), _t(spark, sf_dir, "corpus_docs")
    return research.research_batch(questions, corpus, ranked=search_top_k(spark, sf_dir))


def research_report_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dated report per question, appended to the report log."""
    questions = _t(spark, sf_dir, "research_questions")
    responses = research_batch(spark, sf_dir)
    folder = run_folder(spark, "reports")
    research.research_reports(responses, questions).write.mode("overwrite").parquet(f"{folder}/batch")
    reports = spark.read.parquet(f"{folder}/batch")
    research.append_reports(reports, f"{folder}/log")
    return reports


def research_answer_with_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every question answered by a model with search, lookup and save tools; its recorded replies stand for a live one."""
    questions = _t(spark, sf_dir, "research_questions")
    folder = run_folder(spark, "assistant")
    no_calls = _t(spark, sf_dir, "tool_calls").limit(0)
    prompts = research.prompt_assemble(questions, _t(spark, sf_dir, "chat_turns"), no_calls)
    model = assistant.recorded_model(_t(spark, sf_dir, "model_replies"))
    answers = assistant.answer_questions(prompts, _t(spark, sf_dir, "corpus_docs"), model, folder)
    research.append_reports(assistant.saved_reports(spark.read.parquet(f"{folder}/calls"), questions), f"{folder}/log")
    return answers


def response_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four response fields parsed from every raw model output, with errors for invalid ones."""
    return research.validate_responses(_t(spark, sf_dir, "model_outputs"))


def response_error_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid and invalid outputs per model."""
    outputs = _t(spark, sf_dir, "model_outputs")
    return research.error_breakdown(research.validate_responses(outputs), outputs)


def citation_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cited sources of valid outputs found in the corpus."""
    outputs = _t(spark, sf_dir, "model_outputs")
    return research.citation_check(research.validate_responses(outputs), _t(spark, sf_dir, "corpus_docs"))


def answer_grounding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of each valid answer's terms that its tool results and cited documents hold, to spot invented answers."""
    folder = run_folder(spark, "grounding")
    grounding.answer_terms(research.validate_responses(_t(spark, sf_dir, "model_outputs"))).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    return grounding.grounding(answers, _t(spark, sf_dir, "tool_calls"), _t(spark, sf_dir, "corpus_docs"))


def sink_report_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summaries of valid outputs appended to the report log as dated blocks."""
    outputs = _t(spark, sf_dir, "model_outputs")
    folder = run_folder(spark, "summaries")
    research.sink_reports(research.validate_responses(outputs), outputs).write.mode("overwrite").parquet(
        f"{folder}/batch"
    )
    reports = spark.read.parquet(f"{folder}/batch")
    research.append_reports(reports, f"{folder}/log")
    return reports


def prompt_assemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prompt messages per question: history, question, tool transcript."""
    return research.prompt_assemble(
        _t(spark, sf_dir, "research_questions"), _t(spark, sf_dir, "chat_turns"), _t(spark, sf_dir, "tool_calls")
    )


def tools_usage_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calls, questions, empty results and mean result length per tool."""
    return research.tools_usage(_t(spark, sf_dir, "tool_calls"))


def question_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated questions grouped by their normalised text."""
    return research.question_dedup(_t(spark, sf_dir, "research_questions"))


def answer_latency_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Question-to-answer latency percentiles per model."""
    return research.answer_latency(_t(spark, sf_dir, "model_outputs"), _t(spark, sf_dir, "research_questions"))


def corpus_latest_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One current document per url, merged from repeated crawls into a url-keyed table."""
    corpus = _t(spark, sf_dir, "corpus_docs")
    folder = run_folder(spark, "corpus-latest")
    research.corpus_latest_state(corpus).write.mode("overwrite").parquet(f"{folder}/state")
    return research.corpus_latest_view(spark.read.parquet(f"{folder}/state"))
