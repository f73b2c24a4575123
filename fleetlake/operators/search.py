"""BM25 keyword search over the document corpus.

Scoring follows Okapi BM25 with k1 = 1.2 and b = 0.75:
``idf = ln(1 + (N - df + 0.5) / (df + 0.5))`` and a term's score in a document
``idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))``, rounded to six
decimals; a document's score is the exact (decimal) sum over the distinct
query terms.  N, df and avgdl are always over the whole corpus.

Plan: a posting's score does not depend on the question, so jobs write the scores
of all terms that questions use once (``store_scores``) and search that table.
Questions with the same terms are searched once.  Common terms never bring in
documents of their own where these could not reach the best ``k`` (see
``best_documents``), so work follows the rarer terms and not questions times documents.
Blocks of documents meet chunks of questions in one task each, which adds up scores in
memory and passes on no more than each question's best documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlake.functions.text import nfc, terms

K1 = 1.2
B = 0.75
DEFAULT_K = 5
#: Postings in a block of documents, and terms in a chunk of questions, on average.
#: Every chunk gets a copy of all blocks, so chunks are as large as a task's memory allows.
BLOCK_POSTINGS = 2_000_000
CHUNK_TERMS = 500_000


def document_terms(corpus: DataFrame) -> DataFrame:
    """doc_id and its term array: title, a space, body (NULL body as empty)."""
    text = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("body"), F.lit("")))
    return corpus.select("doc_id", terms(text).alias("terms"))


def doc_lengths(doc_terms: DataFrame) -> DataFrame:
    return doc_terms.select("doc_id", F.size("terms").cast("long").alias("dl"))


def postings(doc_terms: DataFrame) -> DataFrame:
    """term, doc_id, tf for every term occurring in a document."""
    return doc_terms.select("doc_id", F.explode("terms").alias("term")).groupBy("term", "doc_id").agg(
        F.count(F.lit(1)).cast("int").alias("tf")
    )


def idf(n_docs, df_col):
    return F.log(F.lit(1.0) + (n_docs - df_col + F.lit(0.5)) / (df_col + F.lit(0.5)))


def term_stats(corpus: DataFrame) -> DataFrame:
    """term, df, cf, idf over every corpus row (copies included)."""
    dt = document_terms(corpus)
    n = corpus.agg(F.count(F.lit(1)).alias("N"))
    p = postings(dt).groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))
    # N is a single-row aggregate, so this join copies one row to every task
    return p.crossJoin(F.broadcast(n)).select("term", "df", "cf", idf(F.col("N"), F.col("df")).alias("idf"))


def question_terms(questions: DataFrame) -> DataFrame:
    """Distinct terms of every question with a non-null query."""
    q = questions.where(F.col("query").isNotNull())
    return q.select("question_id", F.explode(F.array_distinct(terms(F.col("query")))).alias("term"))


def scored_postings(dt: DataFrame, needed_terms: DataFrame | None = None) -> DataFrame:
    """term, doc_id, and the term's rounded BM25 score in the document, from ``document_terms``."""
    lengths = doc_lengths(dt)
    stats = lengths.agg(F.count(F.lit(1)).alias("N"), F.avg("dl").alias("avgdl"))
    post = postings(dt)
    if needed_terms is not None:
        post = post.join(needed_terms.select("term").distinct(), "term", "left_semi")
    dfs = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    scored = (
        post.join(dfs, "term")
        .join(lengths, "doc_id")
        .crossJoin(F.broadcast(stats))  # one-row corpus statistics
    )
    tf = F.col("tf").cast("double")
    norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.col("avgdl"))
    s = idf(F.col("N"), F.col("df")) * tf * F.lit(K1 + 1) / norm
    return scored.select("term", "doc_id", F.round(s, 6).cast("decimal(24,6)").alias("tscore"))


def store_scores(corpus: DataFrame, folder: str, needed_terms: DataFrame | None = None) -> DataFrame:
    """Write the corpus's terms and then their scores under ``folder``, and return the scores."""
    spark = corpus.sparkSession
    document_terms(corpus).write.mode("overwrite").parquet(f"{folder}/terms")
    scored = scored_postings(spark.read.parquet(f"{folder}/terms"), needed_terms)
    scored.write.mode("overwrite").parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def _best_in_block(k: int, schema: pa.Schema) -> object:
    def find(sets: pa.Table, postings: pa.Table) -> pa.Table:
        """The ``k`` best of a block's documents for each set of terms, among those that hold a leading term."""
        if not sets.num_rows or not postings.num_rows:
            return schema.empty_table()
        held = pa.concat_arrays(postings["held"].chunks)
        entries = held.flatten()
        ids, places = np.unique(entries.field("doc_id").to_numpy(zero_copy_only=False), return_inverse=True)
        # Entries of a term follow each other by document; those of copies of a document count together.
        keys = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy()) * len(ids) + places
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        scores = np.add.reduceat(entries.field("score").to_numpy()[order], first)
        places = keys % len(ids)
        bounds = np.searchsorted(keys, np.arange(len(held) + 1) * len(ids))
        spans = {term: slice(*bounds[i : i + 2]) for i, term in enumerate(postings["term"].to_pylist())}
        set_ids, found, sums = [], [], []
        for set_id, leading, adding in zip(*(sets[c].to_pylist() for c in ("set_id", "leading", "adding")), strict=True):
            lists = [spans[term] for term in leading if term in spans]
            if not lists:
                continue
            docs, which = np.unique(np.concatenate([places[x] for x in lists]), return_inverse=True)
            total = np.zeros(len(docs), np.int64)
            np.add.at(total, which, np.concatenate([scores[x] for x in lists]))
            for x in (spans[term] for term in adding if term in spans):
                at = np.minimum(np.searchsorted(places[x], docs), x.stop - x.start - 1)
                total += np.where(places[x][at] == docs, scores[x][at], 0)
            best = np.lexsort((docs, -total))[:k]
            set_ids += [set_id] * len(best)
            found.append(docs[best])
            sums.append(total[best])
        if not found:
            return schema.empty_table()
        return pa.table([pa.array(set_ids), pa.array(ids[np.concatenate(found)]), pa.array(np.concatenate(sums))], names=schema.names).cast(schema)

    return find


def best_documents(wanted: DataFrame, scored: DataFrame, k: int) -> DataFrame:
    """set_id, doc_id, score of at least the ``k`` best documents for each set of terms (``set_id, term``).

    The k-th best score of a single term is a score that k documents reach.  Terms
    whose greatest scores together stay below it cannot lift a document into
    the best k by themselves, so these, the most common ones, only add to
    documents that another term has found.  No document of the best k is lost.
    """
    needed = scored.join(wanted.select("term").distinct(), "term", "left_semi")
    by_score = Window.partitionBy("term").orderBy(F.col("tscore").desc())
    first = needed.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
    bounds = first.groupBy("term").agg(
        F.max("tscore").alias("greatest"), F.max(F.when(F.col("place") == k, F.col("tscore"))).alias("kth")
    )
    in_set = Window.partitionBy("set_id")
    leads = F.sum("greatest").over(in_set.orderBy("greatest", "term")) >= F.coalesce(F.max("kth").over(in_set), F.lit(0))
    sets = wanted.join(bounds, "term").select("set_id", "term", leads.alias("leads")).groupBy("set_id").agg(
        F.collect_list(F.when(F.col("leads"), F.col("term"))).alias("leading"),
        F.collect_list(F.when(~F.col("leads"), F.col("term"))).alias("adding"),
    )
    n_blocks = scored.agg((F.count("*") / BLOCK_POSTINGS + 1).cast("long").alias("n_blocks"))
    n_chunks = wanted.agg((F.count("*") / CHUNK_TERMS + 1).cast("long").alias("n_chunks"))
    sizes = F.broadcast(n_blocks.crossJoin(n_chunks))  # one row
    entry = F.struct("doc_id", (F.col("tscore") * 1_000_000).cast("long").alias("score"))
    postings = (
        needed.crossJoin(sizes)
        .groupBy(F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("block"), "term", "n_chunks")
        .agg(F.collect_list(entry).alias("held"))
        .select(F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk"), "block", "term", "held")
    )
    asked = sets.crossJoin(sizes).select(
        F.pmod(F.xxhash64("set_id"), "n_chunks").alias("chunk"),
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"), "set_id", "leading", "adding",
    )
    schema = T.StructType([T.StructField("set_id", wanted.schema["set_id"].dataType),
                           T.StructField("doc_id", scored.schema["doc_id"].dataType), T.StructField("sum", T.LongType())])
    best = asked.groupBy("chunk", "block").cogroup(postings.groupBy("chunk", "block")).applyInArrow(
        _best_in_block(k, to_arrow_schema(schema)), schema
    )
    return best.select("set_id", "doc_id", (F.col("sum") / F.lit(1e6)).alias("score"))


def search(questions: DataFrame, corpus: DataFrame, k: int = DEFAULT_K, scored: DataFrame | None = None) -> DataFrame:
    """question_id, rank 1..k, doc_id, score: the best documents with score > 0, ties by smaller doc_id."""
    if scored is None:
        scored = scored_postings(document_terms(corpus), question_terms(questions))
    asked = questions.where(F.col("query").isNotNull()).select(
        "question_id", F.array_sort(F.array_distinct(terms(F.col("query")))).alias("terms")
    )
    sets = asked.groupBy("terms").agg(F.min("question_id").alias("set_id"))
    hits = best_documents(sets.select("set_id", F.explode("terms").alias("term")), scored, k)
    w = Window.partitionBy("set_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    ranked = hits.where(F.col("score") > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return asked.join(sets, "terms").select("question_id", "set_id").join(ranked, "set_id").select(
        "question_id", F.col("rank").cast("int"), "doc_id", F.col("score").cast("double")
    )


def lookup(questions: DataFrame, corpus: DataFrame, max_chars: int = 100, ranked: DataFrame | None = None) -> DataFrame:
    """question_id, doc_id, snippet: the best document and the first ``max_chars`` of its NFC body."""
    if ranked is None:
        ranked = search(questions, corpus, k=1)
    best = ranked.where(F.col("rank") == 1).select("question_id", "doc_id")
    bodies = corpus.select("doc_id", "body")
    return best.join(bodies, "doc_id").select(
        "question_id", "doc_id",
        F.coalesce(F.substring(nfc(F.col("body")), 1, max_chars), F.lit("")).alias("snippet"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DOC_TERMS_SQL = r"""
SELECT doc_id, regexp_extract_all(lower(nfc_normalize(coalesce(title, '') || ' ' || coalesce(body, ''))),
                                  '[\p{L}\p{N}]+') AS terms
FROM corpus_docs
"""

CORPUS_INDEX_SQL = f"""
SELECT term, doc_id, CAST(count(*) AS INTEGER) AS tf
FROM (SELECT doc_id, unnest(terms) AS term FROM ({_DOC_TERMS_SQL})) GROUP BY term, doc_id
"""

CORPUS_TERM_STATS_SQL = f"""
WITH p AS ({CORPUS_INDEX_SQL}), n AS (SELECT count(*) AS n FROM corpus_docs)
SELECT term, count(*) AS df, sum(tf) AS cf, ln(1 + (n.n - count(*) + 0.5) / (count(*) + 0.5)) AS idf
FROM p, n GROUP BY term, n.n
"""

SEARCH_TOP_K_SQL = rf"""
WITH d AS ({_DOC_TERMS_SQL}),
dl AS (SELECT doc_id, len(terms) AS dl FROM d),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM dl),
p AS ({CORPUS_INDEX_SQL}),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
q AS (SELECT DISTINCT question_id, unnest(regexp_extract_all(lower(nfc_normalize(query)), '[\p{{L}}\p{{N}}]+')) AS term
      FROM research_questions WHERE query IS NOT NULL),
s AS (SELECT q.question_id, p.doc_id,
             sum(CAST(round(ln(1 + (st.n - df.df + 0.5) / (df.df + 0.5)) * p.tf * 2.2
                 / (p.tf + 1.2 * (0.25 + 0.75 * dl.dl / st.avgdl)), 6) AS DECIMAL(24, 6))) AS score
      FROM q JOIN p USING (term) JOIN df USING (term) JOIN dl USING (doc_id), st
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_id) AS rank FROM s WHERE score > 0)
SELECT question_id, CAST(rank AS INTEGER) AS rank, doc_id, CAST(score AS DOUBLE) AS score FROM r WHERE rank <= 5
"""

LOOKUP_SNIPPET_SQL = f"""
SELECT r.question_id, r.doc_id, coalesce(substring(nfc_normalize(c.body), 1, 100), '') AS snippet
FROM ({SEARCH_TOP_K_SQL}) r JOIN corpus_docs c USING (doc_id) WHERE r.rank = 1
"""
