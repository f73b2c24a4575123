"""Quality rules for documents: fixed limits, and outliers among documents of the same kind.

Every text gets a few statistics.  Documents beyond a fixed limit fail at once.  The
rest are compared with the documents of their language and source: a robust mean and
covariance of the transformed statistics (the minimum covariance determinant, which
bad documents cannot pull towards themselves) give each document a Mahalanobis
distance, and documents too far away are rejected.

All steps are DataFrame functions.  Texts are read once; what is compared afterwards is
one short row of numbers a document, and the estimates are aggregations that combine
before they are shuffled, so a source with most of the documents is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

LEAST_WORDS = 20
#: Percent of words that may stand in passages found twice in the text.
MOST_REPEATED = 30
#: Kinds with fewer documents are judged together with the small ones of their language, then of all.
LEAST_DOCUMENTS = 200
#: The share of documents that an estimate rests on, and the factor that makes their covariance
#: fit all of normally distributed data in four dimensions.
CORE_SHARE = 0.5
CONSISTENCY = 2.11
STEPS = 12
#: Squared distance from which a document is an outlier: one in a billion of normal data in four dimensions.
FARTHEST = 48.0
#: Transformed statistics, and deviations in them that are never held against a document.
STATISTICS = {"word_length": 0.06, "symbol_share": 0.03, "capital_share": 0.05, "repeat_share": 0.15}

_SPACE = r"\x20\x09-\x0D"
_WORD = rf"[^{_SPACE}]+"


def _joined_hashes(hashes: Column, distance: int) -> Column:
    """Each hash joined with the one that stands so many places later."""
    later = F.slice(hashes, F.lit(distance + 1), F.size(hashes))
    return F.zip_with(hashes, later, lambda a, b: F.xxhash64(a, b))


def _covered_words(windows: Column) -> Column:
    """How many words stand in windows of eight words that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    following = F.slice(placed, F.lit(2), F.size(placed))
    equal = F.zip_with(
        placed, following, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    )
    starts = F.sort_array(F.array_distinct(F.flatten(equal)))
    gaps = F.zip_with(
        starts, F.slice(starts, F.lit(2), F.size(starts)), lambda a, b: F.least(F.lit(8), F.coalesce(b - a, F.lit(8)))
    )
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def text_statistics(documents: DataFrame) -> DataFrame:
    """All columns but the text, with counts of each text; a null text has no words.

    Adds n_words, word_chars (code points in words), n_symbols, n_capitals, n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (words in windows
    of eight that the text holds more than once).
    """
    counted = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_dup_lines", "n_repeat_words"]
    others = [F.col(f"`{c}`") for c in documents.columns if c not in {"text", *counted}]
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(rf"[^{_SPACE}]"))
    words = documents.select(
        *others, text.alias("_text"), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)).alias("_words"), lines.alias("_lines")
    )
    hashed = words.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_one"))
    for name, before, distance in (("_two", "_one", 1), ("_four", "_two", 2), ("_eight", "_four", 4)):
        hashed = hashed.select("*", _joined_hashes(F.col(before), distance).alias(name))
    windows = F.slice("_eight", F.lit(1), F.greatest(F.size("_words") - 7, F.lit(0)))
    return hashed.select("*", windows.alias("_windows")).select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.aggregate("_words", F.lit(0), lambda total, w: total + F.char_length(w)).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered_words(F.col("_windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
    )


def _transformed() -> list[Column]:
    """Statistics on scales where those of ordinary texts lie in one even cloud."""
    def share(count: str, of: str) -> Column:
        return F.sqrt(F.col(count) / F.greatest(F.col(of), F.lit(1)))

    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))).alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
    ]


def _with_kinds(rows: DataFrame, least: int) -> DataFrame:
    """Rows with ``kind``: language and source, or a wider group where these have too few documents."""
    rows = rows.withColumn("_lang", F.coalesce("lang", F.lit(""))).withColumn("_source", F.coalesce("source", F.lit("")))
    passing = F.count_if(~F.col("base_failed"))
    small = rows.groupBy("_lang", "_source").agg(passing.alias("_n")).where(F.col("_n") < least)
    rare = small.groupBy("_lang").agg(F.sum("_n").alias("_m")).where(F.col("_m") < least)
    pooled = small.join(rare, "_lang", "left").select(
        "_lang", "_source", F.when(F.col("_m").isNull(), F.array("_lang")).otherwise(F.array().cast("array<string>")).alias("_pool")
    )
    return rows.join(pooled, ["_lang", "_source"], "left").withColumn(
        "kind", F.coalesce("_pool", F.array("_lang", "_source"))
    ).drop("_lang", "_source", "_pool")


def _factor(covariance: dict[tuple[int, int], Column], size: int) -> list[Column]:
    """The lower triangular factor of a covariance, row by row, as nested expressions' names ``l_i_j``."""
    factor: dict[tuple[int, int], Column] = {}
    for i in range(size):
        for j in range(i + 1):
            rest = covariance[i, j] - sum((factor[i, k] * factor[j, k] for k in range(j)), F.lit(0.0))
            factor[i, j] = F.sqrt(rest) if i == j else rest / factor[j, j]
    return [column.alias(f"l_{i}_{j}") for (i, j), column in factor.items()]


def _squared_distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from its estimate, by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}") - sum((F.col(f"l_{i}_{k}") * y for k, y in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved), F.lit(0.0))


def _estimate(core: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Mean and factored covariance of each group's core, widened by the deviations always allowed."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = core.groupBy(*keys).agg(
        *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )
    allowed = list(STATISTICS.values())
    covariance = {
        (i, j): F.col(f"c_{i}_{j}") * CONSISTENCY + (allowed[i] ** 2 if i == j else 0.0) for i, j in pairs
    }
    factored = moments.select(*keys, *[f"m_{i}" for i in range(len(names))], *_factor(covariance, len(names)))
    spread = sum((F.log(F.col(f"l_{i}_{i}")) for i in range(len(names))), F.lit(0.0))
    return factored.withColumn("log_determinant", 2 * spread)


def robust_estimates(rows: DataFrame, steps: int = STEPS) -> DataFrame:
    """Per kind, the mean and factored covariance of the core of its rows with the least determinant.

    Two starts, the whole group and the rows near its medians, are improved in steps:
    measure all rows with the estimate, keep the nearest CORE_SHARE, estimate anew.
    No step can raise the determinant.  A group keeps the better of its two results.
    """
    spark, names, keys = rows.sparkSession, list(STATISTICS), ["kind", "start"]
    folder = run_folder(spark, "quality-estimates")
    medians = rows.groupBy("kind").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"_{n}") for n in names])
    offset = sum((F.pow((F.col(n) - F.col(f"_{n}")) / allowed, F.lit(2)) for n, allowed in STATISTICS.items()), F.lit(0.0))
    near = rows.join(medians, "kind").withColumn("distance", offset)
    half = near.groupBy("kind").agg(F.percentile_approx("distance", 0.5, 1000).alias("limit"))
    middle = near.join(half, "kind").where("distance <= limit").select("kind", F.lit(1).alias("start"), *names)
    everything = rows.select("kind", F.lit(0).alias("start"), *names)
    _estimate(everything.unionAll(middle), names, keys).write.parquet(f"{folder}/0")
    for step in range(1, steps + 1):
        before = spark.read.parquet(f"{folder}/{step - 1}")
        measured = rows.join(before, "kind").select(*keys, *names, _squared_distance(names).alias("distance"))
        limits = measured.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        core = measured.join(limits, keys).where("distance <= limit")
        _estimate(core, names, keys).write.parquet(f"{folder}/{step}")
        after = spark.read.parquet(f"{folder}/{step}")
        moved = after.join(before.select(*keys, F.col("log_determinant").alias("_before")), keys)
        if moved.where("log_determinant < _before - 1e-4").isEmpty():
            break
    estimates = [c for c in after.columns if c not in {"kind", "start"}]
    best = after.groupBy("kind").agg(F.min_by(F.struct(*estimates), F.struct("log_determinant", "start")).alias("_best"))
    return best.select("kind", "_best.*")


def quality_verdicts(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Every row's statistics with ``base_failed``, ``distance`` (squared) and ``kept``.

    Takes doc_id, text, lang and source; other columns but the text are returned as they
    are, unless they have the name of a result.  A null text counts as one without words,
    a null language or source as an empty one.  Rows that share an id are judged one by
    one.  Documents that fail the fixed limits have no part in the estimates; where a
    whole kind fails, ``distance`` is null.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "quality-statistics")
    results = {"base_failed", "distance", "kept", "kind", *STATISTICS}
    counted = text_statistics(documents.drop(*results))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counted.select("*", failed.alias("base_failed"), *_transformed()).write.parquet(f"{folder}/counted")
    _with_kinds(spark.read.parquet(f"{folder}/counted"), least_documents).write.parquet(f"{folder}/grouped")
    rows = spark.read.parquet(f"{folder}/grouped")
    estimates = robust_estimates(rows.where("not base_failed").select("kind", *STATISTICS))
    measured = rows.join(estimates, "kind", "left").withColumn("distance", _squared_distance(list(STATISTICS)))
    far = F.coalesce(F.col("distance") > FARTHEST, F.lit(False))
    return measured.withColumn("kept", ~F.col("base_failed") & ~far).drop(*estimates.columns, *STATISTICS)


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """Statistics of every document and whether it is fit for training."""
    documents = read_table(spark, data, "documents").select("doc_id", "text", "lang", "source")
    return quality_verdicts(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
