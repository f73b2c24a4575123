"""Document fingerprints: Merkle trees over paragraphs and sections.

Paragraphs (lines, and sentences within them) are the leaves.  A section ends after
a paragraph whose digest ends in 0, so sections fall into step again after an edit.
The root, over the sections' digests, tests equality; sections and paragraphs that
differ show where two texts do.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.sources.tables import read_table

#: Documents that are looked at together to find each one's neighbour.
CELL_ROWS = 500
#: Ranges of ids with about equally many documents.
RANGES = 256
_PARAGRAPH_ENDS = r"(?<=\n)|(?<=[.!?] )"
_LEAF_DIGITS = 12


def fingerprint(text: Column) -> Column:
    """Root, then the sections' paragraph digests, each section after a ``|``.

    Every character of the text is part of a paragraph, so the root is equal just for
    equal texts.
    """
    leaves = F.transform(F.split(text, _PARAGRAPH_ENDS, -1), lambda p: F.sha2(p, 256))
    sections = F.split(F.array_join(leaves, " "), "(?<=0) ", -1)
    root = F.sha2(F.array_join(F.transform(sections, lambda s: F.sha2(s, 256)), " "), 256)
    shown = F.regexp_replace(F.array_join(sections, "|"), f"[0-9a-f]{{{64 - _LEAF_DIGITS}}}([0-9a-f]{{{_LEAF_DIGITS}}})", "$1")
    return F.concat(root, F.lit("|"), shown)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct paragraphs that two fingerprints have in common, from 0 to 1 (Dice); 1 for equal roots."""
    of_a, of_b = (F.array_distinct(F.split(F.substring(x, 66, 1 << 30), "[ |]")) for x in (a, b))
    shared = 2.0 * F.size(F.array_intersect(of_a, of_b)) / (F.size(of_a) + F.size(of_b))
    return F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), 1.0).otherwise(shared)


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Places (from 0) of the paragraphs of the first text that the second lacks."""
    of_a, of_b = (F.split(F.substring(x, 66, 1 << 30), "[ |]") for x in (a, b))
    places = F.transform(of_a, lambda p, i: F.when(~F.array_contains(of_b, p), i))
    return F.filter(places, lambda i: i.isNotNull())


def _cells(documents: DataFrame) -> tuple[Column, Column, int]:
    """Expressions for the range (``place``) and cell of a ``doc_id``, and the number of cells in a range.

    Cells follow the order of ids and hold about CELL_ROWS documents each.  Quantiles cut the ids into RANGES parts with about as many documents each, and each
    part is cut into cells of equal width.  So far-off ids don't crowd the others.
    """
    shares = [k / RANGES for k in range(RANGES)]
    bounds, n = documents.agg(F.percentile_approx("doc_id", shares, 10 * RANGES), F.count("*")).first()
    bounds = sorted(set(bounds or [0]))
    per_range = n // (RANGES * CELL_ROWS) + 1
    starts = F.array(*(F.lit(float(x)) for x in [*bounds, 2.0**63]))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    doc_id = F.col("doc_id").cast("double")
    # Binary search for the last bound that isn't above the id.
    place = F.aggregate(
        steps, F.lit(1), lambda at, step: F.when((at + step <= len(bounds)) & (F.get(starts, at + step - 1) <= doc_id), at + step).otherwise(at)
    )
    low, high = F.get(starts, F.col("place") - 1), F.get(starts, F.col("place"))
    inside = F.floor((doc_id - low) / (high - low) * per_range)
    cell = F.col("place").cast("long") * per_range + F.greatest(F.lit(0), F.least(F.lit(per_range - 1), inside))
    return place, cell, per_range


def with_next_document(documents: DataFrame, described: dict[str, Column]) -> DataFrame:
    """Each ``doc_id, text`` row with the described columns and, as ``next``, those and the text of the next one.

    The next document has the next smaller id; after the smallest comes the largest.
    Documents are sorted in cells of neighbouring ids; the first document of a cell is
    also the last one's neighbour in the cell before.  So texts are shuffled once and no
    task sees all of them.
    """
    place, cell, per_range = _cells(documents)
    celled = documents.select("doc_id", "text", place.alias("place")).select("doc_id", "text", cell.alias("cell"))
    firsts = celled.groupBy("cell").agg(F.max("doc_id").alias("first_id")).withColumn("part", F.floor(F.col("cell") / per_range))
    # The cell after the last one of a range is the first of the next range; there are RANGES of these at most.
    parts, everywhere = firsts.groupBy("part").agg(F.min("cell").alias("start")), Window.partitionBy(F.lit(0))
    following = parts.select("part", F.coalesce(F.lead("start").over(everywhere.orderBy("part")), F.min("start").over(everywhere)).alias("after"))
    within = F.lead("cell").over(Window.partitionBy("part").orderBy("cell"))
    links = firsts.withColumn("within", within).join(following, "part").select("first_id", F.coalesce("within", "after").alias("also_in"))
    copied = celled.join(links, F.col("doc_id") == F.col("first_id"), "left").select(
        "doc_id",
        "text",
        F.explode(
            F.when(F.col("also_in").isNull(), F.array(F.struct("cell", F.lit(False).alias("guest")))).otherwise(
                F.array(F.struct("cell", F.lit(False).alias("guest")), F.struct(F.col("also_in").alias("cell"), F.lit(True).alias("guest")))
            )
        ).alias("place"),
    )
    neighbour = Window.partitionBy("cell").orderBy("guest", F.desc("doc_id"))
    return (
        copied.select("doc_id", "text", "place.cell", "place.guest")
        .repartition("cell")
        .select("*", *(column.alias(name) for name, column in described.items()))
        .withColumn("next", F.lead(F.struct("text", *described)).over(neighbour))
        .where("not guest")
        .drop("cell", "guest")
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of texts and of an edited version of each, with their likeness.

    In the edited text the second half (the last floor(n/2) characters) gives way to
    as many first characters of the next document, or all it has.  A null text is
    an empty one.  Rows without an id are left out; of repeated ids each row has
    the next one as neighbour.
    """
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.col("text").substr(F.lit(1), F.length("text") - half), F.col("next.text").substr(F.lit(1), half)
    )
    return (
        with_next_document(texts, {"fingerprint": fingerprint(F.col("text"))})
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            "fingerprint",
            F.col("next.fingerprint").alias("next_fingerprint"),
            edited.alias("edited"),
        )
        .select("*", fingerprint(F.col("edited")).alias("edited_fingerprint"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprint of every document, to tell changed from unchanged ones between two crawls."""
    return fingerprint_documents(read_table(spark, data, "documents"))
