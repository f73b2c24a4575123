"""Mining of phrases whose words stand together far more often than by chance.

Set-oriented mining: the places where words stand are kept as a sorted table.  Two
frequent phrases at adjacent places of the same piece of text make a phrase of one more
word; these are found by a merge join of the table with itself, counted, and only places
of frequent phrases are kept for the next length.  So every step reads less than the
one before, and no step looks at pairs of places that are not adjacent.

Counts and scores are exact.  Words and phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.bitmaps import hash_bitmap, may_hold
from fleetlake.llm.words import Block, mix, text_blocks, turned
from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
PHRASES_PER_LANGUAGE = 2000
NO_LANGUAGE = "und"

_BLOCK_BYTES = 1 << 22
#: Phrases are counted in parts that each hold about as many as this number of blocks.
_BLOCKS_PER_PART = 2
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_BREAK, _IS_WORD = np.zeros(256, bool), np.ones(256, bool)
_IS_BREAK[[*_BREAKS]] = True
_IS_WORD[[*_BREAKS, *b" \t"]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_PLACES = "places binary, codes binary, phrases binary"


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


class _Reader:
    """Finds the words of text blocks, keeping the table of powers between blocks."""

    def __init__(self) -> None:
        self.powers = _powers(_BLOCK_BYTES)

    def words(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end (in bytes) and place of every word; places in a piece follow each other."""
        data = block.data
        if not len(data):
            return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
        if len(data) > len(self.powers[0]):
            self.powers = _powers(len(data))
        inside = _IS_WORD[data]
        first = np.zeros(len(data) + 1, bool)
        first[block.offsets] = True
        before = np.concatenate([[False], inside[:-1]]) & ~first[:-1]
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]]) & ~first[1:]
        ends = np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[data]] * self.powers[0][: len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.powers[1][starts])
        breaks = _IS_BREAK[data] | first[:-1]
        return hashes, starts, ends, np.arange(len(starts)) + np.cumsum(breaks)[starts]


def _language_seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _worded_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Blocks of texts with the words in them; equal words of different languages differ in hash."""
    reader = _Reader()
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        names = languages.dictionary.to_pylist()
        seeds = np.array([_language_seed(name) for name in names], np.uint64)
        numbers = np.asarray(languages.indices)
        for block in text_blocks(batch.column("text"), _BLOCK_BYTES):
            hashes, starts, ends, places = reader.words(block)
            language = numbers[block.first + np.searchsorted(block.offsets, starts, "right") - 1]
            yield block, names, language, mix(hashes ^ seeds[language]), starts, ends, places


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each block, and of all words of a language under a null word."""
    for block, names, language, hashes, starts, ends, _ in _worded_blocks(batches):
        phrases, first, counts = np.unique(hashes, return_index=True, return_counts=True)
        text = _LOWER[block.data].tobytes()
        words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        totals = np.bincount(language, minlength=len(names))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([names[k] for k in language[first].tolist()] + names, pa.string()),
                pa.array(words + [None] * len(names), pa.binary()).cast(pa.string()),
                pa.array(np.concatenate([phrases.view(np.int64), np.zeros(len(names), np.int64)])),
                pa.array(np.concatenate([counts, totals]).astype(np.int64)),
            ],
            ["lang", "words", "phrase", "n"],
        )


def _packed_places(places: np.ndarray, phrases: np.ndarray) -> list[pa.Array]:
    """Sorted places as distances, and the phrase at each as its number in a list of phrases."""
    known, codes = np.unique(phrases, return_inverse=True)
    steps = np.diff(places, prepend=0).astype(np.uint32)
    narrow = np.uint16 if len(known) <= 1 << 16 else np.uint32
    return [pa.array([x.tobytes()], pa.binary()) for x in (steps, codes.astype(narrow), known)]


def _unpacked_places(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for steps, codes, known in zip(*(batch.column(name) for name in ("places", "codes", "phrases")), strict=True):
        places = np.cumsum(np.frombuffer(steps.as_buffer(), np.uint32), dtype=np.int64)
        phrases = np.frombuffer(known.as_buffer(), np.uint64)
        narrow = np.uint16 if len(phrases) <= 1 << 16 else np.uint32
        yield places, phrases[np.frombuffer(codes.as_buffer(), narrow)]


def _frequent_words(frequent: Broadcast) -> object:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, hashes, _, _, places in _worded_blocks(batches):
            kept = may_hold(frequent, hashes)
            yield pa.RecordBatch.from_arrays(_packed_places(places[kept], hashes[kept]), ["places", "codes", "phrases"])

    return keep


def _extended(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge join of a block's places with the places after them: place, longer phrase and its head.

    A phrase's head lacks its last word and its tail the first one.  The tail is not
    kept, as it follows from the hashes of the phrase and of its head.
    """
    for places, phrases in _unpacked_places(batch):
        adjacent = np.flatnonzero(np.diff(places) == 1)
        heads = phrases[adjacent]
        yield places[adjacent], turned(heads) ^ phrases[adjacent + 1], heads


def _phrase_counts(parts: int) -> object:
    """Counts of the longer phrases of each block, packed by equal ranges of their hashes."""
    limits = np.array([k * (1 << 64) // parts for k in range(1, parts)], np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, longer, heads in _extended(batch):
                phrases, first, counts = np.unique(longer, return_index=True, return_counts=True)
                bounds = np.concatenate([[0], np.searchsorted(phrases, limits), [len(phrases)]])
                heads = heads[first]
                # Equal heads next to each other take little room when compressed.
                order = np.lexsort((heads, np.repeat(np.arange(parts), np.diff(bounds))))
                columns = [pa.array(np.arange(parts))]
                for values in (phrases[order], heads[order], counts[order]):
                    offsets = (bounds * values.itemsize).astype(np.int32)
                    columns.append(pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer(offsets), pa.py_buffer(values)]))
                packed = pa.RecordBatch.from_arrays(columns, ["part", "phrases", "heads", "counts"])
                yield packed.filter(pa.array(np.diff(bounds) > 0))

    return count


def _frequent_sums(least: int) -> object:
    """Adds up the counts of one range of hashes and keeps the phrases that occur often enough."""

    def add(packed: pa.Table) -> pa.Table:
        phrases, heads, counts = (np.frombuffer(b"".join(packed.column(x).to_pylist()), np.int64) for x in ("phrases", "heads", "counts"))
        order = np.argsort(phrases)
        first = np.flatnonzero(np.diff(phrases[order], prepend=~phrases[order[:1]]))
        sums = np.add.reduceat(counts[order], first)
        kept = order[first[sums >= least]]
        return pa.table({"phrase": phrases[kept], "head": heads[kept], "a": sums[sums >= least]})

    return add


def _frequent_places(frequent: Broadcast) -> object:
    """The places of longer phrases that may be frequent."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, longer, _ in _extended(batch):
                kept = may_hold(frequent, longer)
                yield pa.RecordBatch.from_arrays(_packed_places(places[kept], longer[kept]), ["places", "codes", "phrases"])

    return keep


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> list[DataFrame]:
    """Tables of the phrases of one word, two words and so on that occur at least so often in their language.

    Columns: ``phrase`` (a hash), ``lang``, ``words``, ``a`` (occurrences), ``n`` (words of the
    language), and ``firsts`` and ``lasts``, the occurrences of its first and last words
    (1, 2, ..., all).  A null text has no words; a null language counts as ``und``.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "collocations")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counted = texts.mapInArrow(_word_counts, "lang string, words string, phrase long, n long")
    words = stored(
        counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("a")).where((F.col("a") >= least) | F.col("words").isNull()),
        "words",
    )
    totals = words.where("words is null").select("lang", F.col("a").alias("n"))
    single = words.where("words is not null").join(totals, "lang").withColumns({"firsts": F.array("a"), "lasts": F.array("a")})
    tables = [stored(single, "phrases-1")]
    places = stored(texts.mapInArrow(_frequent_words(hash_bitmap(tables[0], "phrase")), _PLACES), "places-1")
    parts = places.count() // _BLOCKS_PER_PART + 1
    for size in range(2, longest + 1):
        counts = places.mapInArrow(_phrase_counts(parts), "part long, phrases binary, heads binary, counts binary")
        frequent = stored(counts.groupBy("part").applyInArrow(_frequent_sums(least), "phrase long, head long, a long"), f"frequent-{size}")
        if size < longest:
            places = stored(places.mapInArrow(_frequent_places(hash_bitmap(frequent, "phrase")), _PLACES), f"places-{size}")
        heads = tables[-1].select(
            F.col("phrase").alias("head"), "firsts", F.substring_index("words", " ", 1).alias("first_word")
        )
        tails = tables[-1].select(F.col("phrase").alias("tail"), "lang", "n", "lasts", "words")
        tail = F.col("phrase").bitwiseXOR(F.xxhash64("head"))
        joined = frequent.withColumn("tail", tail).join(heads, "head").join(tails, "tail")
        longer = joined.select(
            "phrase", "lang", F.concat_ws(" ", "first_word", "words").alias("words"), "a", "n",
            F.concat("firsts", F.array("a")).alias("firsts"), F.concat("lasts", F.array("a")).alias("lasts"), "head", "tail",
        )
        tables.append(stored(longer, f"phrases-{size}"))
    return tables


def _weakest_cut(size: int) -> Column:
    """Score and counts of the two parts, where the phrase is cut so that they explain it best."""
    def whole(column: Column) -> Column:
        return column.cast("decimal(19, 0)")

    cuts = []
    for k in range(1, size):
        left, right = F.col("firsts")[k - 1], F.col("lasts")[size - k - 1]
        score = F.call_function("div", whole(F.col("a") * 1000) * whole(F.col("n")), whole(left) * whole(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE
) -> DataFrame:
    """The phrases of two or more words of each language that chance explains least, best first.

    A phrase's score is how many times (in thousandths) it occurs for each time expected
    of its two parts, at the cut where that is least.  A phrase that only ever occurs
    inside one longer phrase is left out.  Takes ``text`` and ``lang``; other columns are
    not read.  Repeated rows count as often as they occur.
    """
    tables = frequent_phrases(documents, longest, least)
    scored = []
    for size, phrases in enumerate(tables[1:], 2):
        if size < len(tables):
            longer = tables[size].select(F.explode(F.array("head", "tail")).alias("phrase"), F.col("a").alias("within"))
            phrases = phrases.join(longer.groupBy("phrase").agg(F.max("within").alias("within")), "phrase", "left")
            phrases = phrases.where("within is null or within < a")
        scored.append(phrases.select("lang", "words", "a", "n", _weakest_cut(size).alias("cut")))
    everything = scored[0]
    for phrases in scored[1:]:
        everything = everything.unionByName(phrases)
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    everything = everything.select(
        "lang", F.col("words").alias("phrase"), "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n",
        F.col("cut.score").alias("score"), F.pmod(F.xxhash64("words"), F.lit(256)).alias("part"),
    )
    # A language's phrases compete in parts first, so that none is sorted in one task.
    part_rank = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))
    finalists = everything.withColumn("rank", part_rank).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    return finalists.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def phrase_collocations(spark: SparkSession, data: str) -> DataFrame:
    """Set phrases of every language of the corpus, for vocabularies and to spot boilerplate."""
    return collocations(read_table(spark, data, "documents").select("text", "lang"))
