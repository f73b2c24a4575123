"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over a window of words: the hash of a window uses only
the words the mask selects, so two passages still share seeds when words at the
ignored places were replaced.  Seeds of the corpus are joined with those of the
benchmark; around each hit both texts are aligned and the longest stretch in
which most words agree is measured, so a chance hit is not a finding.

Corpus seeds that cannot be in the benchmark are left out before the join by a
bitmap of benchmark seeds.  Its size is fixed; a large benchmark only lets more
seeds through to the join, which is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.words import combined, hashed_words, text_blocks, window_rows
from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

#: Word places that each mask selects, in windows of SPAN words.
MASKS = (
    (0, 1, 2, 4, 5, 8, 10),
    (0, 1, 3, 6, 7, 9, 10),
    (0, 2, 3, 4, 7, 8, 10),
    (0, 3, 5, 6, 8, 9, 10),
)
SPAN = 11
#: Words kept on both sides of a run of hits, to measure overlaps past their last hit.
MARGIN = 32
BITMAP_BITS = 26
MIN_WORDS = 13
#: Items of fewer words stand in too many texts by chance, so they only count as the whole text of a document.
LEAST_ITEM_WORDS = 5
MIN_AGREEMENT = 0.8

_RUNS = "doc_id long, first_word long, words binary, seeds array<struct<seed: long, at: int>>"
_SEEDS = "seed long, item_id long, item_at int"
_OVERLAPS = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long"


def seeds_of(hashes: np.ndarray, bounds: np.ndarray, short_sizes: Iterable[int] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of every mask with their start positions and texts, and of all words in windows of the short sizes."""
    found = []
    for mask, span in [(m, SPAN) for m in MASKS] + [(tuple(range(n)), n) for n in short_sizes]:
        positions, rows = window_rows(bounds, span)
        found.append((combined(hashes, mask, span)[positions], positions, rows))
    seeds, starts, texts = zip(*found, strict=True)
    return np.concatenate(seeds), np.concatenate(starts), np.concatenate(texts)


def _whole_text_seeds(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The seeds of all words of those texts that have just so many."""
    texts = np.flatnonzero(np.diff(bounds) == size)
    starts = bounds[texts]
    return combined(hashes, tuple(range(size)), size)[starts] if len(texts) else np.zeros(0, np.uint64), starts, texts


def _benchmark_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for block in text_blocks(batch.column(1)):
            hashes, bounds = hashed_words(block)
            sizes = np.diff(bounds)
            seeds, starts, texts = seeds_of(hashes, bounds, range(1, SPAN))
            # An item shorter than the span has one seed of all its words; longer ones need no short seeds.
            first_short = len(MASKS) * int(np.maximum(sizes - SPAN + 1, 0).sum())
            lengths = np.repeat(np.arange(1, SPAN), [int(np.maximum(sizes - n + 1, 0).sum()) for n in range(1, SPAN)])
            wanted = np.concatenate([np.ones(first_short, bool), sizes[texts[first_short:]] == lengths])
            seeds, starts, texts = seeds[wanted], starts[wanted], texts[wanted]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(seeds.view(np.int64)),
                    ids.take(pa.array(texts + block.first)),
                    pa.array((starts - bounds[texts]).astype(np.int32)),
                ],
                names=["seed", "item_id", "item_at"],
            )


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, bounds = hashed_words(block)
            words = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ids = batch.column(0).slice(block.first, block.last - block.first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(words, pa.binary())], names=["item_id", "item_words"])


def _possible_runs(bitmap, short_sizes: list[int]) -> object:
    """Runs of corpus words whose seeds may be in the benchmark, with margins on both sides."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bitmap.value, np.uint8)
        mask = np.uint64((1 << BITMAP_BITS) - 1)
        for batch in batches:
            ids = batch.column(0)
            for block in text_blocks(batch.column(1)):
                hashes, bounds = hashed_words(block)
                seeds, starts, texts = seeds_of(hashes, bounds, [n for n in short_sizes if n >= LEAST_ITEM_WORDS])
                whole = [_whole_text_seeds(hashes, bounds, n) for n in short_sizes if n < LEAST_ITEM_WORDS]
                seeds, starts, texts = (np.concatenate(x) for x in zip((seeds, starts, texts), *whole, strict=True))
                slots = seeds & mask
                hit = np.flatnonzero(known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
                if not len(hit):
                    continue
                hit = hit[np.argsort(starts[hit], kind="stable")]
                seeds, starts, texts = seeds[hit].view(np.int64), starts[hit], texts[hit]
                new_run = (np.diff(texts) != 0) | (np.diff(starts) > MARGIN)
                edges = np.concatenate([[0], np.flatnonzero(new_run) + 1, [len(hit)]])
                rows = []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    text = texts[a]
                    first = max(starts[a] - MARGIN, bounds[text])
                    last = min(starts[b - 1] + SPAN + MARGIN, bounds[text + 1])
                    found = [{"seed": s, "at": p} for s, p in zip(seeds[a:b].tolist(), (starts[a:b] - first).tolist(), strict=True)]
                    rows.append((text + block.first, first - bounds[text], hashes[first:last].tobytes(), found))
                at, first_word, words, found = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(at)),
                        pa.array(first_word, pa.int64()),
                        pa.array(words, pa.binary()),
                        pa.array(found, pa.list_(pa.struct([("seed", pa.int64()), ("at", pa.int32())]))),
                    ],
                    names=["doc_id", "first_word", "words", "seeds"],
                )

    return find


def longest_stretch(equal: np.ndarray, min_agreement: float) -> tuple[int, int, int]:
    """Start, length and agreeing words of the longest stretch between two agreeing words in which min_agreement of the words agree."""
    if not equal.any():
        return 0, 0, 0
    sums = np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - min_agreement, -min_agreement))])
    lowest = np.minimum.accumulate(np.where(equal, sums[:-1], np.inf))
    ends = np.flatnonzero(equal) + 1
    starts = np.searchsorted(-lowest, -(sums[ends] + 1e-9))
    k = int(np.argmax(ends - starts))
    start, end = int(starts[k]), int(ends[k])
    return start, end - start, int(equal[start:end].sum())


def _measured(min_words: int, min_agreement: float) -> object:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split(" ")[0] for x in _OVERLAPS.split(", ")]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                document = np.frombuffer(row["words"], np.uint64)
                item = np.frombuffer(row["item_words"], np.uint64)
                shift = row["shift"]
                first, last = max(0, -shift), min(len(item), len(document) - shift)
                equal = item[first:last] == document[first + shift : last + shift]
                start, size, n_equal = longest_stretch(equal, min_agreement)
                if size >= min(min_words, len(item)):
                    at = first + start
                    rows.append((row["doc_id"], row["item_id"], row["first_word"] + at + shift, at, size, n_equal))
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return measure


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, min_agreement: float = MIN_AGREEMENT
) -> DataFrame:
    """Passages that documents share with benchmark items, allowing for replaced words.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are not read.
    Returns one row per document and item with an overlap: its start in both
    texts (in words from 0), its length and how many of its words agree.  An
    overlap has min_words words, or all of a shorter item; items under LEAST_ITEM_WORDS
    words are only found in documents that have no other words.  Documents without an
    overlap have no row, nor do null or empty texts or rows without an id;
    repeated rows give one finding.
    """
    spark = documents.sparkSession
    corpus = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    seeds = items.mapInArrow(_benchmark_seeds, _SEEDS).distinct()
    slot = F.col("seed").bitwiseAND((1 << BITMAP_BITS) - 1)
    chunks = (
        seeds.groupBy(F.bitmap_bucket_number(slot + 1).alias("chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits"))
        .collect()
    )
    bitmap = bytearray(1 << (BITMAP_BITS - 3))
    for chunk, bits in chunks:
        bitmap[(chunk - 1) * len(bits) : chunk * len(bits)] = bits
    folder = run_folder(spark, "benchmark-hits")
    words = items.mapInArrow(_item_words, "item_id long, item_words binary").dropDuplicates(["item_id"])
    n_words = (F.octet_length("item_words") / 8).cast("int").alias("n")
    short_sizes = [row["n"] for row in words.select(n_words).where((F.col("n") > 0) & (F.col("n") < SPAN)).distinct().collect()]
    corpus.mapInArrow(_possible_runs(spark.sparkContext.broadcast(bytes(bitmap)), short_sizes), _RUNS).write.parquet(folder)
    runs = spark.read.schema(_RUNS).parquet(folder)
    places = (
        runs.select("doc_id", "first_word", F.inline("seeds"))
        .join(seeds, "seed")
        .select("doc_id", "first_word", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    # Of a run only the words opposite the item go on, so a row is never longer than its item.
    skipped = F.greatest(F.col("shift"), F.lit(0))
    aligned = (
        places.join(runs.drop("seeds"), ["doc_id", "first_word"])
        .join(words, "item_id")
        .select(
            "doc_id",
            "item_id",
            "item_words",
            (F.col("first_word") + skipped).alias("first_word"),
            (F.col("shift") - skipped).alias("shift"),
            F.col("words").substr(skipped * 8 + 1, F.octet_length("item_words")).alias("words"),
        )
    )
    best = F.max_by(F.struct("doc_word", "item_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("doc_word"), -F.col("item_word")))
    return (
        aligned.mapInArrow(_measured(min_words, min_agreement), _OVERLAPS)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def contaminated_documents(spark: SparkSession, data: str) -> DataFrame:
    """Every passage of the corpus that repeats a benchmark item, so that test answers can be kept out of training."""
    return benchmark_overlaps(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
