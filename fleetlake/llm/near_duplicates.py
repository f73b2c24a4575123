"""Near-duplicate documents by BagMinHash signatures.

A text is the multiset of its five-word shingles.  A signature keeps, for each
of its components, the earliest point of a Poisson process that runs over time
and over the weights of all shingles, so two signatures agree in a component
with the probability of the weighted Jaccard similarity.  Weights are cut into
levels that double in height: a shingle takes part with the whole of its lower
levels and a matching share of its highest one, so a count of a million costs
twenty streams of points and not a million.

Texts that share a band of components are compared by their full multisets: first
each member of a band with a few centres, which joins large groups of near copies.
Members that this leaves in different classes meet again by their rarest shingles.
Two texts can only reach the similarity if they share one of these, so no link is
missed, and what a whole crowd has in common brings no pairs together.  Short parity
marks bound how much two texts differ, so most pairs that fall short are never made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.bitmaps import hash_bitmap, may_hold
from fleetlake.llm.components import connected_components
from fleetlake.llm.words import Block, combined, hashed_words, mix, text_blocks, turned, window_rows
from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 5
#: Members of a band that its others are compared with at first.
CENTRES = 2
#: Orders in which centres are drawn, shared by the bands: a member of a large group meets this times CENTRES others at most, not more with every band.
DRAWS = 3
#: Size of the table of shingle frequencies, as a power of two.
FREQUENCY_BITS = 20
#: Parity bits kept of each text's shingles, a multiple of 64.
MARK_BITS = 512
_BLOCK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = "doc_id long, content_a long, content_b long, n_shingles long, bands array<long>"
_COMPARED = "a long, b long, similarity double"
_RARE = "doc_id long, class long, size int, at int, token long, marks array<long>"


def shingles_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts with their counts and texts, and a 128-bit digest of each text's words.

    A text of fewer words than a shingle has none; its digest still tells it apart.
    """
    hashes, bounds = hashed_words(block)
    places, rows = window_rows(bounds, SHINGLE_WORDS)
    shingles = combined(hashes, tuple(range(SHINGLE_WORDS)), SHINGLE_WORDS)[places]
    in_text = np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
    digests = []
    for salt in (1, 2):
        mixed = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + (in_text * np.uint64(2) + np.uint64(1)) * _GOLDEN * np.uint64(salt)))])
        digests.append(mixed[bounds[1:]] - mixed[bounds[:-1]])
    order = np.argsort(shingles ^ mix(rows.astype(np.uint64) + _GOLDEN))
    shingles, rows = shingles[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(rows)))
    return shingles[starts], counts, rows[starts], np.stack(digests)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def bag_signatures(shingles: np.ndarray, counts: np.ndarray, rows: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """BagMinHash signatures of n_rows weighted sets: one row of ``size`` point hashes each, 0 for empty sets.

    Every stream of points belongs to one level of one shingle and runs in time
    order, so it can stop once it is later than all components of its text.
    """
    streams = []
    low, height = 0, 1
    while (part := np.flatnonzero(counts > low)).size:
        seeds = mix(shingles[part] + np.uint64(low * int(_GOLDEN) & 0xFFFFFFFFFFFFFFFF))
        share = np.minimum(1.0, (counts[part] - low) / height)
        streams.append((rows[part], seeds, np.full(len(part), float(height)), share))
        low, height = low + height, low + height
    times = np.full(n_rows * size, np.inf)
    points = np.zeros(n_rows * size, np.uint64)
    if not streams:
        return points.reshape(n_rows, size)
    row, seed, rate, share = (np.concatenate(x) for x in zip(*streams, strict=True))
    clock = np.zeros(len(row))
    while len(row):
        seed = mix(seed + _GOLDEN)
        clock = clock - np.log(_uniform(seed)) / rate
        place = mix(seed ^ _GOLDEN)
        slot = row * size + ((place >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
        inside = (share >= 1) | (_uniform(mix(place)) <= share)
        slot_in, clock_in = slot[inside], clock[inside]
        np.minimum.at(times, slot_in, clock_in)
        first = times[slot_in] == clock_in
        points[slot_in[first]] = seed[inside][first]
        latest = times.reshape(n_rows, size).max(1)
        going = clock < latest[row]
        row, seed, rate, share, clock = row[going], seed[going], rate[going], share[going], clock[going]
    return points.reshape(n_rows, size)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1), _BLOCK_BYTES):
            shingles, counts, rows, digests = shingles_of(block)
            n_rows = block.last - block.first
            signatures = bag_signatures(shingles, counts, rows, n_rows, BANDS * BAND_ROWS)
            bands = np.zeros((n_rows, BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + signatures[:, k::BAND_ROWS] + _GOLDEN)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            sizes = np.bincount(rows, counts, n_rows).astype(np.int64)
            filled = sizes > 0
            ends = np.concatenate([[0], np.cumsum(np.where(filled, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(block.first, n_rows),
                    pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[filled].ravel().view(np.int64))),
                ],
                names=["doc_id", "content_a", "content_b", "n_shingles", "bands"],
            )


def _multisets(wanted: Broadcast) -> object:
    """The shingles of each wanted text as sorted 32-bit hashes, repeated ones as often as they occur."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(may_hold(wanted, turned(ids.view(np.uint64)))))
            for block in text_blocks(batch.column(1), _BLOCK_BYTES):
                shingles, counts, rows, _ = shingles_of(block)
                keys = np.repeat((rows.astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32)), counts)
                keys.sort()
                cuts = np.searchsorted(keys >> np.uint64(32), np.arange(block.last - block.first + 1))
                short = keys.astype(np.uint32)
                sets = [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                ids = batch.column(0).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return find


def multiset_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted lists with repeats."""
    both = np.concatenate([a, b])
    order = np.argsort(both, kind="stable")
    both, from_b = both[order], order >= len(a)
    starts = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]]))
    total = np.diff(np.append(starts, len(both)))
    in_b = np.add.reduceat(from_b.astype(np.int64), starts)
    shared = np.minimum(total - in_b, in_b).sum()
    return float(shared / (len(both) - shared))


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2), batch.column(3), strict=True)
        values = [multiset_similarity(*(np.frombuffer(x.as_buffer(), np.uint32) for x in pair)) for pair in pairs]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values, pa.float64())], names=["a", "b", "similarity"])


def _tokens(shingles: np.ndarray) -> np.ndarray:
    """A sorted list with repeats as a set: the second occurrence of a shingle is another token than the first."""
    occurrence = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
    return mix((occurrence.astype(np.uint64) << np.uint64(32)) + shingles + _GOLDEN)


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def parity_marks(tokens: np.ndarray) -> np.ndarray:
    """For each of MARK_BITS groups of tokens whether an odd number of them is there, packed into 64-bit numbers.

    Marks of two sets differ in no more bits than there are tokens in one set only.
    """
    odd = np.bincount((tokens % np.uint64(MARK_BITS)).astype(np.int64), minlength=MARK_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << FREQUENCY_BITS, np.int64)
    for batch in batches:
        for shingles in batch.column(0):
            np.add.at(counts, _slots(_tokens(np.frombuffer(shingles.as_buffer(), np.uint32))), 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])


def _rarest(frequencies, min_similarity: float) -> object:
    """The rarest tokens of each text, of which a similar text shares at least one, with their places in the order of rarity."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(frequencies.value, np.int64)
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            sizes = np.zeros(len(batch), np.int32)
            marks = np.zeros((len(batch), MARK_BITS // 64), np.int64)
            for k, shingles in enumerate(batch.column(2)):
                tokens = _tokens(np.frombuffer(shingles.as_buffer(), np.uint32))
                sizes[k], marks[k] = len(tokens), parity_marks(tokens)
                order = np.lexsort((tokens, counts[_slots(tokens)]))
                found.append(tokens[order[: int(len(tokens) * (1 - min_similarity) + 1e-6) + 1]])
            lengths = [len(x) for x in found[1:]]
            rows = np.repeat(np.arange(len(batch)), lengths)
            places = np.concatenate([np.zeros(0, np.int32), *(np.arange(n, dtype=np.int32) for n in lengths)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    batch.column(1).take(pa.array(rows)),
                    pa.array(sizes[rows]),
                    pa.array(places, pa.int32()),
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * marks.shape[1]), pa.array(marks[rows].ravel())),
                ],
                names=["doc_id", "class", "size", "at", "token", "marks"],
            )

    return find


def pairs_by_rarest(unsettled: DataFrame, min_similarity: float, folder: str) -> DataFrame:
    """All pairs ``a, b`` of different classes that may reach the similarity, from ``doc_id, class, shingles`` rows.

    Tokens are put in one order for all texts, rare ones first.  At the first token that
    two texts share, what is left of each must hold their whole overlap.  In the smaller
    text that token is among an even shorter part of the rarest ones, so tokens are only
    joined with those of such parts.  Pairs whose marks differ in more bits than similar
    texts have different tokens are left out.  Any order gives the same similar pairs; frequencies
    that fall into one slot of the table are added up and cost comparisons only.
    """
    spark = unsettled.sparkSession
    table = np.zeros(1 << FREQUENCY_BITS, np.int64)
    counted = unsettled.select("shingles").mapInArrow(_frequencies, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    frequencies = spark.sparkContext.broadcast(table.tobytes())
    unsettled.select("doc_id", "class", "shingles").mapInArrow(_rarest(frequencies, min_similarity), _RARE).write.parquet(f"{folder}/rarest")
    rarest = spark.read.schema(_RARE).parquet(f"{folder}/rarest")
    # Of two classes at least one is not the token's largest, whose members need not meet each other.
    largest = (
        rarest.groupBy("token", "class")
        .agg(F.count("*").alias("n"))
        .groupBy("token")
        .agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.count("*").alias("n_classes"))
        .where("n_classes > 1")
        .drop("n_classes")
    )
    share = min_similarity / (1 + min_similarity)
    in_short_part = F.col("size") - F.col("at") >= 2 * share * F.col("size") - 1e-6
    met = rarest.join(largest, "token").withColumn("short", in_short_part)
    left = met.where("class <> largest").select(
        "token", F.explode(F.when(F.col("short"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("side"), "doc_id", "class", "size", "at", "marks"
    )
    right = met.select(
        "token",
        F.explode(F.when(F.col("short"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1)))).alias("side"),
        F.col("doc_id").alias("other"),
        F.col("class").alias("other_class"),
        F.col("size").alias("other_size"),
        F.col("at").alias("other_at"),
        F.col("marks").alias("other_marks"),
    )
    left_over = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    both_sizes = F.col("size") + F.col("other_size")
    differing = sum((F.bit_count(F.col("marks")[k].bitwiseXOR(F.col("other_marks")[k])) for k in range(MARK_BITS // 64)), F.lit(0))
    may_reach = (left_over >= share * both_sizes - 1e-6) & (differing <= (1 - 2 * share) * both_sizes + 1e-6)
    return (
        left.join(right, ["token", "side"])
        .where((F.col("class") != F.col("other_class")) & may_reach)
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )


def links_by_centre(alike: DataFrame) -> DataFrame:
    """Fewer links ``a, b`` with the same components, from links of centres ``a`` with their likes ``b``.

    A text keeps the link to one of its centres, and this one is linked with the others.
    Texts of a large group have the same few centres, so these links are few.
    """
    return (
        alike.groupBy("b")
        .agg(F.min("a").alias("hub"), F.collect_set("a").alias("centres"))
        .select(F.col("hub").alias("a"), F.explode(F.array_union("centres", F.array("b"))).alias("b"))
        .where("a <> b")
        .distinct()
    )


def similar_classes(documents: DataFrame, signed: DataFrame, min_similarity: float, folder: str) -> DataFrame:
    """Classes ``node, component`` of documents that verified links hold together; others have no row.

    Takes texts by id, and their band lists with the numbers of shingles.  A band's
    members are compared with its centres.  Where a band still holds different classes then, its members are compared with all texts that
    their rarest shingles leave possible.
    """
    spark = documents.sparkSession

    def crowded(keys: DataFrame) -> DataFrame:
        mixed = keys.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
        return keys.join(mixed.select("key"), "key", "left_semi")

    def compare(pairs: DataFrame, path: str) -> None:
        (
            pairs.join(sets.selectExpr("doc_id a", "shingles of_a"), "a")
            .join(sets.selectExpr("doc_id b", "shingles of_b"), "b")
            .select("a", "b", "of_a", "of_b")
            .mapInArrow(_compared, _COMPARED)
            .write.parquet(path)
        )

    bands = signed.select("doc_id", F.col("doc_id").alias("class"), "n_shingles", F.explode("bands").alias("key"))
    crowded(bands).write.parquet(f"{folder}/open")
    still_open = spark.read.parquet(f"{folder}/open")
    # Filtered where they are read, so that no text is shuffled; the joins below drop what a full bitmap lets through.
    wanted = hash_bitmap(still_open.select(F.xxhash64("doc_id").alias("id_hash")), "id_hash")
    documents.mapInArrow(_multisets(wanted), "doc_id long, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # Weighted sets whose sizes differ by more than this can't reach the similarity.
    comparable = F.least("n_shingles", "centre_shingles") >= F.greatest("n_shingles", "centre_shingles") * min_similarity
    draw = F.xxhash64("doc_id", F.pmod("key", F.lit(DRAWS)))
    centres = (
        still_open.groupBy("key", F.pmod(draw, F.lit(CENTRES)).alias("part"))
        .agg(F.min_by(F.struct("doc_id", "n_shingles"), F.struct(draw, "doc_id")).alias("c"))
        .selectExpr("key", "c.doc_id centre", "c.n_shingles centre_shingles")
    )
    met = still_open.join(centres, "key").where((F.col("doc_id") != F.col("centre")) & comparable)
    ends = F.least("doc_id", "centre").alias("low"), F.greatest("doc_id", "centre").alias("high")
    oriented = met.groupBy(*ends).agg(F.min("centre").alias("a"))
    compare(oriented.select("a", F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("b")), f"{folder}/compared-0")
    alike = F.col("similarity") >= min_similarity
    by_centres = links_by_centre(spark.read.parquet(f"{folder}/compared-0").where(alike).select("a", "b"))
    merged = connected_components(by_centres)
    # A centre has met all members of its key and need not meet them again.
    others = (
        still_open.join(centres.select("key", F.col("centre").alias("doc_id")), ["key", "doc_id"], "left_anti")
        .join(merged, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class"), "key")
    )
    crowded(others).select("doc_id", "class").distinct().join(sets, "doc_id").write.parquet(f"{folder}/unsettled")
    pairs = pairs_by_rarest(spark.read.parquet(f"{folder}/unsettled"), min_similarity, folder)
    met_before = spark.read.parquet(f"{folder}/compared-0").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    compare(pairs.join(met_before, ["a", "b"], "left_anti"), f"{folder}/compared-1")
    by_rarest = spark.read.parquet(f"{folder}/compared-1").where(alike).select("a", "b")
    return connected_components(by_centres.unionAll(by_rarest))


def near_duplicate_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Class of every ``doc_id, text`` row: ``doc_id, class_id, copy_of``.

    Texts that share at least min_similarity of their five-word shingles, repeats
    counted, are linked; ``class_id`` is the smallest id among all documents that
    are linked directly or through others, and ``copy_of`` the smallest id with
    the same words in the same order.  Texts under five words are alike only as
    copies; null texts and texts without a word are all copies of each other.
    Rows without an id are left out; an id must not stand for different texts.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    texts.mapInArrow(_sketches, _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(_SKETCH).parquet(f"{folder}/sketches")
    content = ["content_a", "content_b"]
    firsts = sketches.groupBy(*content).agg(F.min("doc_id").alias("copy_of"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    signed = firsts.select(F.col("copy_of").alias("doc_id"), "n_shingles", "bands")
    labels = similar_classes(texts, signed, min_similarity, folder)
    return (
        sketches.select("doc_id", *content)
        .join(firsts.select("copy_of", *content), content)
        .join(labels, F.col("copy_of") == F.col("node"), "left")
        .select("doc_id", F.coalesce("component", "copy_of").alias("class_id"), "copy_of")
    )


def near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Near-duplicate class of every document, so that a corpus keeps one text of each class."""
    return near_duplicate_classes(read_table(spark, data, "documents"))
