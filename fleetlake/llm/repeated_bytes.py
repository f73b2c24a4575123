"""Removal of byte strings that earlier documents already hold, found with suffix arrays.

Every window of 50 bytes belongs to the smallest of its 20-byte hashes, its anchor,
so equal windows have equal anchors wherever they stand.  Three steps follow:

1. Which anchors occur in more than one document, and does their text differ?
2. Stretches of text around these are brought together by anchor.  Where they differ,
   the suffix array of the parts that they may share puts equal windows next to each
   other, which gives the smallest document that holds each.  Stretches that are the
   same wherever their anchor stands travel as hashes.
3. Documents learn which of their windows an earlier one holds, and lose those bytes.

Anchors, stretches and answers travel packed by blocks of documents, and a block sends
equal stretches once.  The windows of an anchor that very many blocks share travel apart
from each other, so no group grows with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.piece_encoding import gather_runs
from fleetlake.llm.suffix_array import suffix_array
from fleetlake.llm.words import _powers, mix, text_blocks
from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

WINDOW = 50
_ANCHOR = 20
_SPREAD = WINDOW - _ANCHOR + 1
#: Windows that one stretch holds at most.
_STRETCH = 64
#: Text in a block of documents, and anchors' text in a bucket, on average.
_BLOCK_BYTES = 2 << 20
_BUCKET_BYTES = 1 << 20
#: Entries of an anchor beyond which its windows are brought together one by one.
CROWDED = 256
_LOW = np.uint64(32)
#: Kinds of shared anchors: text differs, is always the same, or differs and travels window by window.
_MIXED, _UNIFORM, _APART = range(3)
_FOUND = np.dtype([("stretch", "u8"), ("first", "u2"), ("last", "u2"), ("source", "i8"), ("apart", "?")])
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Stretches(NamedTuple):
    """Runs of windows with the same anchor: anchor hash, first byte, number of windows, text's row and content hash."""

    anchors: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    contents: np.ndarray


def _range_hashes(sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int, inverses: np.ndarray) -> np.ndarray:
    return mix((sums[starts + sizes] - sums[starts]) * inverses[starts] + np.asarray(sizes, np.uint64))


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums that give the hash of any range of bytes, and the inverse powers this takes."""
    powers, inverses = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return sums, inverses


def stretches_of(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray, inverses: np.ndarray) -> Stretches:
    """All stretches of some texts."""
    n_places = len(data) - WINDOW + 1
    if n_places <= 0:
        return Stretches(*(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64, np.uint64)))
    least = mix((sums[_ANCHOR:] - sums[:-_ANCHOR]) * inverses[: len(data) - _ANCHOR + 1])
    width = 1
    while width * 2 <= _SPREAD:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (_SPREAD - width)], least[_SPREAD - width :])
    new = np.ones(n_places + WINDOW, bool)
    new[1:n_places] = least[1:] != least[:-1]
    # Runs end where a text's last window does; what follows, up to the next text, is none.
    new[np.minimum(offsets[:-1], n_places)] = True
    new[np.clip(offsets[1:] - WINDOW + 1, 0, n_places)] = True
    run = np.flatnonzero(new[:n_places])
    counts = np.diff(np.append(run, n_places))
    rows = np.searchsorted(offsets, run, "right") - 1
    inside = run + WINDOW <= offsets[rows + 1]
    run, counts, rows = run[inside], counts[inside], rows[inside]
    parts = -(-counts // _STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    run, rows = np.repeat(run, parts) + part * _STRETCH, np.repeat(rows, parts)
    counts = np.minimum(np.repeat(counts, parts) - part * _STRETCH, _STRETCH)
    contents = _range_hashes(sums, run, counts + WINDOW - 1, inverses)
    return Stretches(least[run], run, counts, rows, contents)


def windows_of(found: Stretches, sums: np.ndarray, inverses: np.ndarray) -> Stretches:
    """Each window of some stretches as a stretch of its own."""
    starts = gather_runs(np.arange(len(sums)), found.starts, found.sizes)
    hashes = _range_hashes(sums, starts, WINDOW, inverses)
    return Stretches(hashes, starts, np.ones(len(starts), np.int64), np.repeat(found.rows, found.sizes), hashes)


def _matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in wanted and in the sorted keys that hold the same."""
    low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
    return np.repeat(np.arange(len(wanted)), high - low), gather_runs(np.arange(len(keys)), low, high - low)


def _split_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of runs of equal sorted keys, and their keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return np.append(first, len(keys)), keys[first]


def _short(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket and 32 bits of each anchor in one number."""
    return (anchors >> _LOW) % np.uint64(n_buckets) << _LOW | anchors & np.uint64(0xFFFFFFFF)


def _common(contents: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The content hash that all members of a group have, or 0 if they differ."""
    if not len(first):
        return contents[:0]
    least = np.minimum.reduceat(contents, first)
    return np.where(least == np.maximum.reduceat(contents, first), least, np.uint64(0))


def _anchors(n_buckets: int) -> object:
    # Short numbers sort much faster; there are fewer blocks than buckets.
    small = np.min_scalar_type(n_buckets)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for block in text_blocks(batch.column(1)):
                found = stretches_of(block.data, block.offsets, *_sums(block.data))
                short = _short(found.anchors, n_buckets)
                of_block = np.asarray(batch.column(0))[block.first : block.last][found.rows]
                order = np.lexsort((of_block.astype(small), short))
                short, of_block, rows, contents = short[order], of_block[order], found.rows[order], found.contents[order]
                new = np.ones(len(rows), bool)
                new[1:] = (short[1:] != short[:-1]) | (of_block[1:] != of_block[:-1])
                first = np.flatnonzero(new)
                # One entry tells that a document has the anchor, two that several have.
                copies = 1 + (rows[first] != rows[np.append(first, len(rows))[1:] - 1])
                held.append(tuple(np.repeat(x, copies) for x in (short[first], of_block[first], _common(contents, first))))
            short, blocks, contents = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort((short >> _LOW).astype(small), kind="stable")
            short, blocks, contents = short[order], blocks[order], contents[order]
            bounds, buckets = _split_rows((short >> _LOW).astype(np.int64))
            low, blocks = short.astype(np.uint32), blocks.astype(np.uint32)
            pieces = list(zip(bounds[:-1], bounds[1:], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets),
                    pa.array([low[a:b].tobytes() for a, b in pieces], pa.binary()),
                    pa.array([blocks[a:b].tobytes() for a, b in pieces], pa.binary()),
                    pa.array([contents[a:b].tobytes() for a, b in pieces], pa.binary()),
                ],
                names=["bucket", "anchors", "blocks", "contents"],
            )

    return send


def _joined(column: pa.ChunkedArray, kind: object) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _shared_anchors(crowded_from: int) -> object:
    def find(table: pa.Table) -> pa.Table:
        """For each block, the anchors of a bucket that other documents have too, and their kinds."""
        anchors, blocks = _joined(table["anchors"], np.uint32), _joined(table["blocks"], np.uint32)
        order = np.lexsort((blocks, anchors))
        anchors, blocks = anchors[order], blocks[order]
        bounds, _ = _split_rows(anchors)
        sizes = np.repeat(np.diff(bounds), np.diff(bounds))
        uniform = np.repeat(_common(_joined(table["contents"], np.uint64)[order], bounds[:-1]) != 0, np.diff(bounds))
        kinds = np.where(uniform, _UNIFORM, np.where(sizes > crowded_from, _APART, _MIXED)).astype(np.uint8)
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (blocks[1:] != blocks[:-1])
        kept = (sizes > 1) & new
        anchors, blocks, kinds = anchors[kept], blocks[kept], kinds[kept]
        order = np.argsort(blocks, kind="stable")
        anchors, blocks, kinds = anchors[order], blocks[order], kinds[order]
        bucket = np.uint64(table["bucket"][0].as_py())
        full = bucket << _LOW | anchors.astype(np.uint64)
        bounds, names = _split_rows(blocks)
        pieces = list(zip(bounds[:-1], bounds[1:], strict=True))
        return pa.table(
            {
                "block": pa.array(names.astype(np.int64)),
                "anchors": pa.array([full[a:b].tobytes() for a, b in pieces], pa.binary()),
                "kinds": pa.array([kinds[a:b].tobytes() for a, b in pieces], pa.binary()),
            }
        )

    return find


def _texts(documents: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and offsets of a block's documents."""
    if not documents.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = next(text_blocks(documents["text"], 1 << 62))
    return np.asarray(documents["doc_id"]), whole.data, whole.offsets


_SENT = "bucket long, block long, anchors binary, contents binary, sizes binary, lowest binary, highest binary, kinds binary, text binary"


def _candidates(n_buckets: int) -> object:
    def send(documents: pa.Table, shared: pa.Table) -> pa.Table:
        names = [x.split(" ")[0] for x in _SENT.split(", ")]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 7]
        if not documents.num_rows or not shared.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names=names)
        ids, data, offsets = _texts(documents)
        known, kinds = _joined(shared["anchors"], np.uint64), _joined(shared["kinds"], np.uint8)
        order = np.argsort(known)
        known, kinds = known[order], kinds[order]
        sums, inverses = _sums(data)
        stretches = stretches_of(data, offsets, sums, inverses)
        short = _short(stretches.anchors, n_buckets)
        at = np.minimum(np.searchsorted(known, short), len(known) - 1)
        hit = known[at] == short
        kind = kinds[at]
        whole, apart = hit & (kind != _APART), hit & (kind == _APART)
        parts = [Stretches(*(x[whole] for x in stretches)), windows_of(Stretches(*(x[apart] for x in stretches)), sums, inverses)]
        found = Stretches(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        kind = np.concatenate([kind[whole], np.full(len(parts[1].rows), _APART, np.uint8)])
        # Equal stretches of the block go once, with its smallest and largest document that holds them.
        order = np.lexsort((found.contents, ((found.anchors >> _LOW) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))))
        found, kind = Stretches(*(x[order] for x in found)), kind[order]
        first, _ = _split_rows(found.contents)
        first = first[:-1]
        buckets = ((found.anchors[first] >> _LOW) % np.uint64(n_buckets)).astype(np.int64)
        columns = [
            found.anchors[first],
            found.contents[first],
            found.sizes[first].astype(np.uint16),
            np.minimum.reduceat(ids[found.rows], first) if len(first) else ids[:0],
            np.maximum.reduceat(ids[found.rows], first) if len(first) else ids[:0],
            kind[first],
        ]
        lengths = np.where(kind[first] == _MIXED, found.sizes[first] + WINDOW - 1, 0)
        text, ends = gather_runs(data, found.starts[first], lengths), np.concatenate([[0], np.cumsum(lengths)])
        bounds, names_of = _split_rows(buckets)
        pieces = list(zip(bounds[:-1], bounds[1:], strict=True))
        block = shared["block"][0].as_py()
        arrays = [pa.array(names_of), pa.array([block] * len(pieces), pa.int64())]
        arrays += [pa.array([c[a:b].tobytes() for a, b in pieces], pa.binary()) for c in columns]
        arrays.append(pa.array([text[ends[a] : ends[b]].tobytes() for a, b in pieces], pa.binary()))
        return pa.table(arrays, names=names)

    return send


def first_holders(texts: list[bytes], documents: list[int]) -> list[np.ndarray]:
    """For every window of each text the smallest document that holds it.

    The documents belong to the texts.  Windows that are equal follow each other in the
    suffix array of all texts; bytes that UTF-8 never has keep the texts apart.
    """
    joined = b"\xff".join(texts)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts)).tolist()
    holders = [np.zeros(len(t) - WINDOW + 1, np.int64) for t in texts]
    run: list[tuple[int, int]] = []
    window = b""

    def settle() -> None:
        least = min((documents[k] for k, _ in run), default=0)
        for k, place in run:
            holders[k][place] = least

    for position in suffix_array(joined):
        k = owner[position]
        place = position - int(starts[k])
        if place >= len(holders[k]):
            continue
        here = joined[position : position + WINDOW]
        if here != window:
            settle()
            run, window = [], here
        run.append((k, place))
    settle()
    return holders


def shared_parts(data: np.ndarray, sizes: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows of different texts with the smallest document that holds them.

    The texts have sizes windows each and lie end to end; least are the documents that
    hold them.  Returns text, first and last window and document of each run.  Windows
    that no other text may have stay with the text's own document.  Of the others, parts
    that differ for one anchor go through a suffix array.
    """
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(of)) - (ends - sizes)[of]
    starts = np.arange(len(of)) + of * (WINDOW - 1)
    sums, inverses = _sums(data)
    hashes = _range_hashes(sums, starts, WINDOW, inverses)
    order = np.argsort(hashes, kind="stable")
    bounds, _ = _split_rows(hashes[order])
    elsewhere = np.zeros(len(of), bool)
    elsewhere[order] = np.repeat(of[order[bounds[:-1]]] != of[order[bounds[1:] - 1]], np.diff(bounds))
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (elsewhere[1:] != elsewhere[:-1])
    run = np.flatnonzero(new)
    counts = np.diff(np.append(run, len(of)))
    alone = run[~elsewhere[run]]
    cuts = [(of[alone], place[alone], place[alone] + counts[~elsewhere[run]], least[of[alone]])]
    run, counts = run[elsewhere[run]], counts[elsewhere[run]]
    contents = _range_hashes(sums, starts[run], counts + WINDOW - 1, inverses)
    order = np.lexsort((contents, anchors[of[run]]))
    run, counts, contents = run[order], counts[order], contents[order]
    bounds, _ = _split_rows(contents)
    first = bounds[:-1]
    holder = np.minimum.reduceat(least[of[run]], first) if len(first) else least[:0]
    groups, _ = _split_rows(anchors[of[run[first]]])
    single = np.repeat(np.diff(groups) == 1, np.diff(groups))
    # Of each different part: its number, first and last window, and their document.
    found = [(np.flatnonzero(single), np.zeros(single.sum(), np.int64), counts[first[single]], holder[single])]
    for a, b in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
        if b - a > 1:
            texts = [data[starts[run[k]] : starts[run[k]] + counts[k] + WINDOW - 1].tobytes() for k in first[a:b]]
            for part, held in enumerate(first_holders(texts, holder[a:b].tolist()), a):
                edges, sources = _split_rows(held)
                found.append((np.full(len(sources), part), edges[:-1], edges[1:], sources))
    part, low, high, source = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(part, kind="stable")
    at, hit = _matches(part[order], np.repeat(np.arange(len(first)), np.diff(bounds)))
    hit = order[hit]
    cuts.append((of[run[at]], place[run[at]] + low[hit], place[run[at]] + high[hit], source[hit]))
    return tuple(np.concatenate(x) for x in zip(*cuts, strict=True))


def _answers(table: pa.Table) -> pa.Table:
    """For each block, the windows of its stretches that a document before its last one holds."""
    anchors, contents = _joined(table["anchors"], np.uint64), _joined(table["contents"], np.uint64)
    sizes, kinds = _joined(table["sizes"], np.uint16).astype(np.int64), _joined(table["kinds"], np.uint8)
    lowest, highest = _joined(table["lowest"], np.int64), _joined(table["highest"], np.int64)
    text = _joined(table["text"], np.uint8)
    lengths = np.where(kinds == _MIXED, sizes + WINDOW - 1, 0)
    blocks = np.repeat(np.asarray(table["block"]), [len(x.as_buffer()) // 8 for x in table["anchors"]])
    order = np.argsort(contents, kind="stable")
    bounds, names = _split_rows(contents[order])
    samples = order[bounds[:-1]]
    least = np.minimum.reduceat(lowest[order], bounds[:-1]) if len(samples) else lowest[:0]
    mixed = np.flatnonzero(kinds[samples] == _MIXED)
    same = np.flatnonzero(kinds[samples] != _MIXED)
    differing = samples[mixed]
    data = gather_runs(text, (np.cumsum(lengths) - lengths)[differing], lengths[differing])
    sample, first, last, source = shared_parts(data, sizes[differing], anchors[differing], least[mixed])
    sample = np.concatenate([same, mixed[sample]])
    first, last = np.concatenate([np.zeros(len(same), np.int64), first]), np.concatenate([sizes[samples[same]], last])
    source = np.concatenate([least[same], source])
    by_sample = np.argsort(sample, kind="stable")
    member, cut = _matches(sample[by_sample], np.repeat(np.arange(len(samples)), np.diff(bounds)))
    member, cut = order[member], by_sample[cut]
    earlier = source[cut] < highest[member]
    member, cut = member[earlier], cut[earlier]
    by_block = np.argsort(blocks[member], kind="stable")
    member, cut = member[by_block], cut[by_block]
    found = np.zeros(len(member), _FOUND)
    found["stretch"], found["first"], found["last"], found["source"] = contents[member], first[cut], last[cut], source[cut]
    found["apart"] = kinds[member] == _APART
    bounds, names = _split_rows(blocks[member])
    pieces = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.table({"block": pa.array(names, pa.int64()), "found": pa.array(pieces, pa.binary())})


def removed_bytes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which bytes an earlier document's windows cover."""
    covered = np.zeros(len(data) + 1, np.int64)
    if len(found):
        sums, inverses = _sums(data)
        for apart in (False, True):
            answers = found[found["apart"] == apart]
            if not len(answers):
                continue
            answers = answers[np.argsort(answers["stretch"], kind="stable")]
            # A small table drops most hashes that have no answer.
            known = np.zeros(1 << 20, bool)
            known[answers["stretch"] >> np.uint64(44)] = True
            if apart:
                hashes = mix((sums[WINDOW:] - sums[:-WINDOW]) * inverses[: len(data) - WINDOW + 1] + np.uint64(WINDOW))
                starts = np.flatnonzero(known[hashes >> np.uint64(44)])
                rows = np.searchsorted(offsets, starts, "right") - 1
                inside = starts + WINDOW <= offsets[rows + 1]
                starts, rows, hashes = starts[inside], rows[inside], hashes[starts[inside]]
            else:
                _, starts, _, rows, hashes = stretches_of(data, offsets, sums, inverses)
                maybe = known[hashes >> np.uint64(44)]
                starts, rows, hashes = starts[maybe], rows[maybe], hashes[maybe]
            at, answer = _matches(answers["stretch"], hashes)
            earlier = answers["source"][answer] < ids[rows[at]]
            at, answer = at[earlier], answer[earlier]
            np.add.at(covered, starts[at] + answers["first"][answer], 1)
            np.add.at(covered, starts[at] + answers["last"][answer] + WINDOW - 1, -1)
    return np.cumsum(covered[:-1]) > 0


def _cleaned(with_text: bool) -> object:
    def clean(documents: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, offsets = _texts(documents)
        gone = removed_bytes(data, offsets, ids, _joined(answers["found"], _FOUND))
        rows, kept_bytes = [], []
        for doc_id, a, b in zip(ids.tolist(), offsets[:-1], offsets[1:], strict=True):
            mask = gone[a:b]
            kept = data[a:b][~mask].tobytes()
            n_spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + mask[:1].sum())
            rows.append((doc_id, int(b - a), int(mask.sum()), n_spans, hashlib.sha256(kept).hexdigest()))
            kept_bytes.append(kept)
        columns = list(zip(*rows, strict=True)) if rows else [()] * 5
        table = {
            name: pa.array(column, kind)
            for name, column, kind in zip(
                ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"), columns, [pa.int64()] * 4 + [pa.string()], strict=True
            )
        }
        return pa.table(table | ({"kept": pa.array(kept_bytes, pa.binary())} if with_text else {}))

    return clean


def remove_repeated_bytes(documents: DataFrame, with_text: bool = False, crowded_from: int = CROWDED) -> DataFrame:
    """Documents without the bytes that strings of 50 bytes from earlier documents cover.

    Takes ``doc_id, text``, the text as UTF-8 and null as empty.  A byte goes if some
    50-byte string over it also stands in a document with a smaller id, in texts as
    given.  Returns sizes, the number of removed runs and the SHA-256 of what is left,
    and with with_text those bytes themselves as ``kept``, which may break characters.
    crowded_from changes how work is spread, not the result.
    Repeats within a document stay, as do rows that share an id.  Rows without an id
    are left out.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated-bytes")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks, n_buckets = n_bytes // _BLOCK_BYTES + 1, n_bytes // _BUCKET_BYTES + 1
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)))
    (
        blocked.select("block", "text")
        .mapInArrow(_anchors(n_buckets), "bucket long, anchors binary, blocks binary, contents binary")
        .groupBy("bucket")
        .applyInArrow(_shared_anchors(crowded_from), "block long, anchors binary, kinds binary")
        .write.parquet(f"{folder}/shared")
    )
    by_block = blocked.groupBy("block")
    (
        by_block.cogroup(spark.read.parquet(f"{folder}/shared").groupBy("block"))
        .applyInArrow(_candidates(n_buckets), _SENT)
        .groupBy("bucket")
        .applyInArrow(_answers, "block long, found binary")
        .write.parquet(f"{folder}/answers")
    )
    schema = _RESULT + ", kept binary" if with_text else _RESULT
    return by_block.cogroup(spark.read.parquet(f"{folder}/answers").groupBy("block")).applyInArrow(_cleaned(with_text), schema)


def documents_without_repeats(spark: SparkSession, data: str) -> DataFrame:
    """What is left of every document when text that earlier ones hold is removed, and how much that is."""
    return remove_repeated_bytes(read_table(spark, data, "documents"))
