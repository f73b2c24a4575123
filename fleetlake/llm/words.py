"""Words of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; ASCII
letters are compared in lower case.  Texts arrive as Arrow batches and are
worked on in blocks of about a megabyte, so the memory a task needs follows
its longest text and not the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _fold_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for code in range(256):
        if code >= 0x80 or chr(code).isalnum():
            table[code] = ord(chr(code).lower()) if code < 0x80 else code
    return table


FOLD = _fold_table()


class Block(NamedTuple):
    """Consecutive rows of a batch: their texts' bytes end to end, and where each starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks of whole texts; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        start, end = offsets[first], offsets[last]
        yield Block(first, last, data[start:end], offsets[first : last + 1] - start)
        first = last


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.ones(1, np.uint64)
        step = base
        for _ in range(bits):
            table = np.concatenate([table, table * np.uint64(step)])
            step = step * step & _MASK
        tables.append(table)
    return tables[0], tables[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def turned(hashes: np.ndarray) -> np.ndarray:
    """What Spark's xxhash64 function gives for each 64-bit number."""
    def rotate(x: np.ndarray, bits: int) -> np.ndarray:
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    # The five primes of the published hash function; Spark's seed is 42.
    p1, p2, p3, p4, p5 = np.array(
        [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
    )
    x = rotate(hashes * p2, 31) * p1 ^ np.uint64(42 + int(p5) + 8)
    x = rotate(x, 27) * p1 + p4
    x = (x ^ x >> np.uint64(33)) * p2
    x = (x ^ x >> np.uint64(29)) * p3
    return x ^ x >> np.uint64(32)


def hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and where each text's words start (one bound more than texts)."""
    size = len(block.data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(block.offsets), np.int64)
    folded = FOLD[block.data]
    edge = np.zeros(size + 1, bool)
    edge[block.offsets] = True
    inside = folded != 0
    starts_here, ends_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1] | edge[1:-1]
    ends_here[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    powers, inverses = _powers(max(20, int(size - 1).bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(folded * powers[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return hashes, np.searchsorted(starts, block.offsets)


def rows_of(bounds: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, counted from the block's first."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def combined(hashes: np.ndarray, offsets: tuple[int, ...], span: int) -> np.ndarray:
    """One hash for each start position, made of the words at the given offsets in a window of span words."""
    count = len(hashes) - span + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k, offset in enumerate(offsets):
        total += hashes[offset : offset + count] * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
    return mix(total)


def window_rows(bounds: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions whose whole window of span words lies in one text, and that text's number."""
    counts = np.maximum(np.diff(bounds) - span + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    firsts = np.cumsum(counts) - counts
    return np.arange(len(rows)) - firsts[rows] + bounds[:-1][rows], rows
