"""SentencePiece encoding and decoding of whole texts with batched Viterbi search.

All distinct words of a block advance together, byte by byte; words of equal
length also end together.  At each byte the substrings that end there are probed
among the sorted piece keys, and the best way to get there is kept with a
backpointer.  Bytes outside every piece are encoded as byte pieces, so decoding
gives every text back.  Encoding is a projection: no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.pieces import PieceProbe, Vocabulary, Words, cut_words, default_model, load_vocabulary
from fleetlake.llm.words import _powers, text_blocks
from fleetlake.sources.tables import read_table

_BLOCK_BYTES = 1 << 20
_ENCODED = "doc_id long, n_tokens long, tokens array<int>"


def encode_words(words: Words, vocabulary: Vocabulary, probe: PieceProbe) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words end to end, and where each word's ids start."""
    n_words = len(words.starts)
    if not n_words:
        return np.zeros(0, np.int32), np.zeros(1, np.int64)
    longest = int(words.lengths[0])
    powers = _powers(max(20, longest.bit_length()))[0]
    active = np.searchsorted(-words.lengths, -np.arange(longest + 1), "right")
    level = np.concatenate([[0], np.cumsum(active)])
    back_id, back_size = np.zeros(level[-1], np.int32), np.zeros(level[-1], np.uint8)
    sums, best = {0: np.zeros(n_words, np.uint64)}, {0: np.zeros(n_words)}
    for end in range(1, longest + 1):
        n = active[end]
        byte = words.data[words.starts[:n] + end - 1]
        sums[end] = sums[end - 1][:n] + (byte.astype(np.uint64) + np.uint64(1)) * powers[end - 1]
        score = best[end - 1][:n] + vocabulary.byte_score
        piece, size = vocabulary.byte_ids[byte], np.ones(n, np.uint8)
        for length in vocabulary.lengths:
            if length > end:
                break
            hit, at = probe(sums[end], sums[end - length][:n], end - length)
            new = best[end - length][hit] + vocabulary.scores[at]
            better = new > score[hit]
            hit, at = hit[better], at[better]
            score[hit], piece[hit], size[hit] = new[better], vocabulary.ids[at], length
        best[end] = score
        back_id[level[end] : level[end + 1]], back_size[level[end] : level[end + 1]] = piece, size
        sums.pop(end - vocabulary.lengths[-1], None)
        best.pop(end - vocabulary.lengths[-1], None)
    word, end, found = np.arange(n_words), words.lengths.copy(), []
    while len(word):
        at = level[end] + word
        found.append((word, back_id[at]))
        end = end - back_size[at]
        word, end = word[end > 0], end[end > 0]
    counts = np.zeros(n_words, np.int64)
    for word, _ in found:
        counts[word] += 1
    starts = np.concatenate([[0], np.cumsum(counts)])
    ids = np.zeros(starts[-1], np.int32)
    for step, (word, piece) in enumerate(found):
        ids[starts[word + 1] - 1 - step] = piece
    return ids, starts


def gather_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of values that begin at ``starts``, end to end."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _encoder(shared) -> object:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        probe = PieceProbe(vocabulary)
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK_BYTES):
                words = cut_words(block, vocabulary)
                ids, starts = encode_words(words, vocabulary, probe)
                sizes = np.diff(starts)[words.places]
                ends = np.concatenate([[0], np.cumsum(sizes)])[words.bounds]
                tokens = gather_runs(ids, starts[words.places], sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.last - block.first),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens)),
                    ],
                    names=["doc_id", "n_tokens", "tokens"],
                )

    return encode


def _texts_of(lists: pa.Array, vocabulary: Vocabulary) -> Iterator[bytes]:
    """The UTF-8 text of each list of piece ids; none, or null, are an empty text."""
    sizes_by_id = np.diff(vocabulary.piece_offsets)
    for tokens in lists:
        ids = np.asarray(tokens.values) if tokens.is_valid else np.zeros(0, np.int32)
        # Pieces mark the start of a text with a space that it doesn't have.
        yield gather_runs(vocabulary.piece_bytes, vocabulary.piece_offsets[ids], sizes_by_id[ids]).tobytes()[1:]


def _decoder(shared) -> object:
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(_texts_of(batch.column(1), shared.value), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts.cast(pa.string())], names=["doc_id", "text"])

    return decode


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids of every ``doc_id, text`` row: ``doc_id, n_tokens, tokens``.

    A null or empty text has no tokens.  The ids are the segmentation with the
    highest total log-probability; of equal ones, that with the shorter last piece.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encoder(shared), _ENCODED)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The text of every ``doc_id, tokens`` row; no tokens, or null, are an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return encoded.select("doc_id", "tokens").mapInArrow(_decoder(shared), "doc_id long, text string")


def encode_with_hashes(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows of ``encode_texts`` with ``text_sha256`` of what their tokens decode to, to compare with the source texts.

    One pass does both, so a task holds one Python worker and one vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    encode = _encoder(shared)

    def encode_and_decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encode(batches):
            hashes = [hashlib.sha256(text).hexdigest() for text in _texts_of(batch.column(2), shared.value)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes, pa.string())], names=[*batch.schema.names, "text_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_and_decode, f"{_ENCODED}, text_sha256 string")


def encoded_documents(spark: SparkSession, data: str) -> DataFrame:
    """Token ids of every document, ready to be packed into training batches, and the hash of the text they give back."""
    return encode_with_hashes(read_table(spark, data, "documents"), load_vocabulary(default_model()))
