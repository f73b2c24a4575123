"""Token counts of whole texts without their tokens, by dynamic programming over a trie.

The distinct words of a block form a trie.  The best score of a prefix and the
number of its pieces are computed once for each trie node, however many words
share it, and the count at a word's last node is the word's.  Counting is a
projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.pieces import PieceProbe, Vocabulary, Words, cut_words, default_model, load_vocabulary
from fleetlake.llm.words import _powers, text_blocks
from fleetlake.sources.tables import read_table

_BLOCK_BYTES = 4 << 20
_COUNTS = "doc_id long, n_tokens long, n_bytes long"


def word_token_counts(words: Words, vocabulary: Vocabulary, probe: PieceProbe) -> np.ndarray:
    """Pieces in the best segmentation of each word."""
    n_words = len(words.starts)
    terminal = np.zeros(n_words, np.int64)
    if not n_words:
        return terminal
    longest = int(words.lengths[0])
    powers = _powers(max(20, longest.bit_length()))[0]
    active = np.searchsorted(-words.lengths, -np.arange(longest + 2), "right")
    # By depth: each word's prefix sum and trie node, and each node's best score and piece count.
    sums, nodes = {0: np.zeros(n_words, np.uint64)}, {0: np.zeros(n_words, np.int64)}
    best, pieces = {0: np.zeros(1)}, {0: np.zeros(1, np.int64)}
    for depth in range(1, longest + 1):
        n = active[depth]
        byte = words.data[words.starts[:n] + depth - 1]
        sums[depth] = sums[depth - 1][:n] + (byte.astype(np.uint64) + np.uint64(1)) * powers[depth - 1]
        prefixes, sample, nodes[depth] = np.unique(sums[depth], return_index=True, return_inverse=True)
        parent = nodes[depth - 1][sample]
        score, count = best[depth - 1][parent] + vocabulary.byte_score, pieces[depth - 1][parent] + 1
        for length in vocabulary.lengths:
            if length > depth:
                break
            start = depth - length
            hit, at = probe(prefixes, sums[start][sample], start)
            ancestor = nodes[start][sample[hit]]
            new = best[start][ancestor] + vocabulary.scores[at]
            better = new > score[hit]
            score[hit[better]] = new[better]
            count[hit[better]] = pieces[start][ancestor[better]] + 1
        best[depth], pieces[depth] = score, count
        ended = slice(active[depth + 1], n)
        terminal[ended] = count[nodes[depth][ended]]
        for kept in (sums, nodes, best, pieces):
            kept.pop(depth - vocabulary.lengths[-1], None)
    return terminal


def _counter(shared) -> object:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        probe = PieceProbe(vocabulary)
        for batch in batches:
            for block in text_blocks(batch.column(1), _BLOCK_BYTES):
                words = cut_words(block, vocabulary)
                counts = word_token_counts(words, vocabulary, probe)[words.places]
                totals = np.diff(np.concatenate([[0], np.cumsum(counts)])[words.bounds])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.last - block.first),
                        pa.array(totals),
                        pa.array(np.diff(block.offsets)),
                    ],
                    names=["doc_id", "n_tokens", "n_bytes"],
                )

    return count


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokens and UTF-8 bytes of every ``doc_id, text`` row; a null or empty text has none of either."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_counter(shared), _COUNTS)


def document_token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Token count of every document, to plan budgets and mixtures before anything is tokenised."""
    return count_tokens(read_table(spark, data, "documents"), load_vocabulary(default_model()))
