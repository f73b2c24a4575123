"""Vocabulary of text pieces with log-probabilities, and the words that pieces never cross.

Pieces are kept as sorted hashes of their bytes, so that many substrings are
looked up at once.  A text is cut wherever the two bytes that meet do not stand
together inside any piece; the best segmentation of a text is then that of its
words, and each distinct word is worked on once for a whole block of texts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetlake.llm.words import Block, _powers

#: Pieces that stand for single bytes cost this much more than the rarest piece.
BYTE_PENALTY = 10.0
SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces sorted by hash, a table of all pieces' bytes by id, and which bytes follow each other in pieces."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    lengths: tuple[int, ...]
    byte_ids: np.ndarray
    byte_score: float
    joined: np.ndarray
    piece_bytes: np.ndarray
    piece_offsets: np.ndarray


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def hash_bytes(text: bytes) -> int:
    """The hash of a byte string that prefix sums over a text give for the same bytes."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    return int((data * _powers(20)[0][: len(data)]).sum())


def make_vocabulary(pieces: dict[bytes, tuple[int, float]], byte_ids: list[int]) -> Vocabulary:
    """A vocabulary of pieces with ids and log-probabilities, and the ids of the 256 single bytes."""
    hashes = np.array([hash_bytes(piece) for piece in pieces], np.uint64)
    order = np.argsort(hashes)
    ids = np.array([i for i, _ in pieces.values()], np.int32)[order]
    scores = np.array([s for _, s in pieces.values()])[order]
    joined = np.zeros(1 << 16, bool)
    for piece in pieces:
        for a, b in zip(piece[:-1], piece[1:], strict=True):
            joined[a << 8 | b] = True
    by_id = {i: bytes([code]) for code, i in enumerate(byte_ids)} | {i: piece for piece, (i, _) in pieces.items()}
    table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return Vocabulary(
        keys=hashes[order],
        ids=ids,
        scores=scores,
        lengths=tuple(sorted({len(piece) for piece in pieces})),
        byte_ids=np.array(byte_ids, np.int32),
        byte_score=float(scores.min() - BYTE_PENALTY),
        joined=joined,
        piece_bytes=np.frombuffer(b"".join(table), np.uint8),
        piece_offsets=np.cumsum([0, *map(len, table)]),
    )


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces.

    Models that merge pairs score pieces by rank and not by probability.  Their
    ranks become log-probabilities by Zipf's law: the piece of rank r occurs in
    proportion to 1 / (r + 2.7).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [
        i
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    scores = np.array([model.get_score(i) for i in plain])
    if np.array_equal(scores, np.round(scores)):
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = 1 / (ranks + 2.7)
        scores = np.log(weights / weights.sum())
    pieces = {
        model.id_to_piece(i).replace(SPACE, " ").encode(): (i, float(score))
        for i, score in zip(plain, scores, strict=True)
    }
    return make_vocabulary(pieces, [model.piece_to_id(f"<0x{code:02X}>") for code in range(256)])


class Words(NamedTuple):
    """The distinct words of a block, longest first, and the word at each place of its texts."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def with_leading_space(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts with a space before each that is not empty, as SentencePiece reads them."""
    filled = np.diff(block.offsets) > 0
    data = np.insert(block.data, block.offsets[:-1][filled], 0x20)
    return data, block.offsets + np.concatenate([[0], np.cumsum(filled)])


def cut_words(block: Block, vocabulary: Vocabulary) -> Words:
    data, offsets = with_leading_space(block)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, np.zeros(len(offsets), np.int64))
    cut = np.ones(len(data), bool)
    cut[1:] = ~vocabulary.joined[data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(data)))
    powers, inverses = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    hashes = (sums[starts + lengths] - sums[starts]) * inverses[starts]
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(-lengths[first], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return Words(data, starts[first[order]], lengths[first[order]], rank[place], np.searchsorted(starts, offsets))


class PieceProbe:
    """Looks up many substrings at once: a small table drops most that are no pieces, the sorted keys decide."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.inverses = _powers(20)[1]
        self.known = np.zeros(1 << 20, bool)
        self.known[vocabulary.keys >> np.uint64(44)] = True

    def __call__(self, prefix_sums: np.ndarray, earlier: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Which words have a piece between two prefixes, the earlier one of ``start`` bytes, and which piece."""
        if start >= len(self.inverses):
            self.inverses = _powers(start.bit_length() + 1)[1]
        keys = (prefix_sums - earlier) * self.inverses[start]
        maybe = np.flatnonzero(self.known[keys >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary.keys, keys[maybe])
        at[at == len(self.vocabulary.keys)] = 0
        hit = self.vocabulary.keys[at] == keys[maybe]
        return maybe[hit], at[hit]
