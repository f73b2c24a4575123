"""Operators that work on each text by itself."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.licences import evaluate, scan_licences, to_postfix
from fleetlake.llm.piece_encoding import decode_tokens, encode_texts, encode_with_hashes
from fleetlake.llm.pieces import make_vocabulary
from fleetlake.llm.suffix_array import suffix_array
from fleetlake.llm.token_counts import count_tokens

ODD = [None, "", " ", "\n\n", "é", "word " * 50_000, "a" * 3_000, "MIT License", "MIT License", "▁ mark", "日本語のテキスト"]


def odd_documents(spark, texts=ODD):
    """Rows with an extra column whose name clashes with results."""
    return spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens long")


def small_vocabulary():
    pieces = {p.encode(): (k + 256, -1.0 - k / 7) for k, p in enumerate([" ", "a", "b", "ab", " a", "aba", "word", " wor", "d", "é", "bb"])}
    return make_vocabulary(pieces, list(range(256)))


def best_score(text, vocabulary):
    """Best total score of a byte string, by plain dynamic programming."""
    scores = dict(zip(vocabulary.ids.tolist(), vocabulary.scores.tolist(), strict=True))
    table = {vocabulary.piece_bytes[a:b].tobytes(): k for k, (a, b) in enumerate(zip(vocabulary.piece_offsets[:-1], vocabulary.piece_offsets[1:], strict=True)) if k >= 256}
    best = [0.0] + [-1e18] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = best[end - 1] + vocabulary.byte_score
        for size in range(1, min(end, 6) + 1):
            if (piece := table.get(text[end - size : end])) is not None:
                best[end] = max(best[end], best[end - size] + scores[piece])
    return best[-1], scores


def test_encoding_is_the_best_one_and_decodes_exactly(spark):
    random.seed(3)
    texts = ODD + ["".join(random.choice("ab wordé\n") for _ in range(random.randint(1, 60))) for _ in range(80)]
    documents, vocabulary = odd_documents(spark, texts), small_vocabulary()
    encoded = encode_texts(documents, vocabulary)
    rows = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: r.text for r in decode_tokens(encoded, vocabulary).collect()}
    counts = {r.doc_id: r.n_tokens for r in count_tokens(documents, vocabulary).collect()}
    for k, text in enumerate(texts):
        assert back[k] == (text or "")
        assert counts[k] == rows[k].n_tokens == len(rows[k].tokens)
        if text and len(text) < 100:
            best, scores = best_score(f" {text}".encode(), vocabulary)
            assert sum(scores.get(t, vocabulary.byte_score) for t in rows[k].tokens) == pytest.approx(best)


def test_tokens_are_decoded_again_in_the_pass_that_encodes(spark):
    checked = encode_with_hashes(odd_documents(spark), small_vocabulary())
    assert {r.doc_id: r.text_sha256 for r in checked.collect()} == {k: hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(ODD)}
    assert checked._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1  # each holds Python workers of its own


def test_licence_places_match_a_plain_scan(spark):
    texts = ODD + ["The MIT-License, mit license; General\nPublic  License", "xmit license", "SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nrest"]
    rows = {r.doc_id: r for r in scan_licences(odd_documents(spark, texts)).collect()}
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for k, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        assert (rows[k].n_words, rows[k].n_base) == (len(words), len(places))
        assert (rows[k].first_word, rows[k].last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert rows[k].base_labels == ",".join(sorted({label for _, label in places}))
    assert rows[len(texts) - 1].labels == "gpl-2.0-only,mit" and rows[len(texts) - 1].score == 1.0


def test_licence_expressions():
    assert evaluate(to_postfix("MIT AND GPL-3.0"))[0] == 0.3
    assert evaluate(to_postfix("MIT OR GPL-3.0 AND AGPL-3.0"))[0] == 1.0
    assert evaluate(to_postfix("GPL-2.0 WITH Classpath-exception-2.0"))[0] == 0.65
    for wrong in ("", "MIT OR", "(MIT", "MIT)", "MIT MIT", "OR MIT"):
        with pytest.raises(ValueError):
            to_postfix(wrong)


def test_suffix_arrays_match_sorting():
    random.seed(1)
    for k in range(400):
        text = bytes(random.choice(b"ab" if k % 2 else b"abcd") for _ in range(random.randint(0, 60)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_empty_tables(spark):
    none = odd_documents(spark).where(F.lit(False))
    assert scan_licences(none).count() == encode_texts(none, small_vocabulary()).count() == count_tokens(none, small_vocabulary()).count() == 0
