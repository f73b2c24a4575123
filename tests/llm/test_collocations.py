"""Phrase mining against a count of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlake.llm.collocations import _frequent_sums, _packed_places, _phrase_counts, collocations
from fleetlake.llm.words import turned


def brute_force(rows, least, top):
    found, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if p[i:j] != p and f[p[i:j]] == a}
        ranked = []
        for phrase in phrases.keys() - inside:
            a = phrases[phrase]
            cuts = [(1000 * a * n[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(result)


def test_phrases_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "é", "É", "a\0", "a", " x", "of", "Of", "new", "york", "#1"]
    marks = [" ", " ", " ", "\t", "  ", ", ", "\n", "\x0b", "!?"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(marks) for _ in range(rng.randint(0, 60))) for _ in range(120)]
    rows = [(t, rng.choice(["en", "de", None, "und", ""]), k) for k, t in enumerate(texts)]
    rows += [(None, "en", 1), ("", None, 2), (" \t ", "fr", 3), ("la la " * 5000, "fr", 4)] + rows[:20]
    table = spark.createDataFrame(rows, "text string, lang string, phrase long")
    for least, top in ((4, 2000), (9, 5)):
        assert sorted(tuple(r) for r in collocations(table, least=least, top=top).collect()) == brute_force([r[:2] for r in rows], least, top)


def test_counts_of_a_block_travel_in_one_row_for_each_part():
    words = np.random.default_rng(2).integers(0, 1 << 63, 20).astype(np.uint64) * np.uint64(2)
    text = words[np.random.default_rng(3).integers(0, 20, 3000)]
    block = pa.RecordBatch.from_arrays(_packed_places(np.arange(3000), text), ["places", "codes", "phrases"])
    packed = pa.Table.from_batches(_phrase_counts(4)([block, block]))
    assert packed.num_rows == 8
    parts = packed.column("part").to_numpy()
    found = [r for k in range(4) for r in _frequent_sums(12)(packed.filter(pa.array(parts == k))).to_pylist()]
    pairs = Counter(zip(text[:-1].tolist(), text[1:].tolist(), strict=True))
    assert sorted(r["a"] for r in found) == sorted(2 * n for n in pairs.values() if 2 * n >= 12)
    assert {r["head"] % (1 << 64) for r in found} <= set(words.tolist())


def test_tables_without_frequent_phrases_give_no_rows(spark):
    table = spark.createDataFrame([("two words", "en")], "text string, lang string")
    assert collocations(table).isEmpty()
    assert collocations(table.where("false")).isEmpty()


def test_hashes_equal_those_of_the_session(spark):
    values = [0, 1, -1, 2**63 - 1, -(2**63), 123456789]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v long").select(F.xxhash64("v")).collect()]
    assert got == turned(np.array(values, np.int64).view(np.uint64)).view(np.int64).tolist()
