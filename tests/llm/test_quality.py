"""Text statistics against plain Python, and outliers among made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from fleetlake.llm.quality import quality_verdicts, text_statistics

DOCUMENTS = "doc_id long, text string, lang string, source string, n_words string, kept string, kind string"


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def prose(rng, n):
    return " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_statistics_match_plain_python(spark):
    rng = random.Random(6)
    parts = ["a b c d e f g h", "x", "é ü 😀", "#*$ <|>", "\n", "\n", "\r\n", " ", "\t", "b c d e f g h i", "\x0b\x0c", "\x1f"]
    texts = [None, "", " ", "\n\n", "a " * 40, "long " * 60000, *(" ".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(150))]
    rows = [(k, t, None, None, "x", "x", "x") for k, t in enumerate(texts)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[c] for c in names) for r in text_statistics(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {k: statistics(t) for k, t in enumerate(texts)}


def test_outliers_are_rejected_and_ordinary_documents_stay(spark):
    # Made-up documents: source "wild" holds a third of junk, which must not become its norm.
    rng = random.Random(7)
    rows, junk = [], set()
    for k in range(900):
        source, text = rng.choice(["calm", "wild", None]), prose(rng, rng.randint(30, 300))
        if source == "wild" and rng.random() < 0.33:
            text = text.replace(" ", "$$$ #") if k % 2 else text.upper()
            junk.add(k)
        rows.append((k, text, "en", source, "x", "x", "x"))
    rows += [(900, None, None, None, "x", "x", "x"), (901, "too short", "xx", "y", "x", "x", "x"), *rows[:5]]
    got = quality_verdicts(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if not r.kept} == junk | {900, 901}
    assert {r.doc_id for r in got if r.base_failed} == {900, 901}


def test_an_empty_table_has_no_verdicts(spark):
    assert quality_verdicts(spark.createDataFrame([], DOCUMENTS)).isEmpty()
