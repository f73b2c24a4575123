"""Operators that compare documents with each other, against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetlake.llm.decontaminate import benchmark_overlaps
from fleetlake.llm.fingerprints import fingerprint_documents
from fleetlake.llm.line_templates import drop_recurring_lines
from fleetlake.llm.near_duplicates import bag_signatures, multiset_similarity, near_duplicate_classes, pairs_by_rarest
from fleetlake.llm.repeated_bytes import _anchors, _candidates, _shared_anchors, remove_repeated_bytes
from fleetlake.llm.toxicity import fit_grades, grade_texts, harmless_texts
from fleetlake.llm.warc import read_chunks, read_payloads, write_archive
from fleetlake.llm.words import mix

DOCUMENTS = "doc_id long, text string, class_id long"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(k, t, 0) for k, t in rows], DOCUMENTS)


def test_repeated_bytes_match_brute_force(spark):
    rng = random.Random(2)
    pool = ["".join(rng.choice("abcé \n") for _ in range(300)) for _ in range(6)] + ["a" * 400]
    parts = lambda: "".join(p[a : a + rng.choice([20, 49, 50, 51, 90, 200])] for p, a in ((rng.choice(pool), rng.randrange(200)) for _ in range(rng.randint(0, 5))))
    rows = [(k, parts()) for k in rng.sample(range(10**9), 80)] + [(5, None), (6, "")]
    texts = [(k, (t or "").encode()) for k, t in rows]
    first: dict[bytes, int] = {}
    for k, t in sorted(texts):
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], k)
    want = {}
    for k, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < k:
                gone[i : i + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(t, gone, strict=True) if not g)
        want[k] = (len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest())
    for crowded_from in (256, 2):
        got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_bytes(table(spark, rows), crowded_from=crowded_from).collect()}
        assert got == want


def test_stretches_that_never_differ_travel_without_text():
    text = words(random.Random(4), 60)
    sent = pa.Table.from_batches(_anchors(1)([pa.record_batch({"block": [0, 0], "text": [text, text]})]))
    found = _candidates(1)(pa.table({"doc_id": [1, 2], "text": [text, text]}), _shared_anchors(256)(sent))
    assert len(found["contents"][0].as_py()) > 8
    assert found["text"].to_pylist() == [b""]


def test_texts_that_differ_too_much_are_no_pairs(spark, tmp_path):
    """Variants of one text share rare shingles, yet only the close ones are worth a comparison."""
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 32, 150, np.uint32)
    sets = []
    for k in range(60):
        changed = common.copy()
        n = 6 if k < 10 else 14
        changed[rng.choice(150, n, replace=False)] = rng.integers(0, 1 << 32, n, np.uint32)
        sets.append(np.sort(changed))
    rows = [(k, k, x.tobytes()) for k, x in enumerate(sets)]
    found = pairs_by_rarest(spark.createDataFrame(rows, "doc_id long, class long, shingles binary"), 0.8, str(tmp_path)).collect()
    alike = {(a, b) for a in range(60) for b in range(a + 1, 60) if multiset_similarity(sets[a], sets[b]) >= 0.8}
    assert len(alike) >= 45 and alike <= {tuple(pair) for pair in found}
    assert len(found) < 300


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    ids = mix(np.arange(80, dtype=np.uint64))
    a, b = rng.integers(0, 9, 80), rng.integers(0, 9, 80)
    counts, rows = np.concatenate([a, b]), np.repeat([0, 1], 80)
    signatures = bag_signatures(np.concatenate([ids, ids])[counts > 0], counts[counts > 0], rows[counts > 0], 2, 6000)
    assert abs((signatures[0] == signatures[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(-1, None), (-2, ""), (-3, "two words"), (-4, "Two, words")]
    for k in range(12):
        base = words(rng, 200).split()
        for c in range(rng.randint(1, 5)):
            copy = base.copy()
            for _ in range(c * 2):
                copy[rng.randrange(200)] = "changed"
            rows.append((k * 10 + c, " ".join(copy)))
    bags = {k: Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for k, t in rows if k >= 0 for w in [t.split()]}
    root = {k: k for k in bags}
    for a in bags:
        for b in bags:
            shared = sum((bags[a] & bags[b]).values())
            if a < b and shared >= 0.8 * (sum((bags[a] | bags[b]).values())):
                old, new = sorted((root[a], root[b]), reverse=True)
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, rows)).collect()}
    assert {k: got[k] for k in root} == root
    assert (got[-1], got[-2], got[-3], got[-4]) == (-2, -2, -4, -4)


def test_near_duplicates_are_found_in_a_crowd_on_one_template(spark):
    # Made-up texts: any two are 0.78 alike, and the two of a pair 0.82.
    rng = random.Random(8)
    template = words(rng, 350)
    shared = [words(rng, 12) for _ in range(400)]
    rows = [(k, f"{template} {shared[k // 2]} {words(rng, 38)}") for k in range(800)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, rows)).collect()}
    assert got == {k: k - k % 2 for k in range(800)}


def test_replaced_words_do_not_hide_benchmark_items(spark):
    rng = random.Random(5)
    item, other = words(rng, 60), words(rng, 60)
    edited = item.split()
    edited[20] = edited[41] = "replaced"
    rows = [(1, words(rng, 90) + " " + item), (2, " ".join(edited)), (3, words(rng, 300)), (4, None), (5, ""), (5, "")]
    items = spark.createDataFrame([(7, item), (8, other), (9, None), (7, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.doc_word, r.n_words, r.n_equal) for r in benchmark_overlaps(table(spark, rows), items).collect()}
    assert found == {(1, 7): (90, 60, 60), (2, 7): (0, 60, 58)}


def test_short_benchmark_items_are_found_inside_documents(spark):
    rng = random.Random(6)
    item, short = words(rng, 15).split(), words(rng, 6)
    rows = [(k, " ".join([words(rng, 40), *item[:k], "zzz", *item[k + 1 :], words(rng, 40)])) for k in range(15)]
    rows.append((15, f"{words(rng, 40)} {short} {words(rng, 40)}"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, short)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(table(spark, rows), items).collect()}
    assert got == {(k, 1) for k in range(15)} | {(15, 2)}


def test_items_of_a_few_words_mark_only_texts_without_other_words(spark):
    rows = [(1, "Yes, it is so."), (2, "yes"), (3, "no, yes and no"), (4, "In Paris"), (5, "the city lies in Paris now")]
    items = spark.createDataFrame([(1, "Yes"), (2, "in paris")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(table(spark, rows), items).collect()}
    assert got == {(2, 1), (4, 2)}


def test_recurring_lines_stay_where_they_came_first(spark):
    rows = [(1, "own line of text\nPage 3 of the 12"), (2, "Page 10 of the 7\nshort one\nnew line of words"), (3, "short one"), (4, None), (5, "")]
    got = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(table(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("short one\nnew line of words", 1), 3: ("short one", 0), 4: (None, 0), 5: ("", 0)}


def test_fingerprints_of_edited_texts(spark):
    rng = random.Random(6)
    rows = [(k * 7, words(rng, 40).replace(" a", ". A")) for k in range(30)] + [(1000, None), (1001, ""), (1002, "é"), (211, "same. text"), (210, "same. text")]
    ordered = sorted(((k, t or "") for k, t in {k: t for k, t in rows}.items()), reverse=True)
    got = {r.doc_id: r for r in fingerprint_documents(table(spark, dict(rows).items())).collect()}
    for at, (k, text) in enumerate(ordered):
        after, half = ordered[(at + 1) % len(ordered)][1], len(text) // 2
        assert got[k].edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert (got[k].near_next == 1) == (text == after) and 0 <= got[k].near_edited <= 1
    assert got[211].fingerprint == got[210].fingerprint


def test_toxic_texts_are_told_apart(spark):
    rng = random.Random(7)
    # "insultword" is made up and stands for an insult.
    text = lambda toxic: " ".join(rng.choices(["plain", "text", "about", "things"], k=40) + ["insultword"] * toxic)
    rows = [(k, text(k % 3 if k % 2 else 0)) for k in range(400)] + [(1000, None), (1001, "")]
    labels = spark.createDataFrame([(k, int("insultword" in t)) for k, t in rows[:200]] + [(None, 1), (3, None)], "doc_id long, grade int")
    documents = table(spark, rows)
    model = fit_grades(documents, labels)
    grades = {r.doc_id: r.grade for r in grade_texts(documents, model).collect()}
    assert all((grades[k] > 0) == ("insultword" in (t or "")) for k, t in rows)
    assert harmless_texts(documents, model).count() == sum(g == 0 for g in grades.values())
    assert harmless_texts(documents, fit_grades(documents, labels.where("grade = 0"))).count() == len(rows)


def test_a_few_labels_are_enough_to_find_toxic_texts(spark):
    rng = random.Random(9)
    # Made-up words stand for insults; each toxic text holds some of them.
    insults = [f"insult{k}" for k in range(8)]
    text = lambda toxic: " ".join(rng.sample([*(rng.choice(insults) for _ in range(3 * toxic)), *words(rng, 80).split()], 80 + 3 * toxic))
    rows = [(k, text(k % 6 == 0)) for k in range(600)] + [(k, "insult1 one text copied often " * 9) for k in range(600, 630)]
    labels = spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(90)] + [(k, 0) for k in range(600, 620)], "doc_id long, grade int")
    documents = table(spark, rows)
    found = {r.doc_id for r in grade_texts(documents, fit_grades(documents, labels)).where("grade > 0").collect()}
    toxic = {k for k in range(90, 600) if k % 6 == 0}
    assert len(found & toxic) >= 0.8 * len(toxic)
    assert len({k for k in found if k % 6 and k < 600}) <= 5


def test_archives_give_payloads_back(spark, tmp_path):
    border = "\r\n\r\nWARC/1.1\r\n"
    htmls = ["x" * 5000, border * 3, None, "", "é" * 3001 + "\r\n\r\n", border[4:] + border, "x" * 5000, "\r\n"]
    pages = spark.createDataFrame([(k, f"http://a/{k} \n", h) for k, h in enumerate(htmls)], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"), chunk_bytes=1000)
    got = {r.page_id: r for r in read_payloads(read_chunks(spark, str(tmp_path / "a"))).collect()}
    assert {k: r.payload_bytes for k, r in got.items()} == {k: len((h or "").encode()) for k, h in enumerate(htmls)}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {0: 6, 2: 3}


def test_archives_keep_every_page_wherever_read_buffers_end(spark, tmp_path):
    htmls = ["", "a WARC/1.1", "WARC/1.1\r\n", "\r\n\r\n"]
    pages = spark.createDataFrame([(k, f"http://a/{'b' * (k % 97)}/WARC/1.1", htmls[k % 4]) for k in range(2000)], "page_id long, url string, html string")
    write_archive(pages, str(tmp_path / "a"))
    spark.conf.set("io.file.buffer.size", "509")
    try:
        got = read_payloads(read_chunks(spark, str(tmp_path / "a"))).select("page_id", "payload_bytes").collect()
    finally:
        spark.conf.unset("io.file.buffer.size")
    assert sorted(map(tuple, got)) == [(k, len(htmls[k % 4])) for k in range(2000)]


def test_empty_tables(spark):
    none = table(spark, [(1, "x")]).where(F.lit(False))
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (remove_repeated_bytes(none), near_duplicate_classes(none), benchmark_overlaps(none, items), drop_recurring_lines(none), fingerprint_documents(none)):
        assert result.count() == 0
