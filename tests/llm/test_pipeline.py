"""Every stage of the corpus pipeline on a few made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, n_lines string, rejected_id long"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A data folder and its documents by id; "insultword" stands for an insult."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    item, notice, twin = words(rng, 40), words(rng, 12), words(rng, 90)
    texts = {k: words(rng, 60) + " insultword" * (2 * (k % 4 == 0)) for k in range(40)}
    texts |= {100: None, 101: "", 102: None, 110: f"{words(rng, 30)}\n{notice}", 111: f"{notice}\n{words(rng, 30)}"}
    texts |= {120: twin, 121: twin + " more", 130: f"{words(rng, 20)} {item} {words(rng, 20)}", 140: words(rng, 60_000)}
    rows = [(k, t, len(t or ""), "own", k) for k, t in texts.items()]
    spark.createDataFrame([*rows, rows[1], (None, words(rng, 50), 0, None, None)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(30)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, "yes"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_remove_what_they_should_and_nothing_else(spark, made_up, tmp_path):
    folder, texts = made_up
    documents, left, gone = spark.read.parquet(f"{folder}/documents.parquet"), {}, []
    before = {k for k in texts} | {None}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, documents, folder).write.parquet(str(tmp_path / str(number)))
        documents = spark.read.parquet(str(tmp_path / str(number)))
        assert documents.schema.simpleString() == spark.createDataFrame([], COLUMNS).schema.simpleString()
        left = {r.doc_id: r for r in documents.collect()}
        gone.append(before - set(left))
        before = set(left)
    assert gone == [{k for k in range(40) if k % 4 == 0}, set(), {101, 102, 121}, {130}]
    assert left[110].text == texts[110] and left[111].text == texts[111].split("\n")[1]
    assert left[111].n_chars == len(left[111].text) and left[111].n_lines == "own" and left[1].rejected_id == 1


def test_the_whole_run_gives_the_kept_texts_back(spark, made_up):
    folder, texts = made_up
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(got) == 30 + 1 + 2 + 1 + 1 + 1 and got[100].n_tokens == 0
    assert all(got[k].text_sha256 == hashlib.sha256((texts[k] or "").encode()).hexdigest() for k in (1, 100, 110, 120, 140))


def test_stages_take_an_empty_table(spark, made_up):
    folder, _ = made_up
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert all(stage(spark, none, folder).isEmpty() for _, stage in corpus_pipeline.STAGES)
