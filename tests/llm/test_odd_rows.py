"""Wide ids, repeated pages and licence tags inside text."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest

from fleetlake.llm.fingerprints import fingerprint_documents
from fleetlake.llm.licences import leading_expression
from fleetlake.llm.warc import read_chunks, read_payloads, write_archive


@pytest.mark.parametrize("crowded", [False, True])
def test_next_documents_of_ids_over_the_whole_range(spark, crowded):
    rng = random.Random(8)
    ids = [*range(1500), 10**15] if crowded else [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(1500))]
    ordered = sorted(set(ids), reverse=True)
    texts = {k: f"{k:020d}" for k in ordered}
    got = {r.doc_id: r.edited_sha256 for r in fingerprint_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    after = dict(zip(ordered, [*ordered[1:], ordered[0]], strict=True))
    assert got == {k: hashlib.sha256((t[: len(t) - len(t) // 2] + texts[after[k]][: len(t) // 2]).encode()).hexdigest() for k, t in texts.items()}


def test_repeated_pages_come_back_as_often_as_stored(spark, tmp_path):
    long, other = "long page " * 40, "another " * 50
    rows = [(1, "same"), (1, "same"), (2, "same"), (3, long), (3, long), (4, other), (4, long + other), (5, None), (None, "no id")]
    pages = spark.createDataFrame([(k, "u", t, "extra") for k, t in rows], "page_id long, url string, html string, digest string")
    write_archive(pages, f"{tmp_path}/a", chunk_bytes=100)
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    got = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to or 0) for r in read_payloads(read_chunks(spark, f"{tmp_path}/a")).collect())
    assert got == sorted((k, digest(t), "revisit" if k == 1 else "response", 2 if k == 1 else 0) for k, t in rows if k is not None)


def test_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert read_payloads(read_chunks(spark, f"{tmp_path}/a")).count() == 0


@pytest.mark.parametrize(
    ("line", "expression"),
    [
        ("MIT.", "MIT"),
        ("Apache-2.0 This file is", "Apache-2.0"),
        ("MIT */ int main", "MIT"),
        ("(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause -->", "(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause"),
        ("MIT and other files", "MIT"),
        ("(MIT OR", ""),
        ("MIT) OR", "MIT"),
        ("OR MIT", ""),
        ("", ""),
    ],
)
def test_expressions_end_where_other_text_starts(line, expression):
    assert leading_expression(line) == expression
