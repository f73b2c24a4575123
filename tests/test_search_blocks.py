"""Search over several blocks of documents and chunks of questions finds the best documents and passes on no others."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa

from fleetlake.operators import search


def test_only_the_best_documents_of_each_block_go_on(spark, monkeypatch):
    rng = random.Random(7)
    postings = [(t, d, Decimal(rng.randrange(1, 9 - ord(t) % 7)) / 4) for t in "abcdefg" for d in range(60) if rng.random() < 0.6]
    sets = {s: rng.sample("abcdefgz", 1 + s % 4) for s in range(20)}
    wanted = spark.createDataFrame([(s, t) for s, ts in sets.items() for t in ts], "set_id long, term string")
    scored = spark.createDataFrame(postings, "term string, doc_id long, tscore decimal(24,6)")
    expected = {}
    for s, ts in sets.items():
        sums = defaultdict(Decimal)
        for t, d, x in postings:
            if t in ts:
                sums[d] += x
        expected[s] = sorted((-float(x), d) for d, x in sums.items())[:3]
    for block_postings, chunk_terms, n_blocks in ((1000, 1000, 1), (60, 10, len(postings) // 60 + 1)):
        monkeypatch.setattr(search, "BLOCK_POSTINGS", block_postings)
        monkeypatch.setattr(search, "CHUNK_TERMS", chunk_terms)
        found = defaultdict(list)
        for r in search.best_documents(wanted, scored, 3).collect():
            found[r.set_id].append((-r.score, r.doc_id))
        assert max(map(len, found.values())) <= 3 * n_blocks
        assert {s: sorted(found[s])[:3] for s in sets} == expected


def test_postings_are_sent_once_to_many_questions(spark, monkeypatch):
    def count_postings(k, schema):
        def find(sets, postings):
            return pa.table([[0], [0], [postings.num_rows]], names=schema.names).cast(schema)

        return find

    monkeypatch.setattr(search, "_best_in_block", count_postings)
    wanted = spark.range(300_000).selectExpr("id div 5 AS set_id", "concat('t', id % 5) AS term")
    scored = spark.range(20).selectExpr("concat('t', id % 5) AS term", "id AS doc_id", "CAST(1 AS decimal(24,6)) AS tscore")
    sent = sum(r.score * 1e6 for r in search.best_documents(wanted, scored, 3).collect())
    assert round(sent) == 5
