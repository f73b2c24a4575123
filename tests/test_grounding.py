"""Backing of answers by evidence, on made-up answers, tool results and documents."""

from __future__ import annotations

from fleetlake.operators.grounding import answer_terms, grounding


def test_terms_are_looked_up_in_the_evidence_of_their_own_answer(spark):
    validated = spark.createDataFrame(
        [
            (1, 10, True, "Caf\u00e9 opens, at NINE nine", ["u1", "u1"]),
            (2, 10, True, "nine bridges", []),
            (3, 11, True, "?!", ["u1"]),
            (4, 12, True, "zebra apple", ["U1", "u9"]),
            (5, 10, False, None, None),
        ],
        "output_id long, question_id long, valid boolean, summary string, sources array<string>",
    )
    calls = spark.createDataFrame(
        [(10, "it opens"), (10, "it opens"), (10, None), (11, "apple zebra")], "question_id long, tool_output string"
    )
    corpus = spark.createDataFrame(
        [("u1", "Cafe\u0301", None), ("u1", "x", "at Nine"), ("u2", "apple", "bridges"), (None, "zebra", "zebra")],
        "url string, title string, body string",
    )
    got = {r.output_id: tuple(r)[1:] for r in grounding(answer_terms(validated), calls, corpus).collect()}
    assert got == {
        1: (10, 4, 4, 1.0, []),
        2: (10, 2, 0, 0.0, ["bridges", "nine"]),
        3: (11, 0, 0, None, []),
        4: (12, 2, 0, 0.0, ["apple", "zebra"]),
    }
