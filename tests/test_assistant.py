"""The tool-calling loop over made-up questions, replies and documents."""

from __future__ import annotations

import datetime as dt
import json

from fleetlake.operators.assistant import NO_INPUT, answer_questions, recorded_model, saved_reports

ASKED = dt.datetime(2026, 3, 1)


def use(name, **given):
    return {"type": "tool_use", "id": "x", "name": name, "input": given}


def answer(**fields):
    return json.dumps([{"type": "text", "text": json.dumps(fields)}])


def test_every_question_ends_with_a_defined_result(spark, tmp_path):
    whole = {"topic": "t", "summary": "s", "sources": ["u1"], "tools_used": ["web_search"]}
    replies = [
        (1, 1, json.dumps([use("web_search", query="red foxes"), use("encyclopedia_lookup", query="red foxes")])),
        (1, 2, json.dumps([{"type": "text", "text": "Saving."}, use("save_report", data="Foxes are red.")])),
        (1, 3, answer(**whole)),
        (1, 3, answer(**whole)),
        (2, 1, json.dumps([use("teleport", query="x"), use("web_search", query=" ")])),
        (3, 1, answer(topic="only")),
        (5, 1, "not json"),
        *((6, turn, json.dumps([use("web_search", query="nothing like it")])) for turn in range(1, 9)),
    ]
    prompts = spark.createDataFrame(
        [(k, [("human", "?")]) for k in range(1, 7)], "question_id long, messages array<struct<role:string,content:string>>"
    )
    corpus = spark.createDataFrame(
        [(1, "u1", "Foxes", "Red foxes live here."), (2, "u2", "Owls", None)], "doc_id long, url string, title string, body string"
    )
    model = recorded_model(spark.createDataFrame(replies, "question_id long, turn int, content string"))
    got = {r.question_id: r for r in answer_questions(prompts, corpus, model, f"{tmp_path}/run", max_turns=4).collect()}
    assert {k: (r.status, r.turns, r.tool_calls) for k, r in got.items()} == {
        1: ("answered", 3, 3), 2: ("no reply", 1, 2), 3: ("invalid", 1, 0),
        4: ("no reply", 0, 0), 5: ("invalid", 1, 0), 6: ("unfinished", 4, 4),
    }
    assert got[1].sources == ["u1"] and got[3].error
    calls = spark.read.parquet(f"{tmp_path}/run/calls")
    outputs = {(r.question_id, r.turn, r.place): r.output for r in calls.collect()}
    assert outputs[1, 1, 0] == "Foxes u1" and outputs[1, 1, 1] == "Red foxes live here."
    assert "teleport" in outputs[2, 1, 0] and outputs[2, 1, 1] == NO_INPUT
    sent = spark.read.parquet(f"{tmp_path}/run/open/turn=3").where("question_id = 1").first().messages
    assert [m.role for m in sent] == ["human", "ai", "web_search", "encyclopedia_lookup", "ai", "save_report"]
    (report,) = saved_reports(calls, spark.createDataFrame([(1, ASKED)], "question_id long, asked_at timestamp")).collect()
    assert report.report.endswith("\n\nFoxes are red.\n\n")


def test_no_questions(spark, tmp_path):
    prompts = spark.createDataFrame([], "question_id long, messages array<struct<role:string,content:string>>")
    corpus = spark.createDataFrame([], "doc_id long, url string, title string, body string")
    model = recorded_model(spark.createDataFrame([], "question_id long, turn int, content string"))
    assert answer_questions(prompts, corpus, model, f"{tmp_path}/run").count() == 0
