"""Operators on odd input: scattered identifiers, clashing column names, missing labels, unreadable arguments."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from touchline.llm import fingerprints, mixing, tables, tool_calls, toxicity

IDS = [-(2**63), -5, 0, *range(1, 40), 2**62, 2**63 - 1]  # hashed identifiers and dense ones in one table


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(tables, "IDS_PER_BUCKET", 8)


def test_buckets_hold_alike_numbers_of_rows(spark, small_buckets):
    ids = spark.createDataFrame([(i,) for i in [*range(800), 2**62]], "doc_id long")
    sizes = [r["count"] for r in tables.in_buckets(ids, "doc_id").groupBy("_bucket").count().collect()]
    assert sum(sizes) == 801 and max(sizes) <= 16


def test_running_start_of_scattered_identifiers(spark, small_buckets):
    rows = [(i, n % 7) for n, i in enumerate(IDS)]
    found = tables.running_start(spark.createDataFrame(rows, "doc_id long, n long"), "doc_id", "n").collect()
    assert {r.doc_id: r.start for r in found} == {i: sum(n for j, n in rows if j < i) for i, _ in rows}


def test_edits_take_the_beginning_of_the_next_document(spark, small_buckets, tmp_root):
    words = random.Random(5)
    texts = {i: " ".join(words.choices(["owl", "elm", "søn", "海", "fox"], k=n)) for n, i in enumerate(IDS)}
    docs = spark.createDataFrame([(i, t or None) for i, t in texts.items()], "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.edit_fingerprints(spark, fixtures.write_folder(tmp_root, {"documents": docs})).collect()}
    assert set(rows) == set(texts)
    for i, following in zip(IDS, IDS[1:] + IDS[:1], strict=True):
        taken = len(texts[i]) // 4
        edited = texts[i][: len(texts[i]) - taken] + texts[following][:taken]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (edited == texts[i])


@pytest.mark.parametrize("space", [" ", ""], ids=["words", "no spaces"])
def test_one_more_word_changes_little(spark, space):
    letters = random.Random(3)
    text = space.join(chr(letters.randrange(0x4E00, 0x9000)) for _ in range(800))
    pair = spark.createDataFrame([(text, f"新{space}{text}", text[: len(text) // 2])], "a string, b string, half string")
    a, b, half = (fingerprints.pieces(F.col(c)) for c in pair.columns)
    near, part = pair.select(fingerprints.likeness(a, b), fingerprints.likeness(a, half)).first()
    assert near > 0.95 and 0.55 < part < 0.8


def test_mix_leaves_columns_of_the_same_names_alone(spark):
    docs = spark.createDataFrame([(1, "a b", "web", "keep me", 7)], "doc_id long, text string, source string, _source string, _size int")
    assert mixing.mixed(docs).select(docs.columns).collect() == docs.collect()


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for few in (labels, labels.where("false")):
        assert [r.toxicity for r in toxicity.score(docs, toxicity.fit(docs, few)).collect()] == [0, 0]
    assert toxicity.score(docs.where("false"), toxicity.fit(docs.where("false"), labels)).count() == 0


def test_odd_arguments_end_no_job(spark):
    # Made-up calls.
    schema = {"type": "object", "properties": {"x": {"type": ["integer", "null"]}}}
    given = {
        "deep": "[" * 100_000 + "]" * 100_000, "half": '{"x": "\\ud800"}', "endless": '{"x": 1e999}', "null": '{"x": null}',
        "dollars": '{"x": "$5 or so"}', "linked": '{"x": "$null"}', "none": None, "flag": '{"x": true}',
    }
    calls = spark.createDataFrame([(1, 1, k, "f", v) for k, v in given.items()], "conv_id int, turn int, call_id string, name string, arguments string")
    results = calls.select("conv_id", "call_id", F.lit("done").alias("content"))
    messages = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    rows = {r.call_id: r for r in tool_calls.linked_transcripts(messages, calls, results, {"f": schema}).collect()}
    unreadable, wrong = "invalid: /: not JSON", "invalid: /x: not integer or null"
    assert {k: r.status for k, r in rows.items()} == {
        "deep": unreadable, "half": unreadable, "endless": unreadable, "null": "ok",
        "dollars": wrong, "linked": "ok", "none": unreadable, "flag": wrong,
    }
    assert json.loads(rows["half"].json)["call"]["arguments"] == given["half"]
    nothing = tool_calls.linked_transcripts(messages, calls.where("false"), results.where("false"), {})
    assert nothing.count() == 0
