"""Language predictions are right on held-out texts and defined for odd ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.language import add_language, identify, keep_languages, learn

#: Syllables of two made-up languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ré"], "bb": ["sch", "ver", "ung", "ein", "ß"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang, rng.choice([4, 30, 300])), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    net = learn(frame.where("doc_id < 80"), steps=120, batch=32)
    odd = spark.createDataFrame(
        [(900, None, "aa"), (901, "", None), (902, "12 34 !!", "bb"), (903, "ka" * 300_000, None)], frame.schema
    )
    got = {r.doc_id: r for r in identify(frame.where("doc_id >= 80").unionAll(odd), net).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows[80:]]
    assert sum(right) >= 0.95 * len(right)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert got[903].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    net = learn(empty)
    assert identify(empty, net).count() == 0
    one = empty.sparkSession.createDataFrame([(1, "text", None)], empty.schema).withColumn("score", F.lit("clash"))
    assert [tuple(r) for r in identify(one, net).collect()] == [(1, "und", 0.0)]


def test_unwanted_and_unclear_texts_are_dropped(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang, 40), lang, "x") for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(90, None, None, None), (91, "123 !", None, "x"), (92, "", "aa", "x")]
    columns = "doc_id bigint, text string, lang string, `crawl date` string"
    frame = spark.createDataFrame(rows, columns).withColumn("language", F.lit("clash"))
    net = learn(frame, steps=120, batch=32)
    plain = {r.doc_id: (r.lang_pred, round(r.score, 9)) for r in identify(frame, net).collect()}
    added = {r.doc_id: (r.own, round(r.sure, 9)) for r in add_language(frame, net, language="own", score="sure").collect()}
    assert added == plain
    kept = keep_languages(frame, net, ["bb"])
    assert kept.columns == frame.columns and {r.lang for r in kept.collect()} == {"bb"}
    assert {r.doc_id for r in keep_languages(frame, net).collect()} == set(range(80))
    assert {r.doc_id for r in keep_languages(frame, net, min_score=0).collect()} == set(range(80))
    assert keep_languages(frame, net, min_score=1.01).count() == keep_languages(frame.limit(0), net).count() == 0
    with pytest.raises(ValueError, match="no language"):
        keep_languages(frame, learn(frame.limit(0)))
