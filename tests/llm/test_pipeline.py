"""The whole corpus pipeline on a small built corpus."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Made-up syllables, so that texts are long enough to tell their language.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ver", "ung", "ein", "ost"]}


def test_stages_keep_clean_documents_only(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)

    def text(lang):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(60))

    clean = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2, "s", 0) for i in range(20)]
    item = text("aa")
    rows = clean + [
        (100, clean[0][1], "aa", "s", 0),
        (101, "12345 !!", None, None, None),
        (102, None, None, "s", 0),
        (103, text("bb") + " " + item, "bb", "s", 0),
        (104, text("aa") + " mail me@mail.example.com", "aa", "s", 0),
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(20), 104}
    assert kept[104].endswith(" mail [email]") and kept[3] == clean[3][1]
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(kept)


def test_near_duplicates_with_repeated_and_null_ids(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join("".join(rng.choices(SYLLABLES["aa"], k=3)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (1, a), (None, a), (2, a), (2, b), (None, c), (None, c), (3, d), (3, None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert kept.columns == ["doc_id", "text"]
    assert {tuple(r) for r in kept.collect()} == {(1, a), (2, b), (None, c), (3, d), (3, None)} and kept.count() == 5


def test_leaks_without_an_id_and_clashing_names(spark, scratch_dir):
    rng = random.Random(9)
    item, clean = (" ".join("".join(rng.choices(SYLLABLES["aa"], k=3)) for _ in range(60)) for _ in range(2))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, item), (None, clean), (4, item), (4, clean), (5, "word " * 60_000 + item), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for name in ("key", "_key", "text_key", "spans", "crawl date", "a.b"):
        docs = docs.withColumn(name, F.lit(name))
    kept = corpus_pipeline.without_benchmarks(spark, docs, scratch_dir)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean), (4, clean), (6, None), (7, "")}
    for _, stage in corpus_pipeline.STAGES[1:4]:
        result = stage(spark, docs, scratch_dir)
        assert result.columns == docs.columns
        assert {tuple(r)[2:] for r in result.collect()} == {tuple(docs.columns[2:])}
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
