"""Word-by-word encoding equals encoding whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import pieces, queries


@pytest.fixture(scope="module")
def model_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return pieces.SentencePieceProcessor(model_file=model_file)


ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   c", " " * 40 + "x", "▁", "a▁b ▁ c▁",
    "line\nbreak\ttab\r\n", "\x00 zero", "naïve café é", "ﬁ Ａ", "日本語の text",
    "\U0001f600 \U0001f468‍\U0001f469", "<s> </s> <unk> <0x41>", "x" * 3000, "word " * 20000,
]


def test_ids_and_texts_equal_the_library(spark, model, model_file):
    rows = [(i, text) for i, text in enumerate(ODD * 2)]
    frame = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    encoded = frame.withColumn("ids", pieces.encode("text", model_file, table_chars=50))
    got = {r.doc_id: r for r in encoded.withColumn("decoded", pieces.decode("ids", model_file)).collect()}
    for i, text in rows:
        ids = model.encode(text or "")
        assert (got[i].ids, got[i].decoded) == (ids, model.decode(ids))


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("  ▁\t\nabé"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(model, text):
    assert pieces.words_are_independent(model)
    table = pieces.WordTable(model, 100)
    assert table.encode(text) == table.encode_whole(text)


def test_job_on_whole_tables(spark, model, scratch_dir):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["über", "and", "Zz9"], k=i))) for i in range(30)] + [(30, None), (31, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {tuple(r) for r in queries.sentence_pieces(spark, scratch_dir).collect()}
    want = set()
    for i, text in rows:
        ids = model.encode(text or "")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), model.decode(ids))]
        want.add((i, len(ids), *digests))
    assert got == want
    empty = f"{scratch_dir}/none"
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{empty}/documents.parquet")
    assert queries.sentence_pieces(spark, empty).count() == 0
