"""Repeated passages and strings equal a plain search over all documents."""

from __future__ import annotations

import random
import re

import pytest

from strata.llm.passages import remove_repeated_passages
from strata.llm.suffixes import remove_repeated_strings


def first_owner(sequences, size):
    owner = {}
    for key, items in sorted(sequences, key=lambda s: (s[0] is not None, s[0])):
        for i in range(len(items) - size + 1):
            owner.setdefault(tuple(items[i : i + size]) if isinstance(items, list) else items[i : i + size], key)
    return owner


def removed(key, items, owner, size):
    gone = [False] * len(items)
    for i in range(len(items) - size + 1):
        if owner[tuple(items[i : i + size]) if isinstance(items, list) else items[i : i + size]] != key:
            gone[i : i + size] = [True] * size
    return gone


def corpus(seed):
    rng = random.Random(seed)
    words = ["a", "bb", "ccc", "é", "日本", "dd!", "E"]
    passages = [" ".join(rng.choices(words, k=rng.randrange(3, 60))) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh \n", k=rng.randrange(70))) for _ in range(rng.randrange(1, 9))]
        texts.append(rng.choice([" ", "", "\t"]).join(parts))
    texts += [None, "", " ", "ab" * 3000, "x" + "ab" * 2000, "a " * 3000, texts[3], texts[3], passages[0] * 40]
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, (None, passages[1]), (10**12, "\0" * 30 + "abc" * 20), (10**12 + 1, "\0" * 31 + "abc" * 20 + "\0" * 60)]


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 22])
@pytest.mark.parametrize("size", [9, 20])
def test_passages(spark, size, shard_bytes):
    rows = corpus(size)
    split = [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in rows]
    owner = first_owner(split, size)
    want = {}
    for key, words in split:
        gone = removed(key, words, owner, size)
        want[key] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, shard string")
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(frame, size, shard_bytes=shard_bytes).collect()}
    assert {k for k in want if got.get(k) != want[k]} == set() and len(got) == len(want)


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 22])
@pytest.mark.parametrize("length", [11, 50])
def test_strings(spark, length, shard_bytes):
    rows = corpus(length)
    coded = [(k, (t or "").encode()) for k, t in rows]
    owner = first_owner(coded, length)
    want = {}
    for key, text in coded:
        gone = removed(key, text, owner, length)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[key] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g))
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, shard string")
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_strings(frame, length, shard_bytes=shard_bytes).collect()}
    assert {k for k in want if got.get(k) != want[k]} == set() and len(got) == len(want)


def test_equal_ids_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten"
    frame = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_passages(frame, 8).collect()) == [(1, 0), (1, 0), (2, 10)]
    assert sorted((r.doc_id, r.n_removed) for r in remove_repeated_strings(frame, 20).collect()) == [(1, 0), (1, 0), (2, len(text))]
    assert remove_repeated_passages(frame.limit(0)).count() == 0
    assert remove_repeated_strings(frame.limit(0)).count() == 0
