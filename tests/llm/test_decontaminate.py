"""Leaked items are found, edited copies included, and clean documents are not."""

from __future__ import annotations

import random

import numpy as np

from strata.llm.decontaminate import align, find_leaks


def plain_alignment(a, b):
    """Best local score and its matches, one cell at a time."""
    best = (0, 0)
    table = [[(0, 0)] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            s, m = table[i - 1][j - 1]
            table[i][j] = max(
                (0, 0),
                (s + 2, m + 1) if x == y else (s - 1, m),
                (table[i - 1][j][0] - 1, table[i - 1][j][1]),
                (table[i][j - 1][0] - 1, table[i][j - 1][1]),
            )
            best = max(best, table[i][j])
    return best


def test_alignment_equals_cell_by_cell():
    rng = np.random.default_rng(3)
    left, right = rng.integers(0, 4, (30, 9)), rng.integers(0, 4, (30, 14))
    score, matched = align(left.astype(np.uint64), right.astype(np.uint64))
    assert [*zip(score.tolist(), matched.tolist(), strict=True)] == [plain_alignment(a, b) for a, b in zip(left.tolist(), right.tolist(), strict=True)]


def test_finds_copies_and_leaves_clean_documents(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)] + ["École", "Straße"]

    def passage(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    items = [passage(n) for n in (12, 30, 45, 60)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "w1 w2"), (10, "")]
    edited = list(items[2])
    edited[20] = "edited"
    del edited[31]
    edited.insert(9, "inserted")
    rows = [(i, " ".join(passage(200))) for i in range(30)]
    rows += [
        (100, " ".join(passage(50) + items[0] + passage(50))),
        (101, "!! ".join(passage(9) + items[1]).upper()),
        (102, "\n".join(edited)),
        (103, " ".join(items[3][:25])),  # less than half of the item
        (104, " ".join(passage(30_000) + items[3] + items[0])),
        (105, None),
        (106, ""),
    ]
    rows += [(200 + i, " ".join(items[1])) for i in range(40)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, item_id int")
    leaks = find_leaks(documents, spark.createDataFrame(benchmark, "item_id bigint, text string")).collect()
    want = {(100, 0), (101, 1), (102, 2), (104, 3), (104, 0)} | {(200 + i, 1) for i in range(40)}
    assert {(r.doc_id, r.item_id) for r in leaks} == want and len(leaks) == len(want)
    assert all(r.similarity == 1 for r in leaks if r.doc_id != 102)


def test_finds_an_edited_copy_in_many_documents(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    long, short = rng.choices(vocabulary, k=50), rng.choices(vocabulary, k=12)
    benchmark = [(1, " ".join(long)), (2, " ".join(short))]
    for i in (8, 17, 26, 35, 44):
        long[i] = "edited"
    short[4] = short[10] = "edited"  # leaves five words in a row only once
    rows = [(i, " ".join(rng.choices(vocabulary, k=60) + long + rng.choices(vocabulary, k=20) + short)) for i in range(40)]
    rows += [(100 + i, " ".join(rng.choices(vocabulary, k=60) + short[5:10])) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    leaks = find_leaks(documents, spark.createDataFrame(benchmark, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(i, item) for i in range(40) for item in (1, 2)]


def test_empty_sides(spark):
    documents = spark.createDataFrame([(1, "a b c d e f g h")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h")], "item_id bigint, text string")
    assert find_leaks(documents.limit(0), items).count() == 0
    assert find_leaks(documents, items.limit(0)).count() == 0
    assert find_leaks(documents, items).count() == 1
