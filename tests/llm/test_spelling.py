"""Near words and usual forms against plain comparison of all pairs."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import queries, spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_pairs(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        usual = others and -others[0][0] >= 2 * n
        forms[word] = others[0][1] if usual else None
        rows[word] = (n, len(others), -others[0][0] if usual else None)
    result = set()
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.add((word, forms[word], root, n, n_near, form_n))
    return result


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sets(st.text("abé", max_size=6), max_size=12), max_size=4))
def test_scan_of_sorted_lists(lists):
    rows = [(number, word) for number, words in enumerate(lists) for word in sorted(words)]
    want = {(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if a[0] == b[0] and near(a[1], b[1])}
    found = spelling.one_edit_apart([word for _, word in rows], np.array([number for number, _ in rows], int))
    got = [pair for a, b in found for pair in zip(a.tolist(), b.tolist(), strict=True)]
    assert len(got) == len(want) and set(got) == want


def test_lists_are_not_divided():
    numbers = [1, 2, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    batches = [pa.record_batch([pa.array(numbers[i : i + 2], pa.int64())], ["key"]) for i in range(0, len(numbers), 2)]
    parts = [(rows.column(0).to_pylist(), len(set(lists.tolist()))) for rows, lists in spelling.whole_lists(iter(batches), 1)]
    assert [part for part in parts if part[0]] == [([2, 2], 1), ([3] * 5, 1), ([5, 5], 1)]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(700)}
    words |= {"".join(rng.choices("ab", k=rng.randint(18, 21))) for _ in range(20)}
    for word in list(words)[:80]:
        place = rng.randrange(len(word) + 1)
        words |= {word[:place] + "zé"[place % 2] + word[place:], word + "ÿ"}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1500}
    counts = {word: int(2 ** rng.uniform(0, 12)) for word in words}
    frame = spark.createDataFrame(list(counts.items()), "word string, n int")
    assert {tuple(r) for r in spelling.group_variants(frame).collect()} == by_pairs(counts)
    assert spelling.group_variants(frame.limit(0)).count() == 0


def test_job_on_built_documents(spark, scratch_dir):
    rng = random.Random(2)
    stems = ["Letter", "letters", "bitter", "ÉTUDE", "étude", "better", "abcdefgh", "wordy"]
    rows = [(i, " ".join(rng.choices(stems, weights=range(1, 9), k=200)) + "-x9tail") for i in range(60)]
    rows += [(900, None), (901, ""), (902, "12 !"), (903, "q" * 30_000)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            if check % 97 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = queries.spelling_variants(spark, scratch_dir)
    assert {tuple(r) for r in got.collect()} == by_pairs(counts)
