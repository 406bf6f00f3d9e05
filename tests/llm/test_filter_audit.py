"""The filter audit against SQL and plain Python that apply every order step by step."""

from __future__ import annotations

import os
import random
from itertools import permutations

import duckdb
import pytest

from strata.llm import filter_audit, queries

DOCUMENTS = "doc_id bigint, text string, source string, note string"
LABELS = "doc_id bigint, quality int, toxic int"


def by_sql(folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        path = f"{folder}/{name}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return {tuple(r) for r in con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()}


def built_rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    texts = [None, "", "   ", "A" * 30, "one # sign", " ".join(words), " ".join(words[:40] * 2), "É " * 60]
    for _ in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([10, 60, 120])))
        texts.append(text.upper() if rng.random() < 0.2 else text + rng.choice(["", " $", "|"]))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""]), "n") for i in range(300)]
    rows += [(300 + i, texts[5], "hot", None) for i in range(200)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 520, 3)]
    return rows, labels


def test_equals_sql_on_built_rows(spark, scratch_dir):
    rows, labels = built_rows()
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch_dir}/labels.parquet")
    result = queries.filter_interactions(spark, scratch_dir).collect()
    assert len(result) == 4 * 5 * 120  # sources a, b, hot and none
    assert {tuple(r) for r in result} == by_sql(scratch_dir)


def test_equals_sql_on_tables(spark, small_dir):
    assert {tuple(r) for r in queries.filter_interactions(spark, small_dir).collect()} == by_sql(small_dir)


def test_no_documents_and_odd_labels(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1), (None, 1, 1)], LABELS)
    assert filter_audit.audit_filters(filter_audit.count_failures(nothing, labels)).count() == 0
    twice = spark.createDataFrame([(1, "x", "s", None), (1, "x", "s", None), (None, "x", "s", None)], DOCUMENTS)
    counts = {r.failed: (r.documents, r.good, r.toxic) for r in filter_audit.count_failures(twice, labels).collect()}
    assert counts == {1: (1, 1, 1), 17: (2, 1, 1)}


@pytest.mark.parametrize("players", [1, 2, 3, 5])
def test_potential_gives_the_sum_over_all_orders(players):
    rng = random.Random(players)
    values = [0] + [rng.randrange(1000) for _ in range(2**players - 1)]
    potential = filter_audit.potentials(values)
    for i in range(players):
        gains = 0
        for order in permutations(range(players)):
            before = sum(1 << j for j in order[: order.index(i)])
            gains += values[before | 1 << i] - values[before]
        assert potential[-1] - potential[-1 - (1 << i)] == gains
