"""Nearest neighbours equal a comparison of all pairs in double precision."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm.neighbours import nearest_neighbours


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 24)).astype(np.float32)
    vectors[50:90] = vectors[7]  # one vector very often
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(400, None, 1), (420, [0.0] * 24, 1), (440, [1.0, None] * 12, 1), (460, [float("nan")] * 24, 1), (480, [1e30] * 3 + [float("inf")], 1), (500, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    wide = vectors.astype(np.float64)
    want = []
    for q in range(0, 300, 20):
        scores = (wide * wide[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        want += [(q, r, i, scores[i]) for r, i in enumerate(order, 1)]
    got = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 20, query_block=6, candidate_block=70).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_fewer_candidates_than_asked_for(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [0.0, -1.0])], "vec_id int, embedding array<double>")
    got = nearest_neighbours(frame, F.col("vec_id") == 0, 20).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 4.0), (0, 2, 2, -2.0)]
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
