"""Exact nearest neighbours by inner product, as a blocked matrix product.

Queries and candidates are cut into blocks, and every pair of blocks is one task: an int8
product gives all inner products of the pair with a proven error bound. Only pairs
that could still be among the nearest are computed again from the original
vectors in double precision. Each task returns its best few per query, and these
short lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FOUND = "query_id {0}, vec_id {0}, score double"


def _vectors(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as int8 steps: steps, step size, length of what they stand for, length of the error."""
    step = np.abs(vectors).max(axis=1) / 127
    steps = np.rint(vectors / step[:, None])
    near = steps * step[:, None]
    return steps.astype(np.int8), step, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` candidates with the largest inner product for each query, without itself."""
    found = []
    v8, v_step, v_near, v_error = quantise(vectors)
    # Whole numbers up to 127 multiply and add exactly in single precision for up to 1000 places.
    wide = v8.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64)
    q8, q_step, q_near, q_error = quantise(queries)
    for at in range(0, len(queries), 64):
        part = slice(at, at + 64)
        about = (q8[part].astype(wide.dtype) @ wide.T).astype(np.float64) * q_step[part, None] * v_step
        slack = (q_near[part] + q_error[part])[:, None] * v_error + q_error[part, None] * v_near
        slack += 1e-9 * (1 + np.abs(about))
        own = query_ids[part, None] == ids
        low = np.where(own, -np.inf, about - slack)
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(about), -np.inf)
        able = (about + slack >= least[:, None]) & ~own
        for i, row in enumerate(able):
            near = np.flatnonzero(row)
            # Summed row by row, so that equal vectors get equal scores.
            score = (vectors[near] * queries[at + i]).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            found += zip([query_ids[at + i]] * len(best), ids[near[best]].tolist(), score[best].tolist(), strict=True)
    return found


def _tile(k: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            found = nearest(
                _vectors(queries), queries["id"].to_numpy(), _vectors(candidates), candidates["id"].to_numpy(), k
            )
        columns = list(zip(*found, strict=True)) or [[]] * 3
        kind = candidates.schema.field("id").type
        return pa.table([pa.array(c, t) for c, t in zip(columns, (kind, kind, pa.float64()), strict=True)], names=["query_id", "vec_id", "score"])

    return run


def _own(blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_block: int = 4096,
    candidate_block: int = 8192,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows of every query row.

    ``is_query`` chooses the queries among the rows; all other rows with another id are
    candidates. Nearest means the largest inner product, ties to the smaller id;
    ranks begin at 1. Vectors that are null, all zero or hold a null, NaN or infinite
    component take no part, and vectors are only compared with others of their
    length. With fewer than ``k`` candidates, all are returned. Ids must be integers.
    """
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = embeddings.where(F.col(id_column).isNotNull() & sound & F.exists(vector, lambda x: x != 0)).select(
        F.col(id_column).alias("id"), vector.alias("vector"), F.size(vector).alias("width"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    kind = rows.schema["id"].dataType.simpleString()
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_candidates, n_queries = sizes[0] // candidate_block + 1, sizes[1] // query_block + 1
    candidates = rows.select("id", "vector", "width", _own(n_candidates).alias("c"), _every(n_queries).alias("q"))
    queries = rows.where("asks").select("id", "vector", "width", _own(n_queries).alias("q"), _every(n_candidates).alias("c"))
    key = ["width", "q", "c"]
    best = candidates.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(_tile(k), _FOUND.format(kind))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
