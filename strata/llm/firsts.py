"""Ask the whole corpus which hashes of a shard of documents occur elsewhere.

Finding repeated strings needs every shard of the corpus to learn, for millions of
hashes, whether another shard has them too. Here each shard sends its distinct hashes,
sorted and packed, to buckets by value; each bucket compares what it got and
answers every shard with one byte per hash. A string repeated in very many documents
is one hash per shard, so no bucket grows with the number of copies.

Shards are ranges of document ids, so "an earlier shard has it" means that a
document with a smaller id has it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes in one shard, on average.
SHARD_BYTES = 4 << 20

#: Answers about a hash: other shards have it; an earlier one has it; marks differ.
SHARED, EARLIER, VARIED = 1, 2, 4


def in_shards(documents: DataFrame, id_column: str, text_column: str, shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """``(id, text, shard)`` with shards as ranges of the numeric id, and their number.

    A null id counts as smaller than all others.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // shard_bytes) + 1
    if shards == 1:
        return rows.withColumn("shard", F.lit(0)), 1
    shares = [i / shards for i in range(1, shards)]
    cuts = rows.agg(F.percentile_approx("id", shares, 20 * shards)).first()[0] or []
    cuts = sorted(set(cuts))
    # Two short searches instead of one long one: first the group of cuts, then within it.
    step = max(1, int(len(cuts) ** 0.5))
    heads = F.array(*[F.lit(c) for c in cuts[::step]])
    groups = F.array(*[F.array(*[F.lit(c) for c in cuts[i : i + step]]) for i in range(0, len(cuts), step)])
    group = F.size(F.filter(heads, lambda c: c <= F.col("id")))
    within = F.size(F.filter(F.get(groups, group - 1), lambda c: c <= F.col("id")))
    shard = F.when(group > 0, (group - 1) * step + within).otherwise(0)
    return rows.withColumn("shard", shard), shards


def _packed(keys: np.ndarray) -> bytes:
    """Sorted hashes as steps, lowest bytes first of all steps, then the next: the high ones are zeros."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _buckets(keys: np.ndarray, n: int) -> np.ndarray:
    """Where each bucket's share of the sorted keys begins, plus the end."""
    owner = ((keys >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
    return np.searchsorted(owner, np.arange(n + 1, dtype=np.uint64))


def _answer(table: pa.Table) -> pa.Table:
    """Compare the hashes that all shards sent to one bucket."""
    table = table.sort_by("shard")
    held = [_unpacked(x.as_py()) for x in table["keys"]]
    marks = [np.frombuffer(x.as_py(), "<u8") for x in table["marks"]]
    sizes = [len(h) for h in held]
    keys = np.concatenate(held)
    order = np.argsort(keys, kind="stable")  # equal hashes stay in the order of their shards
    ranked = keys[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    first = np.flatnonzero(fresh)
    group = np.cumsum(fresh) - 1
    several = np.diff(np.append(first, len(keys))) > 1
    code = np.where(several[group], SHARED, 0).astype(np.uint8)
    code[~fresh] |= EARLIER
    if sum(map(len, marks)):
        mark = np.concatenate(marks)[order]
        varied = np.maximum.reduceat(mark, first) != np.minimum.reduceat(mark, first)
        code[varied[group]] |= VARIED
    answers = np.empty(len(keys), np.uint8)
    answers[order] = code
    parts = [x.tobytes() for x in np.split(answers, np.cumsum(sizes)[:-1])]
    return pa.table({"shard": table["shard"], "level": table["level"], "bucket": table["bucket"], "answers": pa.array(parts, pa.binary())})


_ASKED = "bucket int, shard int, level int, keys binary, marks binary"
_ANSWERED = "shard int, level int, bucket int, answers binary"


def solve(
    shards: DataFrame,
    n_shards: int,
    levels: int,
    work: Callable,
    schema: str,
) -> DataFrame:
    """Run ``work`` on every shard, with answers to the questions it asks.

    ``work(table, answers)`` is a generator function: it yields ``(keys, marks)``, sorted
    distinct hashes and one mark for each (or None), and is sent their answers; this
    happens ``levels`` times. Then it yields the shard's result as an Arrow table.
    Each level replays the earlier ones from the shard's text, so nothing but
    answers is kept between them. The text is shuffled once and read at each level.
    """

    def replay(table: pa.Table, answers: pa.Table | None, upto: int):
        running = work(table)
        state = next(running)
        for level in range(upto):
            own = answers.filter(pc.equal(answers["level"], level)).sort_by("bucket")
            state = running.send(np.frombuffer(b"".join(x.as_py() for x in own["answers"]), np.uint8))
        return state

    def ask(level: int):
        def run(table: pa.Table, answers: pa.Table | None) -> pa.Table:
            rows = []
            if table.num_rows:
                keys, marks = replay(table, answers, level)
                cuts = _buckets(keys, n_shards)
                shard = table["shard"][0].as_py()
                for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                    a, b = cuts[bucket], cuts[bucket + 1]
                    own = b"" if marks is None else marks[a:b].astype("<u8").tobytes()
                    rows.append((bucket, shard, level, _packed(keys[a:b]), own))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["bucket", "shard", "level", "keys", "marks"])

        # Spark passes the group's key first to a function of two arguments.
        return run if level else lambda table: run(table, None)

    grouped = shards.groupBy("shard")
    answers = None
    for level in range(levels):
        if answers is None:
            asked = grouped.applyInArrow(ask(level), _ASKED)
        else:
            asked = grouped.cogroup(answers.groupBy("shard")).applyInArrow(ask(level), _ASKED)
        new = asked.groupBy("bucket").applyInArrow(_answer, _ANSWERED)
        answers = new if answers is None else answers.unionAll(new)
    return grouped.cogroup(answers.groupBy("shard")).applyInArrow(lambda table, a: replay(table, a, levels), schema)
