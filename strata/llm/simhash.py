"""SimHash near-duplicate groups, found with BK-trees.

A document's fingerprint has bit b set when more than half of its word shingles
have that bit set in their XXH64 hash. Documents whose fingerprints differ in at
most ``radius`` bits are linked, and linked documents form a group.

Only distinct fingerprints are compared. They are dealt into shards so that any two
fingerprints within the radius meet in at least one: of radius + 1 disjoint bit
blocks, one must be equal. Each shard becomes a BK-tree, whose children hang under
their integer Hamming distance to the parent, and a search follows only the
edges that the triangle inequality leaves open. The trees are built where the shard
lies rather than sent to every executor, because their number grows with the data.
A shard too large for one tree is dealt again on its remaining bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, SPACE, find_words, slices, utf8
from strata.llm.components import connected_components
from strata.llm.storage import stored

#: Fingerprints in one BK-tree before its shard is dealt again on further bits.
TREE_SIZE = 4000


def _fingerprints(shingle: int):
    """Arrow function: ``(id, text)`` batches to ``(id, fingerprint)``."""

    def run(batches):
        digest = xxhash.xxh64_intdigest
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            words = find_words(data, offsets)
            blank = SPACE[data]
            keep = np.append(~blank, False)
            keep[words.ends] = True  # one separator after each word
            place = np.cumsum(keep) - keep
            plain = np.where(blank, np.uint8(32), LOWER[data])[keep[:-1]].tobytes()
            starts, ends = place[words.starts], place[words.ends - 1] + 1
            prints = np.zeros(batch.num_rows, np.uint64)
            for row in range(batch.num_rows):
                a, b = words.bounds[row], words.bounds[row + 1]
                if a == b:
                    continue
                size = min(shingle, b - a)
                spans = zip(starts[a : b - size + 1].tolist(), ends[a + size - 1 : b].tolist(), strict=True)
                hashes = np.fromiter((digest(plain[s:e], 42) for s, e in spans), np.uint64, b - a - size + 1)
                bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                major = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
                prints[row] = np.packbits(major, bitorder="little").view("<u8")[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "fingerprint"]
            )

    return run


def fingerprints(documents: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every document; no words (or a null text) give zero."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_fingerprints(shingle), f"id {kind}, fingerprint bigint")


class BKTree:
    """Fingerprints by Hamming distance: a child hangs under its distance to the parent."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value``; return the numbers of earlier entries within ``radius``."""
        near: list[int] = []
        if self.nodes:
            stack = [0]
            while stack:
                at = stack.pop()
                other, children = self.nodes[at]
                distance = (value ^ other).bit_count()
                if distance <= radius:
                    near.append(at)
                stack.extend(c for d, c in children.items() if distance - radius <= d <= distance + radius)
            at = 0
            while True:
                other, children = self.nodes[at]
                distance = (value ^ other).bit_count()
                if distance not in children:
                    children[distance] = len(self.nodes)
                    break
                at = children[distance]
        self.nodes.append((value, {}))
        return near


def _shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join each fingerprint of a shard to the first of its group there."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.add(value & (2**64 - 1), radius):
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    return [(values[i], values[root(i)]) for i in range(len(values)) if root(i) != i]


def _tree_links(radius: int):
    """Arrow function over rows sorted by shard key: links found in each shard."""

    def run(batches):
        key, held = None, []

        def finish():
            return _shard_links(held, radius) if len(held) > 1 else []

        for batch in batches:
            found: list[tuple[int, int]] = []
            keys = batch.column("key").to_numpy()
            prints = batch.column("fingerprint").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if a == b:
                    continue
                if keys[a] != key:
                    found += finish()
                    key, held = keys[a], []
                held += prints[a:b].tolist()
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema=_LINKS)
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in finish()], schema=_LINKS)

    return run


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _deal(rows: DataFrame, width: int, blocks: int) -> DataFrame:
    """Send each row to one shard per bit block of its remaining ``width`` bits."""
    part = width // blocks
    shards = []
    for i in range(blocks):
        low = i * part
        mask = (1 << part) - 1
        value = F.shiftrightunsigned("rest", low).bitwiseAND(F.lit(mask))
        above = F.shiftleft(F.shiftrightunsigned("rest", low + part), low) if low + part < 64 else F.lit(0).cast("bigint")
        below = F.col("rest").bitwiseAND(F.lit((1 << low) - 1))
        shards.append(F.struct(F.xxhash64("key", F.lit(i), value).alias("key"), above.bitwiseOR(below).alias("rest")))
    return rows.select("fingerprint", F.explode(F.array(*shards)).alias("shard")).select("fingerprint", "shard.key", "shard.rest")


def link_fingerprints(distinct: DataFrame, radius: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other."""
    blocks, width = radius + 1, 64
    rows = _deal(distinct.select("fingerprint", F.lit(0).cast("bigint").alias("key"), F.col("fingerprint").alias("rest")), width, blocks)
    width -= width // blocks
    ready = None
    while width >= blocks:
        rows = stored(rows, "shards")
        large = rows.groupBy("key").count().where(F.col("count") > tree_size).select("key")
        if large.isEmpty():
            break
        small = rows.join(large, "key", "left_anti").select("fingerprint", "key", "rest")
        ready = small if ready is None else ready.unionByName(small)
        rows = _deal(rows.join(large, "key", "left_semi"), width, blocks)
        width -= width // blocks
    rows = rows if ready is None else ready.unionByName(rows)
    return (
        rows.select("key", "fingerprint")
        .repartition("key")
        .sortWithinPartitions("key", "fingerprint")
        .mapInArrow(_tree_links(radius), "a bigint, b bigint")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(<id_column>, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's own
    included. Texts that are null or hold no word have fingerprint zero and are
    linked like any other. Rows with equal ids are each returned; an empty table
    gives no rows; other columns of ``documents`` are ignored.
    """
    prints = stored(fingerprints(documents, shingle, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct")
    roots = connected_components(link_fingerprints(distinct, radius)).select(F.col("node").alias("fingerprint"), "root")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
