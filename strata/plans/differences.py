"""Find where two large stored tables differ without reading them again.

Beside each table lies a tree of checksums: the key's values are cut into ranges, each
range into 64 smaller ones, and every range has its number of rows and the sum of their
hashes. Two trees are compared from the top, and only ranges that differ are followed
down. In the end, rows are read from the smallest ranges that differ. Tables are stored
by key, so Parquet skips the rest.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.profiling import row_fingerprint, snapshot_drift
from strata.schemas import SILVER
from strata.sources.tables import TableStore, Update

#: The smallest ranges hold 2**10 values of the key; each level above is 2**6 times as wide.
LEAF = 10
SHIFTS = tuple(range(58, LEAF - 1, -6))

CHECKSUMS = T.StructType(
    [
        T.StructField("shift", T.IntegerType()),
        T.StructField("range", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("checksum", T.DecimalType(38, 0)),
    ]
)


def _leaf(key: str) -> Column:
    """The smallest range of a row; rows without a key count with key 0."""
    return F.shiftright(F.coalesce(F.col(key), F.lit(0)).cast("long"), LEAF)


def range_checksums(rows: DataFrame, key: str) -> DataFrame:
    """Number of rows and sum of row hashes of each range, on every level of the tree."""
    hashes = rows.select(_leaf(key).alias("range"), row_fingerprint(rows.columns).cast("decimal(20,0)").alias("hash"))
    leaves = hashes.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").alias("checksum"))
    levels = leaves.withColumn("shift", F.explode(F.array(*map(F.lit, SHIFTS))))
    wider = F.call_function("shiftright", F.col("range"), F.col("shift") - LEAF)
    summed = levels.groupBy("shift", wider.alias("range")).agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum"))
    return summed.select(*[F.col(field.name).cast(field.dataType) for field in CHECKSUMS])


def write_with_checksums(update: Update, rows: DataFrame, table: str, key: str = "sale_id") -> None:
    """Replace ``table`` with silver ``rows``, stored by ``key``, and its checksums along with it."""
    # Copies of one sale may be many, so they are also cut by where they come from.
    rows = rows.select(*SILVER.names, F.spark_partition_id().alias("_origin"))
    update.write(rows.repartitionByRange(key, "_origin").sortWithinPartitions(key).drop("_origin"), table)
    sums = range_checksums(update.scan(table, SILVER), key)
    update.write(sums.repartitionByRange("shift", "range").sortWithinPartitions("shift", "range"), f"{table}_checksums")


def _within(value: Column, ranges: list[tuple[int, int]], shift: int = 0) -> Column:
    return reduce(or_, [value.between(low >> shift, high >> shift) for low, high in ranges], F.lit(False))


def _differing(trees: tuple[DataFrame, DataFrame], shift: int, ranges: list[tuple[int, int]]) -> DataFrame:
    """Ranges of one level, inside ``ranges``, that are not the same in both trees."""
    old, new = (tree.where((F.col("shift") == shift) & _within(F.col("range"), ranges, shift)) for tree in trees)
    both = old.unionByName(new.withColumns({"rows": -F.col("rows"), "checksum": -F.col("checksum")}))
    return both.groupBy("range").agg(F.sum("rows").alias("rows"), F.sum("checksum").alias("checksum")).where("rows != 0 or checksum != 0").select("range")


def differing_ranges(trees: tuple[DataFrame, DataFrame], limit: int = 200) -> list[tuple[int, int]]:
    """At most ``limit`` ranges of the key, first and last value, outside which the tables are equal.

    They become narrower on each level, until the next one would have more than ``limit``.
    """
    ranges = [(-(1 << 63), (1 << 63) - 1)]
    for shift in SHIFTS:
        found = sorted(row.range for row in _differing(trees, shift, ranges).limit(limit + 1).collect())
        if len(found) > limit:
            break
        ranges = []
        for place in found:
            low, high = place << shift, ((place + 1) << shift) - 1
            if ranges and ranges[-1][1] == low - 1:
                low = ranges.pop()[0]
            ranges.append((low, high))
    return ranges


def locate_differences(store: TableStore, old: str, new: str, key: str = "sale_id", limit: int = 200) -> DataFrame:
    """``(<key>, change)`` of every key whose silver rows are not the same in both tables.

    ``change`` is ``added``, ``removed`` or ``changed``. Repeated equal rows count once. Both
    tables must have been stored by :func:`write_with_checksums`. ``limit`` bounds the
    number of ranges that the scan is given; where more differ, it reads wider ones, and the
    rows of equal ranges are dropped right after it.
    """
    trees = tuple(store.scan(f"{table}_checksums", CHECKSUMS) for table in (old, new))
    ranges = differing_ranges(trees, limit)
    leaves = _differing(trees, LEAF, ranges).withColumnRenamed("range", "_leaf")

    def rows(table: str) -> DataFrame:
        near = _within(F.col(key), ranges)
        if any(low <= 0 <= high for low, high in ranges):
            near = near | F.col(key).isNull()
        return store.scan(table, SILVER).where(near).join(leaves, _leaf(key) == F.col("_leaf"), "left_semi")

    return snapshot_drift(rows(old), rows(new), key)
