"""Propose a data contract from the rows of a table.

A rule is proposed when few enough rows break it. Keys are searched level by level, from
single columns to larger combinations, up to the first level that has any. Dependencies
are searched the same way, and what one column determines is not tried again with two.

All combinations of a level are counted together: each row gives one narrow entry (the
combination's number and 64-bit hashes of the values) per combination, and entries
are combined before they are shuffled. Most combinations are broken by far more rows than
allowed, so the values are dealt into parts that are counted one after another. Equal values
are in the same part, so the violations of the parts add up to those of the table, and a rule
whose violations pass the allowed number is broken whatever the other parts hold. Rules that
are proposed have been counted in all parts.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROPOSALS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("allowed", T.ArrayType(T.StringType())),
        T.StructField("violations", T.LongType()),
    ]
)


#: Parts of the values, in sixteenths by hash: first and last of each part.
PARTS = ((0, 0), (1, 3), (4, 15))

Group = tuple[str, ...]
Dependency = tuple[Group, str]


def hashed(table: DataFrame) -> DataFrame:
    """Every value as a 64-bit hash, in which null is a value like any other."""
    return table.select(*[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(c) for c in table.columns])


def _entries(groups: list[Group]) -> Column:
    """One entry per group of columns: the group's number and the hash of its values."""
    return F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.xxhash64(*g).alias("value")) for i, g in enumerate(groups)]))


def _in_part(part: tuple[int, int]) -> Column:
    return F.pmod("value", F.lit(16)).between(*part)


def column_counts(hashes: DataFrame) -> dict[str, tuple[int, int]]:
    """Per column: how many different values it has, and how many rows have the most common one."""
    counts = hashes.select(_entries([(c,) for c in hashes.columns])).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("i").agg(F.count(F.lit(1)), F.max("n")).collect()
    return {c: (0, 0) for c in hashes.columns} | {hashes.columns[i]: (n, most) for i, n, most in found}


def repeated_rows(hashes: DataFrame, groups: list[Group], allowed: int) -> dict[Group, int]:
    """The groups of columns whose values repeat in at most ``allowed`` rows, and those rows."""
    found = dict.fromkeys(groups, 0)
    for part in PARTS:
        if not found:
            break
        groups = list(found)
        counts = hashes.select(_entries(groups)).where(_in_part(part)).groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
        for i, repeated in counts.groupBy("i").agg(F.sum(F.col("n") - 1)).collect():
            found[groups[i]] += repeated
        found = {group: n for group, n in found.items() if n <= allowed}
    return found


def find_keys(hashes: DataFrame, rows: int, allowed: int, counts: dict[str, tuple[int, int]]) -> dict[Group, int]:
    """The smallest column combinations with at most ``allowed`` repeated rows, and those rows."""
    keys = {(c,): rows - n for c, (n, _) in counts.items() if rows - n <= allowed}
    for size in range(2, len(hashes.columns) + 1):
        if keys:
            break
        # Columns have at most the product of their value counts in combinations.
        groups = [g for g in combinations(hashes.columns, size) if rows - prod(counts[c][0] for c in g) <= allowed]
        keys = repeated_rows(hashes, groups, allowed)
    return keys


def dependency_errors(hashes: DataFrame, pairs: list[Dependency], allowed: Fraction) -> dict[Dependency, tuple[int, int]]:
    """For each ``(left, right)``: the fewest rows to remove until ``left`` determines
    ``right``, and the rows whose left side occurs more than once.

    Pairs that need more than ``allowed`` rows removed are left out.
    """
    columns = hashes.columns
    found = dict.fromkeys(pairs, (0, 0))
    for part in PARTS:
        if not found:
            break
        lefts = sorted({left for left, _ in found})
        numbers = {lefts.index(left) * len(columns) + columns.index(right): (left, right) for left, right in found}
        rights = F.inline(F.array(*[F.struct(F.lit(j).alias("j"), F.col(f"right {j}").alias("b")) for j in range(len(columns))]))
        values = [F.col(c).alias(f"right {j}") for j, c in enumerate(columns)]
        entries = hashes.select(*values, _entries(lefts)).where(_in_part(part)).select("i", "value", rights)
        pair = F.col("i") * len(columns) + F.col("j")
        counts = entries.select(pair.alias("pair"), "value", "b").where(F.col("pair").isin(*numbers)).groupBy("pair", "value", "b").agg(F.count(F.lit(1)).alias("n"))
        sides = counts.groupBy("pair", "value").agg(F.sum("n").alias("n"), F.max("n").alias("most")).where("n > 1")
        for number, removed, repeated in sides.groupBy("pair").agg(F.sum(F.col("n") - F.col("most")), F.sum("n")).collect():
            before = found[numbers[number]]
            found[numbers[number]] = (before[0] + removed, before[1] + repeated)
        found = {pair: errors for pair, errors in found.items() if errors[0] <= allowed}
    return found


def find_dependencies(
    hashes: DataFrame, rows: int, keys: list[Group], tolerance: Fraction, counts: dict[str, tuple[int, int]]
) -> dict[Dependency, int]:
    """``(left, right)`` with one or two columns on the left that hold for almost all repeated left sides."""
    found: dict[Dependency, int] = {}
    allowed = tolerance * rows
    for size in (1, 2):
        pairs = [
            (left, right)
            for left in combinations(hashes.columns, size)
            if not any(set(key) <= set(left) for key in keys)
            for right in hashes.columns
            if right not in left and not any(((c,), right) in found for c in left)
            # Each left side keeps one right value, so no more rows than the most common one has.
            and rows - prod(counts[c][0] for c in left) * counts[right][1] <= allowed
        ]
        errors = dependency_errors(hashes, pairs, allowed)
        found |= {pair: removed for pair, (removed, repeated) in errors.items() if repeated and removed <= tolerance * repeated}
    return found


def common_values(table: DataFrame, columns: list[str], above: int) -> dict[str, tuple[list[str], int]]:
    """Per text column: the values that more than ``above`` rows have, and how many rows have others.

    Nulls are left out. Few values can be that common, so the lists are short.
    """
    if not columns:
        return {}
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]))
    counts = table.select(entries.alias("e")).select("e.*").where("value is not null").groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    common = F.col("n") > above
    lists = counts.groupBy("name").agg(
        F.array_sort(F.collect_list(F.when(common, F.col("value")))), F.coalesce(F.sum(F.when(~common, F.col("n"))), F.lit(0))
    )
    return {c: ([], 0) for c in columns} | {name: (values, other) for name, values, other in lists.collect()}


def propose_rules(table: DataFrame, table_name: str, tolerance: float = 0.03) -> DataFrame:
    """One row per rule that at most ``tolerance`` of the rows of ``table`` break.

    ``not_null``, ``positive`` (numbers), ``enum`` (texts, with the ``allowed`` values),
    ``primary_key`` and ``dependency`` (``a->c`` or ``a,b->c``). A dependency is judged by the rows
    whose left side repeats. Null equals null in keys and dependencies. In an empty table
    no row breaks a rule, so all but dependencies are proposed.
    """
    share = Fraction(str(tolerance))
    numbers = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in table.schema if isinstance(f.dataType, T.StringType)]
    nulls = [F.count_if(F.col(c).isNull()) for c in table.columns]
    rows, *counts = table.agg(F.count(F.lit(1)), *nulls, *[F.count_if(F.col(c) <= 0) for c in numbers]).first()
    most = int(share * rows)
    rules = [("not_null", c, None, n) for c, n in zip(table.columns, counts, strict=False)]
    rules += [("positive", c, None, n) for c, n in zip(numbers, counts[len(table.columns) :], strict=True)]
    rules += [("enum", c, values, n) for c, (values, n) in common_values(table, texts, most).items()]
    hashes = hashed(table)
    values = column_counts(hashes)
    keys = find_keys(hashes, rows, most, values)
    rules = [r for r in rules if r[3] <= most] + [("primary_key", ",".join(k), None, n) for k, n in keys.items()]
    rules += [("dependency", f"{','.join(a)}->{b}", None, n) for (a, b), n in find_dependencies(hashes, rows, list(keys), share, values).items()]
    return table.sparkSession.createDataFrame([(table_name, *r) for r in rules], PROPOSALS)
