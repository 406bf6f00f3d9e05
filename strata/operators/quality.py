"""Data-quality checks that return report rows.

Every report has the shape ``(table_name, check_name, column_name, violations,
passed)``. All row-level checks on one table run in a single aggregation; when
the table has a primary key, that aggregation is keyed by it, so the key check,
the row checks and the freshness maximum share one scan and one shuffle. The
shuffle carries one pre-aggregated row per key and map task, so a key that holds
a large share of the rows is combined before it moves.

A null counts only under ``not_null``: every other check ignores null values,
as SQL comparisons do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.contract import Layer
from strata.functions.money import as_money


@dataclass(frozen=True)
class Check:
    """One rule: ``violation`` is true on a row that breaks it."""

    check_name: str
    column_name: str
    violation: Column


def check_not_null(columns: Sequence[str]) -> list[Check]:
    return [Check("not_null", c, F.col(c).isNull()) for c in columns]


def check_enum(column: str, values: Sequence[str]) -> Check:
    c = F.col(column)
    return Check("enum", column, c.isNotNull() & ~c.isin(*values))


def check_minimum(column: str, bound) -> Check:
    c = F.col(column)
    return Check("minimum", column, c.isNotNull() & (c < F.lit(bound)))


def check_min_length(column: str, n: int = 1) -> Check:
    c = F.col(column)
    return Check("min_length", column, c.isNotNull() & (F.length(c) < n))


def check_multiple_of(column: str, step: Decimal = Decimal("0.01")) -> Check:
    """Amounts that are not whole multiples of ``step`` (a decimal, never a float)."""
    c = F.col(column)
    return Check("multiple_of", column, c.isNotNull() & ((c % F.lit(Decimal(step))) != 0))


def check_derivation(column: str, expression: str, tol: Decimal = Decimal(0)) -> Check:
    """Stored values that differ from the recomputed ``expression`` by more than ``tol``."""
    c = F.col(column)
    expected = F.expr(expression)
    return Check(
        "derivation",
        column,
        c.isNotNull() & expected.isNotNull() & (F.abs(c - expected) > F.lit(Decimal(tol))),
    )


def check_type_format(column: str, type_name: str, date_format: str = "yyyy-MM-dd") -> Check:
    """Raw text values that do not fit a declared type (dates: an exact calendar date).

    Empty and null values are not counted; they belong to the not-null check.
    """
    c = F.col(column)
    if type_name == "date":
        fits = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, date_format).isNotNull()
    else:
        fits = c.try_cast(type_name).isNotNull()
    return Check("type", column, c.isNotNull() & (c != "") & ~fits)


def keys_seen_twice(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Non-null key values found in more than one row, with their row counts."""
    present = frame
    for column in key:
        present = present.where(F.col(column).isNotNull())
    return present.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_primary_key(frame: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Report row: distinct non-null key values occurring in two or more rows."""
    return table_report(frame, table_name, [], key=tuple(key))


def check_freshness(
    frame: DataFrame, column: str, limit_minutes: int, as_of: Column, table_name: str
) -> DataFrame:
    """Report row: 1 when ``as_of`` minus the latest ``column`` exceeds the limit."""
    return table_report(frame, table_name, [], freshness=(column, limit_minutes, as_of))


def layer_checks(layer: Layer) -> list[Check]:
    """Every row-level check a contract layer declares, column by column."""
    checks = check_not_null([c.name for c in layer.columns.values() if not c.nullable])
    for column in layer.columns.values():
        if column.enum is not None:
            checks.append(check_enum(column.name, column.enum))
        if column.minimum is not None:
            checks.append(check_minimum(column.name, column.minimum))
        if column.min_length is not None:
            checks.append(check_min_length(column.name, column.min_length))
        if column.multiple_of is not None:
            checks.append(check_multiple_of(column.name, column.multiple_of))
        if column.derivation is not None:
            checks.append(check_derivation(column.name, column.derivation))
    return checks


def check_required(frame: DataFrame, layer: Layer) -> list[str]:
    """Required columns of the layer (inherited ones included) missing from ``frame``."""
    return [c for c in layer.required if c not in frame.columns]


def table_report(
    frame: DataFrame,
    table_name: str,
    checks: Sequence[Check],
    key: Sequence[str] = (),
    freshness: tuple[str, int, Column] | None = None,
) -> DataFrame:
    """Run ``checks`` (plus a primary-key and a freshness check) on one table.

    Row checks are counted in each task, which shuffles one row. Only the key check
    needs rows with equal keys together, so it alone shuffles, and only the key.

    ``freshness`` is ``(timestamp column, limit in minutes, as_of column)``: its
    violation is 1 when ``as_of`` minus the latest value exceeds the limit (or
    the table has no value at all), else 0. The key check counts distinct
    non-null key values that occur in two or more rows.
    """
    counts = [F.count_if(check.violation).alias(f"v{i}") for i, check in enumerate(checks)]
    if freshness is not None:
        counts.append(F.max(freshness[0]).alias("latest"))
    totals = frame.agg(*counts) if counts else frame.agg(F.count(F.lit(1)).alias("rows"))
    if key:
        twice = keys_seen_twice(frame, key).select(F.count(F.lit(1))).scalar()
        totals = totals.select("*", twice.alias("duplicated"))
    if not checks and not key and freshness is None:
        raise ValueError("a report needs at least one check")

    entries = [
        _entry(table_name, check.check_name, check.column_name, F.col(f"v{i}"))
        for i, check in enumerate(checks)
    ]
    if key:
        entries.append(_entry(table_name, "primary_key", ",".join(key), F.col("duplicated")))
    if freshness is not None:
        column, minutes, as_of = freshness
        stale = F.col("latest").isNull() | (
            (F.unix_micros(as_of) - F.unix_micros(F.col("latest"))) > F.lit(minutes * 60_000_000)
        )
        entries.append(_entry(table_name, "freshness", column, F.when(stale, 1).otherwise(0)))
    return totals.select(F.inline(F.array(*entries))).select(*_report_columns())


def _entry(table: str, check: str, column: str, violations: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(violations, F.lit(0)).cast("long").alias("violations"),
    )


def _report_columns() -> list[Column]:
    return [
        F.col("table_name"),
        F.col("check_name"),
        F.col("column_name"),
        F.col("violations"),
        (F.col("violations") == 0).alias("passed"),
    ]


def layer_report(
    frame: DataFrame, layer: Layer, as_of: Column | None = None, table_name: str | None = None
) -> DataFrame:
    """Every rule of a contract layer evaluated on ``frame``, as one report."""
    missing = check_required(frame, layer)
    if missing:
        raise ValueError(f"{layer.name} lacks required columns: {missing}")
    freshness = None
    if layer.freshness_column and as_of is not None and layer.freshness_column in frame.columns:
        freshness = (layer.freshness_column, layer.freshness_minutes, as_of)
    return table_report(
        frame, table_name or layer.name, layer_checks(layer), layer.primary_key, freshness
    )


def apply_reject_rules(frame: DataFrame, rules: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``reject_row`` rules: (kept rows, rejected rows with ``reasons``).

    A rule that evaluates to null counts as broken.
    """
    holds = [F.coalesce(F.expr(rule), F.lit(False)) for rule in rules]
    reasons = F.array_compact(
        F.array(*[F.when(~h, F.lit(rule)) for h, rule in zip(holds, rules)])
    )
    kept = frame
    for h in holds:
        kept = kept.where(h)
    rejected = frame.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return kept, rejected


# -- checks between layers ----------------------------------------------------


def reconcile_counts(bronze: DataFrame, silver: DataFrame, rejects: DataFrame) -> DataFrame:
    """Every bronze row is either in silver or among the rejects, by the tables' own row counts."""
    totals = bronze.agg(F.count(F.lit(1)).alias("bronze_rows")).select(
        "bronze_rows",
        silver.select(F.count(F.lit(1))).scalar().alias("silver_rows"),
        rejects.select(F.count(F.lit(1))).scalar().alias("rejected_rows"),
    )
    return totals.select(
        "bronze_rows",
        "silver_rows",
        "rejected_rows",
        (F.col("bronze_rows") == F.col("silver_rows") + F.col("rejected_rows")).alias("passed"),
        (F.col("silver_rows") == F.col("bronze_rows")).alias("no_rejects"),
    )


def reconcile_sums(silver: DataFrame, top_products: DataFrame, tol: Decimal = Decimal("1.00")) -> DataFrame:
    """Leaderboard revenue adds up to silver revenue within ``tol`` (strictly)."""
    silver_total = silver.select(as_money(F.sum("revenue"))).scalar()
    board_total = top_products.select(as_money(F.sum("total_revenue"))).scalar()
    frame = silver.sparkSession.range(1).select(
        silver_total.alias("silver_revenue"), board_total.alias("leaderboard_revenue")
    )
    difference = as_money(F.abs(F.col("silver_revenue") - F.col("leaderboard_revenue")))
    return frame.select(
        "silver_revenue",
        "leaderboard_revenue",
        difference.alias("difference"),
        F.coalesce(difference < F.lit(Decimal(tol)), F.lit(False)).alias("passed"),
    )


def check_rolling_bound(daily_summary: DataFrame, tol: Decimal = Decimal("0.01")) -> DataFrame:
    """No rolling mean exceeds the largest daily revenue (table-wide), within ``tol``."""
    return daily_summary.agg(
        F.max("rolling_7d_rev").alias("max_rolling"),
        F.max("daily_revenue").alias("max_daily"),
    ).select(
        "max_rolling",
        "max_daily",
        F.coalesce(
            F.col("max_rolling") <= F.col("max_daily") + F.lit(Decimal(tol)), F.lit(True)
        ).alias("passed"),
    )


def check_rank_integrity(top_products: DataFrame) -> DataFrame:
    """Ranks start at 1 and have no gaps; ties share a rank without failing."""
    totals = top_products.agg(
        F.count(F.lit(1)).alias("products"),
        F.min("rank").cast("int").alias("min_rank"),
        F.max("rank").cast("int").alias("max_rank"),
        F.count_distinct("rank").alias("distinct_ranks"),
    )
    ok = (F.col("products") == 0) | (
        (F.col("min_rank") == 1) & (F.col("max_rank") == F.col("distinct_ranks"))
    )
    return totals.select("products", "min_rank", "max_rank", "distinct_ranks", ok.alias("passed"))


def check_volume(
    tables: Mapping[str, DataFrame],
    at_least: Mapping[str, int],
    at_most: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """One row per table: its row count against inclusive bounds."""
    at_most = at_most or {}
    frames = []
    for name, frame in tables.items():
        low = at_least.get(name, 0)
        high = at_most.get(name)
        counted = frame.agg(F.count(F.lit(1)).alias("row_count"))
        passed = F.col("row_count") >= low
        if high is not None:
            passed = passed & (F.col("row_count") <= high)
        frames.append(
            counted.select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(low).cast("long").alias("at_least"),
                F.lit(high).cast("long").alias("at_most"),
                passed.alias("passed"),
            )
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
