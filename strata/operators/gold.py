"""Silver to gold: daily revenue with a rolling mean, and the product leaderboard.

Both reports aggregate first and window second. The aggregation runs as Spark's
partial (map-side) plus final hash aggregate, so the window only ever sees one
row per day or per product, never sales rows.

The rolling mean counts *rows*, not calendar days: a date without sales has no
row, so across a gap the frame reaches further back. ``calendar_rolling_mean``
in :mod:`strata.operators.reports` gives the calendar-day figure beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import as_money, mean_half_up


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue per non-null sale date; dates without valid sales get no row."""
    return (
        silver.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(as_money(F.sum("revenue")).alias("daily_revenue"))
    )


def rolling_mean(
    value: str,
    order: str | Column,
    rows: int = 7,
    partition: Sequence[str] = (),
) -> Column:
    """Exact mean of ``value`` over the current row and the ``rows - 1`` before it.

    The first rows of each partition use a shorter frame and are never null.
    """
    window = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(rows - 1), 0)
    return mean_half_up(F.sum(value).over(window), F.count(value).over(window))


def rolling_average(daily: DataFrame, rows: int = 7) -> DataFrame:
    """Add ``rolling_7d_rev``: mean daily revenue over this and the previous rows."""
    return daily.withColumn("rolling_7d_rev", rolling_mean("daily_revenue", "sale_date", rows))


def build_daily_summary(silver: DataFrame, rows: int = 7) -> DataFrame:
    """The gold daily summary: ``(sale_date, daily_revenue, rolling_7d_rev)``."""
    return rolling_average(daily_revenue(silver), rows).select(
        "sale_date", "daily_revenue", "rolling_7d_rev"
    )


def product_totals(silver: DataFrame, by: Sequence[str] = ("product",)) -> DataFrame:
    """Revenue and units per group (default: per product); null keys are left out."""
    keyed = silver
    for column in by:
        keyed = keyed.where(F.col(column).isNotNull())
    return keyed.groupBy(*by).agg(
        as_money(F.sum("revenue")).alias("total_revenue"),
        F.sum(F.col("quantity").cast("long")).alias("total_units"),
    )


def dense_rank_by_revenue(partition: Sequence[str] = ()) -> Column:
    """Dense rank by total revenue, highest first: ties share a rank, no gaps."""
    window = Window.partitionBy(*partition).orderBy(F.desc("total_revenue"))
    return F.dense_rank().over(window).cast("int")


def rank_products(
    totals: DataFrame, partition: Sequence[str] = (), distributed: bool = True
) -> DataFrame:
    """Append ``rank`` to per-product totals.

    Without ``partition`` the catalogue is ranked in slices of revenue, so no task sorts
    all of it. ``distributed=False`` uses one window, which is quicker for a small catalogue.
    """
    if distributed and not partition:
        return distributed_dense_rank(totals, "total_revenue")
    return totals.withColumn("rank", dense_rank_by_revenue(partition))


def distributed_dense_rank(frame: DataFrame, value: str, slices: int | None = None) -> DataFrame:
    """Append ``rank``: the dense rank of ``value``, highest first, nulls last.

    The distinct values are range-partitioned in descending order, ranked inside
    each slice, and shifted by the number of distinct values in earlier slices
    (a table of one row per slice). Ranks then join back to the rows by value,
    with null matching null. No step needs all values in one task.
    """
    spark = frame.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = F.col(value).desc_nulls_last()
    values = (
        frame.select(value)
        .distinct()
        .repartitionByRange(slices, ordering)
        .withColumn("slice", F.spark_partition_id())
    )
    local = values.withColumn(
        "local_rank", F.row_number().over(Window.partitionBy("slice").orderBy(ordering))
    )
    sizes = local.groupBy("slice").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    ranks = local.join(offsets, "slice").select(
        F.col(value).alias("_ranked_value"),
        (F.col("offset") + F.col("local_rank")).cast("int").alias("rank"),
    )
    joined = frame.join(ranks, frame[value].eqNullSafe(ranks["_ranked_value"]))
    return joined.drop("_ranked_value")


def build_top_products(silver: DataFrame) -> DataFrame:
    """The gold leaderboard: ``(product, total_revenue, total_units, rank)``, every product."""
    return rank_products(product_totals(silver)).select(
        "product", "total_revenue", "total_units", "rank"
    )
