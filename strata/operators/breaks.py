"""Weeks in which a product's revenue moved to a lasting new level.

Each product's weekly revenue is cut into spans with one level each, so that the squared
distances from the levels plus a price for every cut are lowest. The price follows from
how much the product usually changes from week to week, so single peaks and gaps cost
less than the two cuts that would set them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.nowcast import week_of, weeks_between

BREAKS = "product string, week date, typical_before double, typical_after double"


def cut_levels(levels: np.ndarray, shortest: int = 4) -> list[int]:
    """Where the spans of the cheapest division begin, the first span left out.

    Exact dynamic programming over the last cut; at equal cost there are fewer cuts.
    """
    n = len(levels)
    if n < 2 * shortest:
        return []
    levels = levels - levels[0]  # a constant series then costs exactly nothing
    price = 4 * np.log(n) * np.mean(np.diff(levels) ** 2) / 2
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (levels, levels**2))
    best = np.full(n + 1, np.inf)
    best[0] = -price  # the first span needs no cut
    start, count = np.zeros(n + 1, int), np.full(n + 1, -1)
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = best[begin] + price + spread
        # Costs that differ by rounding only count as equal.
        cheapest = np.flatnonzero(cost <= cost.min() + 1e-12 * squares[-1])
        start[end] = cheapest[count[cheapest].argmin()]
        best[end], count[end] = cost[start[end]], count[start[end]] + 1
    cuts = []
    while start[n]:
        n = int(start[n])
        cuts.append(n)
    return cuts[::-1]


def _find_breaks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for product, first, n, weeks, revenue in frame.itertuples(index=False):
            levels = np.zeros(n)
            levels[np.asarray(weeks, int)] = np.log1p(np.asarray(revenue, float))
            cuts = cut_levels(levels)
            typical = [float(np.expm1(levels[a:b].mean())) for a, b in zip([0, *cuts], [*cuts, n], strict=True)]
            for i, cut in enumerate(cuts):
                rows.append((product, first + pd.Timedelta(weeks=cut).to_pytimedelta(), typical[i], typical[i + 1]))
        yield pd.DataFrame(rows, columns=["product", "week", "typical_before", "typical_after"])


def revenue_breaks(silver_rows: DataFrame) -> DataFrame:
    """``(product, week, typical_before, typical_after)``, one row per lasting change of level.

    ``week`` is the Monday on which the new level starts. Only products sold in at least half
    of all weeks count. Sales are summed per product and week first, so a group
    holds one entry a week, however much a product sells.
    """
    weekly = silver_rows.where("sale_date is not null and product is not null")
    weekly = weekly.groupBy("product", week_of(F.col("sale_date")).alias("week")).agg(F.sum("revenue").cast("double").alias("revenue"))
    span = silver_rows.agg(week_of(F.min("sale_date")).alias("first"), week_of(F.max("sale_date")).alias("last"))
    first, last = span.first()
    if first is None:
        return silver_rows.sparkSession.createDataFrame([], BREAKS)
    n = (last - first).days // 7 + 1
    series = weekly.groupBy("product").agg(F.collect_list(F.struct(weeks_between(F.lit(first), F.col("week")).alias("at"), "revenue")).alias("weeks"))
    series = series.where(2 * F.size("weeks") >= n)
    series = series.select("product", F.lit(first).alias("first"), F.lit(n).alias("n"), F.col("weeks.at").alias("at"), F.col("weeks.revenue").alias("revenue"))
    return series.mapInPandas(_find_breaks, BREAKS)
