"""Daily revenue as a time series: anomalous days and a short-range forecast.

Sales follow the day of the week and a trend, and a few rows with absurd prices
can swamp a day's total, so both jobs compare a day with *medians* of the same
weekday rather than with means. The series holds one row per calendar day, so
its windows run on a small, bounded input however large the feed is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import as_money
from strata.operators.gold import daily_revenue
from strata.session import checkpointed


def calendar_series(daily: DataFrame) -> DataFrame:
    """Every calendar date from the first to the last summary date; no sales is 0.

    Each summary row expands to itself plus the empty days up to the next row,
    so the daily aggregate is computed once and no calendar table is joined.
    """
    following = F.lead("sale_date").over(Window.orderBy("sale_date"))
    spans = daily.select("sale_date", "daily_revenue", following.alias("next_date"))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("sale_date"))
    days = spans.select(
        F.explode(F.sequence("sale_date", last_day)).alias("day"), "sale_date", "daily_revenue"
    )
    has_sales = F.col("day") == F.col("sale_date")
    return days.select(
        F.col("day").alias("sale_date"),
        F.when(has_sales, F.col("daily_revenue"))
        .otherwise(F.lit(0).cast("decimal(18,2)"))
        .alias("daily_revenue"),
        (~has_sales).alias("no_sales"),
    )


def array_median(values) -> Column:
    """Median of a (small) array of doubles."""
    ordered = F.array_sort(values)
    n = F.size(ordered)
    middle = F.element_at(ordered, ((n + 1) / 2).cast("int"))
    upper = F.element_at(ordered, (n / 2 + 1).cast("int"))
    return F.when(n % 2 == 1, middle).otherwise((middle + upper) / 2)


def anomalous_days(
    silver: DataFrame, weeks: int = 4, z_threshold: float = 4.0, min_ratio: float = 1.5
) -> DataFrame:
    """Dates whose revenue departs sharply from the same weekday in nearby weeks.

    ``baseline`` is the median revenue of the same weekday over ``weeks`` weeks on
    each side (the day included; a median is not moved by one outlier). The
    score is the log ratio to the baseline divided by a robust spread (1.4826
    times the median absolute log ratio over the whole series). A day is flagged
    when its score passes ``z_threshold`` and it differs from the baseline by at
    least ``min_ratio`` times; days without any sale count as zero revenue.
    """
    series = calendar_series(daily_revenue(silver))
    same_weekday = (
        Window.partitionBy(F.dayofweek("sale_date")).orderBy("sale_date").rowsBetween(-weeks, weeks)
    )
    neighbours = F.collect_list(F.col("daily_revenue").cast("double")).over(same_weekday)
    with_baseline = series.withColumn("baseline", array_median(neighbours)).withColumn(
        "log_ratio",
        F.log((F.col("daily_revenue").cast("double") + 1.0) / (F.col("baseline") + 1.0)),
    )
    spread = F.median(F.abs("log_ratio")).over(Window.partitionBy()) * 1.4826
    scored = with_baseline.withColumn(
        "score", F.when(spread > 0, F.col("log_ratio") / spread).otherwise(F.lit(0.0))
    )
    flagged = scored.where(
        (F.abs("score") > z_threshold) & (F.abs("log_ratio") > math.log(min_ratio))
    )
    kind = (
        F.when(F.col("no_sales"), "outage")
        .when(F.col("score") < 0, "drop")
        .otherwise("peak")
    )
    return flagged.select(
        "sale_date",
        "daily_revenue",
        as_money(F.col("baseline")).alias("baseline"),
        F.exp("log_ratio").alias("ratio"),
        "score",
        kind.alias("kind"),
    )


def revenue_forecast(
    silver: DataFrame, horizon: int = 28, level_weeks: int = 8, season_days: int = 3
) -> DataFrame:
    """Daily revenue forecast for the ``horizon`` days after the last summary date.

    forecast(d) = level(weekday of d) * season(d). The level is the median
    revenue of that weekday over the last ``level_weeks`` weeks. The seasonal
    factor compares the same time of the previous year (52 weeks earlier, so
    weekdays line up): the median revenue of the days within ``season_days`` of
    d - 364, over the median revenue of the level window 364 days earlier. It
    carries peaks and holiday dips forward; with less than a year of history it
    is 1. Both medians ignore the rare days swamped by absurd prices.

    The daily series (one row per day) is computed once and checkpointed, since
    the level, season and horizon branches all read it.
    """
    daily = checkpointed(
        daily_revenue(silver)
        .where(F.col("daily_revenue") > 0)
        .select("sale_date", F.col("daily_revenue").cast("double").alias("revenue"))
    )
    last = daily.select(F.max("sale_date")).scalar()
    window_days = level_weeks * 7

    levels = (
        daily.where(F.col("sale_date") > F.date_sub(last, window_days))
        .groupBy(F.dayofweek("sale_date").alias("weekday"))
        .agg(F.median("revenue").alias("level"))
    )
    year_ago_level = (
        daily.where(
            (F.col("sale_date") > F.date_sub(last, window_days + 364))
            & (F.col("sale_date") <= F.date_sub(last, 364))
        )
        .select(F.median("revenue"))
        .scalar()
    )
    # Each past day stands for the future days 364 +/- season_days after it.
    shifted = daily.select(
        F.explode(
            F.sequence(
                F.date_add("sale_date", 364 - season_days), F.date_add("sale_date", 364 + season_days)
            )
        ).alias("sale_date"),
        "revenue",
    )
    horizon_days = daily.agg(F.max("sale_date").alias("last")).select(
        F.posexplode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias(
            "step", "sale_date"
        )
    )
    seasons = (
        shifted.join(horizon_days.select("sale_date"), "sale_date")
        .groupBy("sale_date")
        .agg(F.median("revenue").alias("season_level"))
    )
    factor = F.coalesce(F.col("season_level") / year_ago_level, F.lit(1.0))
    joined = (
        horizon_days.withColumn("weekday", F.dayofweek("sale_date"))
        .join(levels, "weekday", "left")
        .join(seasons, "sale_date", "left")
        .withColumn("season_factor", factor)
    )
    return joined.select(
        "sale_date",
        (F.col("step") + 1).cast("int").alias("horizon_day"),
        as_money(F.col("level") * F.col("season_factor")).alias("forecast_revenue"),
        as_money(F.col("level")).alias("weekday_level"),
        "season_factor",
    )
