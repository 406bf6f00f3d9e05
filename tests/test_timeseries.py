"""Anomalous days and the revenue forecast on a series with a known shape."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import timeseries
from strata.plans import jobs
from strata.schemas import SILVER

WEEKDAY_LEVEL = [1.0, 1.1, 1.2, 1.0, 1.4, 0.8, 0.6]


def series_rows(days: int, outage: dt.date | None = None, spike: dt.date | None = None):
    """Silver rows with a weekly pattern, a slow trend, an outage day and a spike."""
    start = dt.date(2026, 1, 1)
    rows = []
    for n in range(days):
        day = start + dt.timedelta(days=n)
        if day == outage:
            continue
        level = 1000 * WEEKDAY_LEVEL[day.weekday()] * (1 + 0.002 * n)
        wobble = 1 + 0.05 * math.sin(n * 1.7)
        amount = Decimal(str(round(level * wobble, 2)))
        if day == spike:
            amount *= 8
        rows.append((n, day, "P", "EMEA", 1, amount.quantize(Decimal("0.01")), amount.quantize(Decimal("0.01"))))
    return rows


def test_anomalies_find_the_outage_and_the_spike(spark):
    outage, spike = dt.date(2026, 3, 10), dt.date(2026, 4, 2)
    silver_rows = spark.createDataFrame(series_rows(150, outage, spike), SILVER)
    flagged = {r.sale_date: r.kind for r in timeseries.anomalous_days(silver_rows).collect()}
    assert flagged == {outage: "outage", spike: "peak"}


def test_calendar_series_fills_gaps_with_zero(spark):
    silver_rows = spark.createDataFrame(series_rows(20, outage=dt.date(2026, 1, 5)), SILVER)
    from strata.operators.gold import daily_revenue

    series = timeseries.calendar_series(daily_revenue(silver_rows)).orderBy("sale_date").collect()
    assert len(series) == 20
    assert [r.sale_date for r in series if r.no_sales] == [dt.date(2026, 1, 5)]
    assert [r.daily_revenue for r in series if r.no_sales] == [Decimal("0.00")]


def test_forecast_beats_naive_on_held_out_weeks(spark):
    history = spark.createDataFrame(series_rows(196), SILVER)
    cutoff = dt.date(2026, 1, 1) + dt.timedelta(days=168)
    train = history.where(F.col("sale_date") < F.lit(cutoff))
    forecast = {r.sale_date: float(r.forecast_revenue)
                for r in timeseries.revenue_forecast(train, horizon=28).collect()}
    actual = {r.sale_date: float(r.revenue) for r in history.where(F.col("sale_date") >= F.lit(cutoff)).collect()}
    assert sorted(forecast) == sorted(actual)
    errors = [abs(forecast[d] - actual[d]) / actual[d] for d in actual]
    assert sum(errors) / len(errors) < 0.1
    mean_level = sum(actual.values()) / len(actual)
    naive = [abs(mean_level - actual[d]) / actual[d] for d in actual]
    assert sum(errors) < sum(naive)


def test_forecast_on_the_feed_beats_a_naive_forecast(spark, data_root):
    """Four held-out weeks of the sf0.1 feed: lower median error than the recent mean."""
    rows = jobs.feed_silver(spark, str(data_root / "sf0.1"))
    last = rows.agg(F.max("sale_date")).first()[0]
    cutoff = last - dt.timedelta(days=27)
    train = rows.where(F.col("sale_date") < F.lit(cutoff))
    forecast = {r.sale_date: float(r.forecast_revenue)
                for r in timeseries.revenue_forecast(train).collect()}
    daily = {r.sale_date: float(r.daily_revenue)
             for r in jobs.gold.daily_revenue(rows).collect()}
    held_out = {d: v for d, v in daily.items() if d >= cutoff}
    recent = [v for d, v in daily.items() if cutoff - dt.timedelta(days=28) <= d < cutoff]
    naive = sum(recent) / len(recent)

    def median(values):
        values = sorted(values)
        return values[len(values) // 2]

    ours = median([abs(forecast[d] - v) / v for d, v in held_out.items()])
    baseline = median([abs(naive - v) / v for v in held_out.values()])
    # The best single value for these weeks, picked knowing them; a few days
    # swamped by absurd prices put the noise floor of any forecast near 0.5.
    hindsight = median(list(held_out.values()))
    best_constant = median([abs(hindsight - v) / v for v in held_out.values()])
    assert ours < baseline
    assert ours < best_constant


@pytest.mark.parametrize("weeks", [2, 4])
def test_anomalies_run_on_the_feed(spark, medium_dir, weeks):
    flagged = timeseries.anomalous_days(jobs.feed_silver(spark, medium_dir), weeks=weeks)
    kinds = {r.kind for r in flagged.collect()}
    assert kinds <= {"outage", "drop", "peak"}
