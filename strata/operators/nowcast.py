"""What recent weeks will have earned once their late sales are in.

Older weeks show how sales trickle in: a development triangle counts the sales of each sale
week by age, the weeks until they first arrived. The growth from one age to the next, over
all weeks old enough to show both, is applied to the weeks that are still that young.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.versions import current_deliveries


def week_of(day: Column) -> Column:
    """The Monday of a day's week."""
    return F.date_trunc("week", day).cast("date")


def weeks_between(start: Column, end: Column) -> Column:
    return F.floor(F.datediff(end, start) / 7).cast("int")


def last_monday(feed: DataFrame) -> date | None:
    """The last Monday that is after neither the newest sale date nor the newest load; null for an empty feed."""
    newest = F.least(F.max("sale_date"), F.max("loaded_at").cast("date"))
    return feed.agg(week_of(newest)).first()[0]


def growth_by_age(triangle: DataFrame) -> DataFrame:
    """``(age, growth, to_come)`` from rows ``(weeks_ago, age, sales)``.

    ``growth``: sales up to one week older, for each sale up to this age. ``to_come``: the
    product of this growth and all later ones. Weeks times ages are few, whatever the sales.
    """
    shown = triangle.where("weeks_ago > 0").withColumn("at", F.explode(F.sequence(F.lit(0), F.col("weeks_ago") - 1)))
    sums = shown.groupBy("at").agg(
        F.sum(F.when(F.col("age") <= F.col("at"), F.col("sales"))).alias("before"),
        F.sum(F.when(F.col("age") <= F.col("at") + 1, F.col("sales"))).alias("after"),
    )
    growth = sums.select(F.col("at").alias("age"), F.coalesce(F.try_divide("after", "before"), F.lit(1.0)).alias("growth"))
    return growth.withColumn("to_come", F.product("growth").over(Window.orderBy(F.desc("age"))))


def revenue_nowcast(feed: DataFrame, as_of: date | None = None) -> DataFrame:
    """Per sale week: ``sales`` and ``revenue`` so far and ``expected_revenue`` in the end.

    Only what was loaded before ``as_of`` (a Monday) is used. Sales are aggregated by week and
    age before anything else, so the feed is shuffled once, by sale.
    """
    moment = F.lit(as_of or last_monday(feed)).cast("date")
    known = current_deliveries(feed.where(F.col("loaded_at") < moment.cast("timestamp"))).where(F.col("sale_date") < moment)
    aged = known.withColumn("week", week_of(F.col("sale_date")))
    aged = aged.withColumn("age", F.greatest(F.lit(0), weeks_between(F.col("week"), week_of(F.col("first_loaded")))))
    triangle = aged.groupBy("week", "age").agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"))
    triangle = triangle.withColumn("weeks_ago", weeks_between(F.col("week"), moment) - 1)
    weeks = triangle.groupBy("week", "weeks_ago").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )
    growth = growth_by_age(triangle).select(F.col("age").alias("weeks_ago"), "to_come")
    expected = F.col("revenue").cast("double") * F.coalesce("to_come", F.lit(1.0))
    return weeks.join(growth, "weeks_ago", "left").select("week", "sales", "revenue", expected.alias("expected_revenue"))
