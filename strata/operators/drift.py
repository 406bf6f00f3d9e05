"""Batches whose values are spread unlike those of the batch before, such as prices in another currency."""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_drift(feed: DataFrame, batches: DataFrame, alarm_rate: float = 0.001) -> DataFrame:
    """Per batch and column: the largest gap between its cumulative shares and the previous batch's.

    The previous batch is the last one before it of the same source that has values. ``drifted``
    marks gaps that two samples of one population exceed with probability ``alarm_rate`` at
    most. Rows are first counted per distinct value, so a comparison never sorts more than the
    distinct values of two batches.
    """
    values = F.inline(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("decimal(20,3)").alias("value")) for c in ("quantity", "unit_price")]
        )
    )
    counts = feed.select("batch_id", values).where("value IS NOT NULL").groupBy("batch_id", "column_name", "value").count()
    sizes = counts.groupBy("batch_id", "column_name").agg(F.sum("count").alias("n"))
    order = Window.partitionBy("feed", "column_name").orderBy("started_at", "batch_id")
    listed = batches.select("batch_id", "feed", "started_at").join(sizes, "batch_id")
    pairs = listed.select(
        "batch_id", "column_name", "n", F.lag("batch_id").over(order).alias("previous_batch_id"), F.lag("n").over(order).alias("m")
    )
    now = pairs.select("batch_id", "column_name", F.col("batch_id").alias("source"), F.lit(1).alias("own"))
    then = pairs.select("batch_id", "column_name", F.col("previous_batch_id").alias("source"), F.lit(0).alias("own"))
    sides = now.unionByName(then.where("source IS NOT NULL")).withColumnRenamed("batch_id", "pair")
    both = sides.join(counts.withColumnRenamed("batch_id", "source"), ["source", "column_name"])
    merged = both.groupBy("pair", "column_name", "value").agg(
        F.sum(F.col("count") * F.col("own")).alias("a"), F.sum(F.col("count") * (1 - F.col("own"))).alias("b")
    )
    upto = Window.partitionBy("pair", "column_name").orderBy("value")
    running = merged.select("pair", "column_name", F.sum("a").over(upto).alias("a"), F.sum("b").over(upto).alias("b"))
    ends = running.join(pairs.withColumnRenamed("batch_id", "pair"), ["pair", "column_name"])
    gap = F.abs(F.col("a") / F.col("n") - F.col("b") / F.col("m"))
    limit = F.sqrt(F.lit(log(2 / alarm_rate) / 2) * (1 / F.col("n") + 1 / F.col("m")))
    result = ends.groupBy("pair", "column_name", "previous_batch_id", "n", "m").agg(F.max(gap).alias("distance"))
    return result.select(
        F.col("pair").alias("batch_id"), "column_name", "previous_batch_id", "distance", F.coalesce(F.col("distance") > limit, F.lit(False)).alias("drifted")
    )
