"""Estimates from mergeable sketches instead of exact distinct counts or sorts.

Each sketch is built per partition and merged, so the shuffle carries a few
kilobytes per group and map task however many rows a group holds: a product with
a large share of all sales costs no more than a small one.

* distinct ids: HyperLogLog (``hll_sketch_agg``), relative error about 0.4% at lgK 16
* distinct products per day: Theta sketch, exact while a day has fewer distinct
  names than its nominal entries (4,096), about 1.6% relative error beyond
* price quantiles: Spark's ``percentile_approx`` (a Greenwald-Khanna summary)
  with accuracy 10,000, i.e. rank error at most 0.01% of a product's rows
* load latency quantiles: KLL sketches per load batch, merged per feed, so only
  one sketch per batch and month meets the batch manifest, never the sales rows
* heavy hitters: per-product counts with map-side combining, which are exact and
  ship one row per product per task
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import share


def approx_distinct_sales(feed: DataFrame, lg_k: int = 16) -> DataFrame:
    """Row count, estimated distinct sale ids, and the estimated share of repeated rows."""
    totals = feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sale_id", lg_k)).alias("approx_distinct_ids"),
    )
    return totals.select(
        "rows",
        "approx_distinct_ids",
        (F.lit(1.0) - share(F.col("approx_distinct_ids"), F.col("rows"))).alias(
            "approx_repeat_share"
        ),
    )


def approx_daily_distinct_products(silver: DataFrame, lg_nominal: int = 12) -> DataFrame:
    """Per sale date: exact silver row count and estimated distinct products.

    Sketches skip empty text, so names get a prefix: the empty name is a product too.
    """
    return (
        silver.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "product"), lg_nominal)).alias(
                "approx_products"
            ),
        )
    )


def approx_price_quantiles(
    silver: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per product: row count and approximate p50, p90 and p99 unit price."""
    estimates = F.percentile_approx("unit_price", list(quantiles), accuracy)
    per_product = (
        silver.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("rows"), estimates.alias("q"))
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return per_product.select(
        "product",
        "rows",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(names)],
    )


def heavy_hitter_products(silver: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Products holding more than ``threshold`` of the silver rows that have a product."""
    counts = (
        silver.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    everything = Window.partitionBy()
    with_share = counts.withColumn(
        "approx_share", share(F.col("approx_rows"), F.sum("approx_rows").over(everything))
    )
    return with_share.where(F.col("approx_share") > threshold)


HOUR_MICROS = 3_600_000_000


def load_latency_percentiles(
    bronze_with_lineage: DataFrame, batches: DataFrame, quantiles=(0.5, 0.95)
) -> DataFrame:
    """Per feed and month of sale: rows and quantiles of hours from sale day to load.

    Latency is ``loaded_at`` minus the sale date at 00:00 UTC. Each (batch, month)
    gets a KLL sketch; sketches join the manifest for the feed name and merge per
    (feed, month). Batches missing from the manifest have a null feed.
    """
    hours = (
        F.unix_micros("loaded_at") - F.unix_date("sale_date").cast("long") * 86_400_000_000
    ).cast("double") / HOUR_MICROS
    per_batch = (
        bronze_with_lineage.where(F.col("sale_date").isNotNull())
        .groupBy("batch_id", F.trunc("sale_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.kll_sketch_agg_double(hours).alias("sketch"))
    )
    with_feed = per_batch.join(batches.select("batch_id", "feed"), "batch_id", "left")
    merged = with_feed.groupBy("feed", "month").agg(
        F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    points = F.kll_sketch_get_quantile_double("sketch", F.array(*[F.lit(q) for q in quantiles]))
    names = [f"p{int(round(q * 100))}_hours" for q in quantiles]
    return merged.select(
        "feed", "month", "rows", *[points[i].alias(name) for i, name in enumerate(names)]
    )
