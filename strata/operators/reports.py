"""Read-side reports over the silver and gold layers.

These serve what the read endpoints of a sales dashboard show (latest days,
leaderboard, a bronze preview) plus the rollups analysts ask for next: months,
regions, running totals, revenue shares and the gaps in the daily series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import as_money, mean_half_up, share
from strata.operators.gold import (
    daily_revenue,
    dense_rank_by_revenue,
    product_totals,
    rolling_mean,
)
from strata.schemas import REGIONS
from strata.session import checkpointed


def sort_for_write(frame: DataFrame, *by) -> DataFrame:
    """Order rows before a write so files list them in report order."""
    return frame.orderBy(*by)


def row_count(frame: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows of ``frame``."""
    return frame.agg(F.count(F.lit(1)).alias(name))


def date_range(frame: DataFrame, column: str = "sale_date") -> DataFrame:
    """One row: earliest and latest non-null date, and both as ``min → max`` text."""
    bounds = frame.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))
    text = F.concat_ws(
        " → ", F.date_format("min_date", "yyyy-MM-dd"), F.date_format("max_date", "yyyy-MM-dd")
    )
    return bounds.withColumn(
        "date_range", F.when(F.col("min_date").isNotNull(), text)
    )


def sales_totals(silver: DataFrame) -> DataFrame:
    """One row: silver rows, total revenue, and the plain per-row mean unit price.

    The mean is exact (whole cents, rounded half up once), not weighted by quantity.
    """
    return silver.agg(
        F.count(F.lit(1)).alias("rows_enriched"),
        as_money(F.sum("revenue")).alias("total_revenue"),
        mean_half_up(F.sum("unit_price"), F.count("unit_price")).alias("avg_unit_price"),
    )


def latest_days(daily_summary: DataFrame, n: int = 30) -> DataFrame:
    """The newest ``n`` summary rows, newest first (rolling values keep older frames)."""
    return daily_summary.orderBy(F.desc("sale_date")).limit(n)


def leaderboard(top_products: DataFrame) -> DataFrame:
    """Every leaderboard row by rank, ties broken by product text."""
    return top_products.orderBy("rank", "product")


def top_k(top_products: DataFrame, k: int = 10) -> DataFrame:
    """Leaderboard rows with ``rank <= k`` (ties may give more than ``k`` rows)."""
    return top_products.where(F.col("rank") <= k).orderBy("rank", "product")


def bronze_preview(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id bronze rows with the table's total row count beside them.

    The count is a scalar subquery, so the preview is still one lazy plan and the
    top-n runs as a per-partition take-ordered, never a full sort.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    return (
        bronze.orderBy(F.asc_nulls_last("sale_id"))
        .limit(n)
        .withColumn("total_rows", total)
    )


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, units, sales and distinct products per calendar month of sale."""
    return (
        silver.where(F.col("sale_date").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(
            as_money(F.sum("revenue")).alias("revenue"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("product").alias("products"),
        )
    )


def region_daily_revenue(silver: DataFrame) -> DataFrame:
    """Revenue and units per sale date and region (a null region is its own group)."""
    return (
        silver.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "region")
        .agg(
            as_money(F.sum("revenue")).alias("revenue"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
        )
    )


def cumulative_daily_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue with the running total up to and including each date."""
    window = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily_revenue(silver).withColumn(
        "cumulative_revenue", as_money(F.sum("daily_revenue").over(window))
    )


def calendar_rolling_mean(silver: DataFrame, days: int = 7, rows: int = 7) -> DataFrame:
    """Daily revenue with a calendar-day mean beside the row-based rolling mean.

    ``calendar_7d_mean`` averages the summary rows dated within the last ``days``
    calendar days; days without sales have no row and do not count as zero.
    """
    calendar = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-(days - 1), 0)
    daily = daily_revenue(silver)
    return daily.select(
        "sale_date",
        "daily_revenue",
        mean_half_up(
            F.sum("daily_revenue").over(calendar), F.count("daily_revenue").over(calendar)
        ).alias("calendar_7d_mean"),
        rolling_mean("daily_revenue", "sale_date", rows).alias("rolling_7d_rev"),
    )


def product_daily_rolling(silver: DataFrame, rows: int = 7) -> DataFrame:
    """Per product and day: revenue and the mean over the product's last ``rows`` dated rows.

    The window is partitioned by product over one row per (product, day), so it
    spreads across the cluster and no partition holds more than a product's days.
    """
    daily = (
        silver.where(F.col("product").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("product", "sale_date")
        .agg(as_money(F.sum("revenue")).alias("daily_revenue"))
    )
    return daily.withColumn(
        "rolling_7d_rev", rolling_mean("daily_revenue", "sale_date", rows, partition=("product",))
    )


def region_product_rank(silver: DataFrame) -> DataFrame:
    """Leaderboard within each region: revenue, units and dense rank per region."""
    totals = product_totals(silver, by=("region", "product"))
    return totals.withColumn("rank", dense_rank_by_revenue(partition=("region",)))


def product_revenue_share(top_products: DataFrame) -> DataFrame:
    """Each product's share of all leaderboard revenue, beside its rank."""
    everything = Window.partitionBy()
    return top_products.select(
        "product",
        "total_revenue",
        "rank",
        share(F.col("total_revenue"), F.sum("total_revenue").over(everything)).alias("share"),
    )


def missing_sale_dates(daily_summary: DataFrame) -> DataFrame:
    """Calendar dates strictly inside the covered range that have no summary row.

    Only the gaps are expanded (from each row to the next one), so the output is
    built without a calendar table and without scanning dates that have rows.
    """
    ordered = Window.orderBy("sale_date")
    gaps = daily_summary.select(
        "sale_date", F.lead("sale_date").over(ordered).alias("next_date")
    ).where(F.datediff("next_date", "sale_date") > 1)
    return gaps.select(
        F.explode(
            F.sequence(F.date_add("sale_date", 1), F.date_sub("next_date", 1))
        ).alias("sale_date"),
        F.col("sale_date").alias("prior_date"),
    )


def region_revenue_share(silver: DataFrame) -> DataFrame:
    """Per month of sale and region: revenue and its share of the month's revenue.

    Regions outside the vocabulary (and missing ones) are grouped as ``other``,
    so a dirty spelling does not hide revenue. The month total is a window over
    the aggregated rows (a handful per month), not over sales.
    """
    region = F.when(F.col("region").isin(*REGIONS), F.col("region")).otherwise(F.lit("other"))
    totals = (
        silver.where(F.col("sale_date").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"), region.alias("region"))
        .agg(as_money(F.sum("revenue")).alias("revenue"))
    )
    month = Window.partitionBy("month")
    return totals.withColumn("share", share(F.col("revenue"), F.sum("revenue").over(month)))


def revenue_bridge(silver_rows: DataFrame) -> DataFrame:
    """Each month's change in revenue, split into products gained and lost, units and prices.

    A month is compared with the latest earlier one that has sales. Sales are first
    summed per month and product. Each sum then counts for its own month and, as the
    prior figure, for the next, so both meet in one aggregate instead of a join.
    """
    totals = checkpointed(
        silver_rows.where(F.col("sale_date").isNotNull())
        .groupBy(F.trunc("sale_date", "month").alias("month"), "product")
        .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("quantity").alias("units"))
    )
    months = totals.select("month").distinct()
    order = Window.orderBy("month")
    months = months.select("month", F.lead("month").over(order).alias("next"), F.lag("month").over(order).alias("prior"))
    own = totals.select("month", "product", "revenue", "units", F.lit(None).alias("revenue0"), F.lit(None).alias("units0"))
    prior = totals.join(months.where("next is not null"), "month").select(
        F.col("next").alias("month"), "product", F.lit(None).alias("revenue"), F.lit(None).alias("units"),
        F.col("revenue").alias("revenue0"), F.col("units").alias("units0"),
    )
    pairs = own.unionByName(prior).groupBy("month", "product").agg(*[F.max(c).alias(c) for c in ("revenue", "units", "revenue0", "units0")])
    price, price0 = (F.col(f"revenue{x}").cast("double") / F.col(f"units{x}") for x in ("", "0"))
    zero = F.lit(0).cast("decimal(38,2)")

    def money(amount):
        return F.coalesce(F.sum(amount).cast("decimal(38,2)"), zero)

    bridge = pairs.groupBy("month").agg(
        money(F.col("revenue")).alias("revenue"),
        money(F.col("revenue0")).alias("prior_revenue"),
        money(F.when(F.col("units0").isNull(), F.col("revenue"))).alias("gained"),
        money(F.when(F.col("units").isNull(), -F.col("revenue0"))).alias("lost"),
        F.coalesce(F.sum((F.col("units") - F.col("units0")) * price0), F.lit(0.0)).alias("volume_effect"),
        F.coalesce(F.sum((price - price0) * F.col("units")), F.lit(0.0)).alias("price_effect"),
    )
    return bridge.join(months.where("prior is not null").select("month"), "month", "left_semi")


def sales_cube(deliveries: DataFrame, batches: DataFrame) -> DataFrame:
    """Totals for every subset of month, source feed and region, distinct products included.

    ``grouped_by`` names the subset, so a missing feed is told apart from a total over feeds.
    Sales are first summed per month, feed, region and product; only those sums are multiplied.
    """
    by = ["month", "feed", "region"]
    placed = deliveries.join(batches.select("batch_id", "feed"), "batch_id", "left")
    placed = placed.withColumn("month", F.trunc("sale_date", "month"))
    sums = placed.groupBy(*by, "product").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("revenue").alias("revenue")
    )
    names = F.array(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in by])
    cube = sums.cube(*by).agg(
        F.array_join(F.array_compact(names), ",").alias("grouped_by"),
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("product").alias("products"),
    )
    return cube.where("sales > 0").select("grouped_by", *by, "sales", "units", "revenue", "products")
