"""Sales that were sent more than once: their history, and silver with each sale counted once.

The newest delivered version of a sale is the one that counts. If that version is
incomplete the sale is left out; an older version does not take its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import fits_price, revenue, to_cents
from strata.operators.silver import build_silver, derive_revenue, filter_valid_sales, latest_versions
from strata.schemas import BRONZE_COLUMNS, SILVER
from strata.sources.feed import bronze_rows

#: Values whose change makes a new version of a sale.
VERSIONED = ("sale_date", "product", "region", "quantity", "unit_price")


def is_complete() -> Column:
    """Whether a feed row has every bronze value and a price that fits the bronze type."""
    complete = F.coalesce(fits_price(F.col("unit_price")), F.lit(False))
    for column in BRONZE_COLUMNS:
        complete = complete & F.col(column).isNotNull()
    return complete


def current_silver(feed: DataFrame) -> DataFrame:
    """Silver rows of the newest version of each sale, incomplete ones left out."""
    return build_silver(bronze_rows(latest_versions(feed).where(is_complete())))


def current_deliveries(feed: DataFrame) -> DataFrame:
    """Like :func:`current_silver`, with the batch that delivered the version that counts, and
    ``first_loaded``, when any version of the sale first arrived."""
    newest = latest_versions(feed, over_all=[F.min("loaded_at").alias("first_loaded")]).where(is_complete())
    typed = filter_valid_sales(newest.withColumn("unit_price", to_cents(F.col("unit_price"))))
    return derive_revenue(typed).select(*SILVER.names, "batch_id", "first_loaded")


def sale_history(feed: DataFrame) -> DataFrame:
    """Every version of each sale, with the time from and until which it was valid.

    Deliveries are taken in load order; one that changes nothing starts no version, so
    copies vanish. ``changed`` names the values that differ from the version before.
    All windows share one partitioning by sale, hence one shuffle.
    """
    deliveries = Window.partitionBy("sale_id").orderBy("loaded_at", "batch_id")
    before = F.lag(F.struct(*VERSIONED)).over(deliveries)
    tagged = feed.select("sale_id", *VERSIONED, "batch_id", "loaded_at", before.alias("before"))
    names = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in VERSIONED])
    )
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(names)
    starts = tagged.withColumn("changed", changed).where(first | (F.size("changed") > 0))
    return starts.select(
        "sale_id",
        F.row_number().over(deliveries).alias("version"),
        *VERSIONED,
        "batch_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(deliveries).alias("valid_to"),
        "changed",
    )


def merge_silver(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per sale of either side; a sale in both takes its values from ``new``.

    Copies in ``old`` count once, ``new`` must hold each sale once. Revenue is computed
    afresh for every row. Both sides are partitioned by sale already, so the join adds
    no shuffle.
    """
    columns = [f.name for f in SILVER.fields if f.name != "revenue"]
    kept = old.select(*columns).dropDuplicates(["sale_id"]).alias("old")
    merged = kept.join(new.select(*columns).alias("new"), F.col("old.sale_id") == F.col("new.sale_id"), "full_outer")
    in_new = F.col("new.sale_id").isNotNull()
    merged = merged.select(*[F.when(in_new, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns])
    return merged.withColumn("revenue", revenue(F.col("quantity"), F.col("unit_price")))
