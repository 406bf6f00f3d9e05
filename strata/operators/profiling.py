"""Feed profiling: where bad, late, repeated or drifting rows come from.

These reports look at the raw feed and its load manifest rather than at the
layers, to point a data team at the deliveries that need attention. They are
written so that a hot key (one batch, one sale id, one product holding a large
share of the rows) is always combined map-side before any shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.money import as_money, revenue, share
from strata.functions.rules import bad_region, below, empty_text, is_rejected, keeps_row, sub_cent
from strata.operators import gold
from strata.schemas import BRONZE_COLUMNS, SILVER

DAY_MICROS = 86_400_000_000
MINUTE_MICROS = 60_000_000


def row_fingerprint(columns) -> Column:
    """A 64-bit hash of a whole row, telling nulls apart from each other's places.

    Only rows with the same key are compared by it, so wide rows need not be shuffled.
    """
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def duplicate_keys(feed: DataFrame, key: str = "sale_id") -> DataFrame:
    """Every key found in two or more rows, with its row, version and batch counts.

    Distinct versions compare all columns, nulls equal to nulls. Two aggregations:
    the first collapses identical copies (map-side), the second counts per key. Rows
    are shuffled as key, batch and fingerprint.
    """
    rows = feed.select(key, "batch_id", row_fingerprint(feed.columns).alias("row"))
    versions = rows.groupBy(key, "batch_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("batch_id").alias("batch_count"),
    )
    return per_key.where(F.col("row_count") >= 2)


def region_violations(feed: DataFrame) -> DataFrame:
    """Each non-null region value outside the vocabulary, as stored, with its row count."""
    return (
        feed.where(bad_region(F.col("region")))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _any_null(columns) -> Column:
    result = F.lit(False)
    for column in columns:
        result = result | F.col(column).isNull()
    return result


def repeated_ids_per_batch(feed: DataFrame) -> DataFrame:
    """Per batch: distinct ids of the batch that occur more than once in the whole feed."""
    pairs = feed.groupBy("sale_id", "batch_id").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("sale_id"))
    return (
        pairs.where(F.col("sale_id").isNotNull())
        .withColumn("id_rows", total)
        .where(F.col("id_rows") > 1)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    )


def quality_by_batch(feed: DataFrame) -> DataFrame:
    """Bronze rule violations on raw feed values, broken down by load batch."""
    price = F.col("unit_price")
    per_batch = feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_any_null(BRONZE_COLUMNS)).alias("null_rows"),
        F.count_if(bad_region(F.col("region"))).alias("bad_region"),
        F.count_if(below(F.col("quantity"), 1)).alias("bad_quantity"),
        F.count_if(below(price, Decimal("0.01"))).alias("bad_price"),
        F.count_if(sub_cent(price)).alias("sub_cent"),
        F.count_if(empty_text(F.col("product"))).alias("empty_product"),
    )
    repeated = repeated_ids_per_batch(feed)
    return per_batch.join(repeated, "batch_id", "left").select(
        "batch_id",
        "rows",
        "null_rows",
        "bad_region",
        "bad_quantity",
        "bad_price",
        "sub_cent",
        "empty_product",
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
    )


def revenue_mismatches(silver_rows: DataFrame, tol: Decimal = Decimal("0.01")) -> DataFrame:
    """Silver rows whose stored revenue differs from quantity x price by more than ``tol``."""
    expected = revenue(F.col("quantity"), F.col("unit_price"))
    return (
        silver_rows.select(
            "sale_id", "quantity", "unit_price", "revenue", expected.alias("expected_revenue")
        )
        .where(
            F.col("revenue").isNotNull()
            & (F.abs(F.col("revenue") - F.col("expected_revenue")) > F.lit(Decimal(tol)))
        )
        .withColumn("difference", as_money(F.col("revenue") - F.col("expected_revenue")))
    )


def lateness_bucket(sale_date: Column, loaded_at: Column) -> Column:
    """Bucket of ``loaded_at`` minus the sale date at 00:00 UTC."""
    lateness = F.unix_micros(loaded_at) - F.unix_date(sale_date).cast("long") * DAY_MICROS
    return (
        F.when(sale_date.isNull(), "no_date")
        .when(lateness < 0, "early")
        .when(lateness < DAY_MICROS, "0-1d")
        .when(lateness < 2 * DAY_MICROS, "1-2d")
        .when(lateness < 7 * DAY_MICROS, "2-7d")
        .when(lateness < 30 * DAY_MICROS, "7-30d")
        .otherwise("30d+")
    )


def late_arrivals(bronze_with_lineage: DataFrame) -> DataFrame:
    """Rows and silver revenue (0 for rejected rows) per lateness bucket."""
    row_revenue = F.when(keeps_row(), revenue(F.col("quantity"), F.col("unit_price"))).otherwise(
        F.lit(Decimal("0.00"))
    )
    buckets = bronze_with_lineage.groupBy(
        lateness_bucket(F.col("sale_date"), F.col("loaded_at")).alias("bucket")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        as_money(F.sum(row_revenue)).alias("revenue"),
    )
    everything = Window.partitionBy()
    return buckets.withColumn("share", share(F.col("rows"), F.sum("rows").over(everything)))


def batch_row_reconcile(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Declared row count per batch against the feed rows that carry its id."""
    loaded = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    declared = batches.select("batch_id", "status", F.col("declared_rows").cast("long"))
    joined = declared.join(loaded, "batch_id", "full_outer")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long")
    difference = loaded_rows - F.col("declared_rows")
    return joined.select(
        "batch_id",
        "status",
        "declared_rows",
        loaded_rows.alias("loaded_rows"),
        difference.alias("difference"),
        F.coalesce(difference == 0, F.lit(False)).alias("matches"),
    )


def rejects_by_batch(bronze_with_lineage: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch: rows, rows the silver reject rules drop, and the reject rate."""
    per_batch = bronze_with_lineage.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_rejected()).alias("rejected"),
    )
    feeds = batches.select("batch_id", "feed")
    return per_batch.join(feeds, "batch_id", "left").select(
        "batch_id",
        "feed",
        "rows",
        "rejected",
        share(F.col("rejected"), F.col("rows")).alias("reject_rate"),
    )


def batch_sequence(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """``(batch_id, seq)``: each batch's place in load order (manifest start time,
    then id; batches the manifest does not list come last). One row per batch."""
    listed = batches.groupBy("batch_id").agg(F.min("started_at").alias("started_at"))
    unlisted = (
        feed.select("batch_id").distinct().join(listed.select("batch_id"), "batch_id", "left_anti")
    )
    every = listed.withColumn("unlisted", F.lit(0)).unionByName(
        unlisted.select(
            "batch_id", F.lit(None).cast("timestamp").alias("started_at"), F.lit(1).alias("unlisted")
        )
    )
    order = Window.orderBy("unlisted", "started_at", "batch_id")
    return every.select("batch_id", F.row_number().over(order).alias("seq"))


def late_corrections(silver_with_lineage: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per sale date: revenue when the date first appeared, final revenue, and the change.

    ``first_revenue`` is the date's silver revenue in the first batch (in load
    order) that delivered any of its rows, the figure published after that
    batch; ``final_revenue`` counts every batch. Rows are first reduced to one
    per (date, batch), so only those totals meet the small batch sequence.
    """
    per_batch = (
        silver_with_lineage.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", "batch_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(sequence, "batch_id", "left")
    )
    per_date = per_batch.groupBy("sale_date").agg(
        F.min_by(F.struct("batch_id", "revenue"), "seq").alias("first"),
        F.sum("revenue").alias("final"),
        (F.count(F.lit(1)) - 1).alias("later_batches"),
    )
    first = as_money(F.col("first.revenue"))
    final = as_money(F.col("final"))
    return per_date.select(
        "sale_date",
        F.col("first.batch_id").alias("first_batch_id"),
        first.alias("first_revenue"),
        final.alias("final_revenue"),
        as_money(final - first).alias("correction"),
        "later_batches",
    )


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (negative when end is earlier)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    step = F.lit(MINUTE_MICROS)
    return F.call_function("div", micros - F.pmod(micros, step), step)


def feed_freshness(batches: DataFrame, as_of: Column, limit_minutes: int = 60) -> DataFrame:
    """Per feed: latest successful load, minutes stale at ``as_of``, and the limit check."""
    succeeded = (F.lower(F.trim(F.col("status"))) == "succeeded") & F.col("finished_at").isNotNull()
    per_feed = batches.groupBy("feed").agg(
        F.max(F.when(succeeded, F.col("finished_at"))).alias("last_success_at")
    )
    minutes = whole_minutes_between(F.col("last_success_at"), as_of)
    return per_feed.select(
        "feed",
        "last_success_at",
        minutes.alias("minutes_stale"),
        F.coalesce(minutes <= limit_minutes, F.lit(False)).alias("passed"),
    )


def snapshot_drift(old_silver: DataFrame, new_silver: DataFrame, key: str = "sale_id") -> DataFrame:
    """Keys whose sets of distinct silver rows differ between two silver versions.

    Rows of both sides are tagged (1 old, 2 new) and grouped by key and row
    fingerprint, then per key; no join, and no pairing of rows within a key.
    """
    columns = [f.name for f in SILVER.fields]
    tagged = old_silver.select(*columns, F.lit(1).alias("side")).unionByName(
        new_silver.select(*columns, F.lit(2).alias("side"))
    )
    narrow = tagged.select(key, row_fingerprint(columns).alias("row"), "side")
    rows = narrow.groupBy(key, "row").agg(F.bit_or("side").alias("sides"))
    per_key = rows.groupBy(key).agg(
        F.bit_or("sides").alias("sides"),
        F.count_if(F.col("sides") != 3).alias("unmatched"),
    )
    change = (
        F.when(F.col("sides") == 2, "added")
        .when(F.col("sides") == 1, "removed")
        .when(F.col("unmatched") > 0, "changed")
    )
    return per_key.select(key, change.alias("change")).where(F.col("change").isNotNull())


def _make_normalizer():
    """Build the name normaliser as a closure, so Spark ships it by value to executors."""
    whitespace = re.compile(r"\s+")

    def normal_name(name: str | None) -> str | None:
        """Unicode NFKC, case folded, white-space runs made one space, trimmed."""
        if name is None:
            return None
        folded = unicodedata.normalize("NFKC", name).casefold()
        return whitespace.sub(" ", folded).strip()

    def normal_names(names: pd.Series) -> pd.Series:
        return names.map(normal_name)

    return normal_name, F.pandas_udf(normal_names, T.StringType())


normal_name, normal_name_udf = _make_normalizer()


def _named_products(feed: DataFrame) -> DataFrame:
    """Distinct stored product names with their feed row counts and normal forms."""
    names = (
        feed.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return names.withColumn("normal_name", normal_name_udf("product"))


def normal_names(feed: DataFrame) -> DataFrame:
    """``(name, rows)``: each product name in its normal form, with the feed rows that carry it."""
    named = _named_products(feed).where(F.col("normal_name") != "")
    return named.groupBy(F.col("normal_name").alias("name")).agg(F.sum("rows").alias("rows"))


def product_catalogue(feed: DataFrame) -> DataFrame:
    """One row per stored product name: its normal form and canonical spelling.

    The canonical spelling of a normal form is the stored name with the most
    feed rows, ties going to the smallest name by code point. Names whose normal
    form is empty are left out. The choice is a window over the names of one
    normal form, so it never gathers more than a product's variants.
    """
    named = _named_products(feed).where(F.col("normal_name") != "")
    variants = Window.partitionBy("normal_name")
    canonical = F.min_by("product", F.struct(-F.col("rows"), F.col("product"))).over(variants)
    return named.select("product", "normal_name", canonical.alias("canonical_name"), "rows")


def price_outliers(silver_rows: DataFrame, factor: int = 10) -> DataFrame:
    """Sales priced over ``factor`` times, or under a ``factor``-th of, their product's median price.

    Spellings with one normal form are one product; names whose normal form is empty are
    left out. The median is exact: prices are first counted per product and price,
    so a product with very many sales is reduced before it is shuffled.
    """
    names = _named_products(silver_rows).where(F.col("normal_name") != "").select("product", "normal_name")
    prices = silver_rows.groupBy("product", "unit_price").agg(F.count(F.lit(1)).alias("n")).join(names, "product")
    median = F.percentile("unit_price", 0.5, F.col("n")).cast("decimal(13,3)")
    usual = names.join(prices.groupBy("normal_name").agg(median.alias("usual_price")), "normal_name")
    far = (F.col("unit_price") > F.col("usual_price") * factor) | (F.col("unit_price") * factor < F.col("usual_price"))
    return silver_rows.join(usual, "product").where(far).select("sale_id", "product", "unit_price", "usual_price", "revenue")


def canonical_leaderboard(silver_rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The leaderboard with name variants merged under their canonical spelling.

    Silver is first reduced to one row per stored name, so only those totals
    meet the catalogue; names missing from it (empty normal forms) keep their
    own spelling. Columns as the leaderboard, plus how many stored names merged.
    """
    totals = gold.product_totals(silver_rows)
    names = catalogue.select("product", "canonical_name")
    merged = (
        totals.join(names, "product", "left")
        .withColumn("product", F.coalesce("canonical_name", "product"))
        .groupBy("product")
        .agg(
            F.sum("total_revenue").cast("decimal(18,2)").alias("total_revenue"),
            F.sum("total_units").alias("total_units"),
            F.count(F.lit(1)).alias("names"),
        )
    )
    return gold.rank_products(merged).select(
        "product", "total_revenue", "total_units", "rank", "names"
    )


def product_name_variants(feed: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct stored product names.

    Names are deduplicated (with row counts) before the Python normalisation, so
    the UDF sees each distinct name once, not each sale.
    """
    return (
        _named_products(feed).where(F.col("normal_name") != "")
        .groupBy("normal_name")
        .agg(
            F.array_sort(F.collect_list("product")).alias("names"),
            F.count(F.lit(1)).alias("name_count"),
            F.sum("rows").alias("rows"),
        )
        .where(F.col("name_count") >= 2)
    )


def reconcile_batch_checksums(feed: DataFrame, batches: DataFrame, checksums: DataFrame) -> DataFrame:
    """Per batch, the checksum its source declared and that of the rows delivered.

    A batch's checksum is the sum of its rows' CRC-32 values, repeats included, each over
    the raw values joined by ``|`` with ``\\N`` for null. Batches known only from one
    side are listed too; ``matches`` is false unless both checksums are known and equal.
    """
    names = ("sale_id", "sale_date", "product", "region", "quantity", "unit_price")
    values = [F.coalesce(F.col(name).cast("string"), F.lit("\\N")) for name in names]
    actual = feed.groupBy("batch_id").agg(F.sum(F.crc32(F.concat_ws("|", *values))).alias("actual"))
    declared = checksums.select("batch_id", F.col("checksum").alias("declared_checksum"))
    joined = actual.join(declared, "batch_id", "full").join(batches.select("batch_id", "feed"), "batch_id", "left")
    actual_checksum = F.coalesce("actual", F.lit(0)).cast("bigint")
    return joined.select(
        "batch_id", "feed", "declared_checksum", actual_checksum.alias("actual_checksum"),
        F.coalesce(F.col("declared_checksum") == actual_checksum, F.lit(False)).alias("matches"),
    )
