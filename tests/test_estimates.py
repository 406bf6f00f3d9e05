"""Sketch estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from strata.operators import profiling, sketches
from strata.plans import jobs


def test_distinct_ids_within_two_percent(spark, medium_dir):
    feed = jobs.read_feed(spark, medium_dir)
    got = sketches.approx_distinct_sales(feed).first()
    exact = feed.select("sale_id").distinct().count()
    assert got.rows == feed.count()
    assert abs(got.approx_distinct_ids - exact) <= 0.02 * exact
    assert abs(got.approx_repeat_share - (1 - exact / got.rows)) <= 0.02


def test_daily_distinct_products(spark, data_root):
    for folder in ("sf0.01", "odd"):
        rows = jobs.feed_silver(spark, str(data_root / folder))
        got = {r.sale_date: (r.sales, r.approx_products)
               for r in sketches.approx_daily_distinct_products(rows).collect()}
        exact = rows.where("sale_date is not null").groupBy("sale_date").agg(
            F.count(F.lit(1)).alias("sales"), F.count_distinct("product").alias("products")
        )
        for r in exact.collect():
            sales, estimate = got[r.sale_date]
            assert sales == r.sales
            if r.products <= 10:
                assert estimate == r.products
            else:
                assert abs(estimate - r.products) <= 0.05 * r.products
        assert len(got) == exact.count()


def test_price_quantiles_are_prices_near_the_target_rank(spark, medium_dir):
    rows = jobs.feed_silver(spark, medium_dir)
    got = {r.product: r for r in sketches.approx_price_quantiles(rows).collect()}
    prices = rows.where("product is not null").select("product", "unit_price").toPandas()
    for product, group in prices.groupby("product"):
        ordered = sorted(group["unit_price"])
        n = len(ordered)
        assert got[product].rows == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[product].p50), (0.9, got[product].p90), (0.99, got[product].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(ordered) if p == value]
            assert ranks, (product, value)
            assert min(ranks) <= target + slack and max(ranks) >= target - slack


def test_heavy_hitters(spark, medium_dir):
    rows = jobs.feed_silver(spark, medium_dir).where("product is not null")
    n = rows.count()
    counts = {r["product"]: r["count"] for r in rows.groupBy("product").count().collect()}
    got = {r.product: r for r in sketches.heavy_hitter_products(rows).collect()}
    for product, count in counts.items():
        if count / n > 0.01:
            assert product in got
            assert abs(got[product].approx_rows - count) <= 0.001 * n
        if count / n < 0.009:
            assert product not in got


def test_name_variants_match_brute_force(spark, data_root):
    odd = str(data_root / "odd")
    feed = jobs.read_feed(spark, odd)
    got = {r.normal_name: (r.names, r.name_count, r.rows)
           for r in profiling.product_name_variants(feed).collect()}
    names = pd.read_parquet(f"{odd}/sale_records.parquet")["product"].dropna()

    def normal(name: str) -> str:
        folded = unicodedata.normalize("NFKC", name).casefold()
        return " ".join(folded.split())

    frame = pd.DataFrame({"product": names, "normal": names.map(normal)})
    expected = {}
    for key, group in frame.groupby("normal"):
        distinct = sorted(set(group["product"]))
        if key and len(distinct) >= 2:
            expected[key] = (distinct, len(distinct), len(group))
    assert got == expected


def test_load_latency_quantiles_near_exact_ranks(spark, medium_dir):
    from strata.sources.feed import bronze_rows, read_table

    feed = jobs.read_feed(spark, medium_dir)
    batches = read_table(spark, medium_dir, "load_batches")
    got = {(r.feed, r.month): r for r in sketches.load_latency_percentiles(
        bronze_rows(feed, keep_lineage=True), batches).collect()}
    frame = feed.join(batches.select("batch_id", "feed"), "batch_id", "left").where(
        "sale_date is not null"
    ).select(
        "feed",
        F.trunc("sale_date", "month").alias("month"),
        ((F.unix_micros("loaded_at") - F.unix_date("sale_date").cast("long") * 86_400_000_000)
         / 3_600_000_000).alias("hours"),
    ).toPandas()
    assert len(got) == frame.groupby(["feed", "month"], dropna=False).ngroups
    for (feed_name, month), group in frame.groupby(["feed", "month"], dropna=False):
        row = got[(feed_name, month)]
        values = sorted(group["hours"])
        n = len(values)
        assert row.rows == n
        for q, estimate in ((0.5, row.p50_hours), (0.95, row.p95_hours)):
            below = sum(1 for v in values if v < estimate)
            at_most = sum(1 for v in values if v <= estimate)
            target = q * n
            slack = max(2, 0.03 * n)
            assert below - slack <= target <= at_most + slack


def test_catalogue_matches_brute_force(spark, data_root):
    odd = str(data_root / "odd")
    got = {r.product: (r.normal_name, r.canonical_name, r.rows)
           for r in profiling.product_catalogue(jobs.read_feed(spark, odd)).collect()}
    names = pd.read_parquet(f"{odd}/sale_records.parquet")["product"].dropna()
    counts = names.value_counts()

    def normal(name: str) -> str:
        return " ".join(unicodedata.normalize("NFKC", name).casefold().split())

    expected = {}
    groups: dict[str, list[str]] = {}
    for name in counts.index:
        if normal(name):
            groups.setdefault(normal(name), []).append(name)
    for key, members in groups.items():
        best = min(members, key=lambda n: (-counts[n], n))
        for name in members:
            expected[name] = (key, best, int(counts[name]))
    assert got == expected


def test_canonical_leaderboard_matches_brute_force(spark, data_root):
    from decimal import Decimal

    odd = str(data_root / "odd")
    feed = jobs.read_feed(spark, odd)
    got = {r.product: (r.total_revenue, r.total_units, r.names)
           for r in jobs.canonical_leaderboard(spark, odd).collect()}
    catalogue = {r.product: r.canonical_name for r in profiling.product_catalogue(feed).collect()}
    rows = jobs.feed_silver(spark, odd).where("product is not null").toPandas()
    rows["name"] = rows["product"].map(lambda p: catalogue.get(p, p))
    expected = {}
    for name, group in rows.groupby("name"):
        expected[name] = (
            sum(group["revenue"], Decimal(0)),
            int(group["quantity"].sum()),
            group["product"].nunique(),
        )
    assert got == expected
    ranks = sorted({r["rank"] for r in jobs.canonical_leaderboard(spark, odd).collect()})
    assert ranks == list(range(1, len(ranks) + 1))
