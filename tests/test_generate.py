"""Generated sample sales meet the sample invariants and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.sources.generate import generate_sales
from strata.sources.tables import TableStore
from tests.compare import spark_rows

AS_OF = dt.date(2026, 4, 14)


def test_same_rows_on_any_partitioning(spark):
    one = generate_sales(spark, AS_OF, n=2_000, partitions=1)
    seven = generate_sales(spark, AS_OF, n=2_000, partitions=7)
    assert spark_rows(one) == spark_rows(seven)


def test_sample_invariants(spark):
    rows = generate_sales(spark, AS_OF)
    stats = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sale_id").alias("ids"),
        F.count_distinct("sale_date").alias("days"),
        F.count_distinct("product").alias("products"),
        F.min("quantity").alias("qmin"), F.max("quantity").alias("qmax"),
        F.min("unit_price").alias("pmin"), F.max("unit_price").alias("pmax"),
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"),
    ).first()
    assert stats.rows == stats.ids == 500
    assert stats.days >= 80 and stats.products == 5
    assert 1 <= stats.qmin and stats.qmax <= 20
    assert Decimal("9.99") <= stats.pmin and stats.pmax <= Decimal("299.99")
    assert stats.first >= AS_OF - dt.timedelta(days=89) and stats.last <= AS_OF
    assert {r.region for r in rows.select("region").distinct().collect()} <= {"EMEA", "APAC", "AMER"}


def test_generated_rows_refresh_cleanly(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    written = pipeline.full_refresh(generate_sales(spark, AS_OF), store)
    counts = {r.table_name: r.row_count for r in written.collect()}
    assert counts["bronze_sales"] == counts["silver_sales"] == 500
    assert counts["gold_top_products"] == 5
    ranks = sorted(r["rank"] for r in store.scan("gold_top_products").collect())
    assert ranks[0] == 1 and ranks[-1] == len(set(ranks))
