"""Silver and gold layers on small inputs built here, with exact expected rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import gold, reports, silver
from strata.schemas import BRONZE
from strata.sources.feed import ingest_typed


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def D(text: str) -> Decimal:
    return Decimal(text)


@pytest.fixture()
def example(spark):
    """Four well-formed sales on three days, with gaps between them."""
    rows = [
        (1, d("2025-09-03"), "Kettle", "APAC", 4, D("20.25")),
        (2, d("2025-09-03"), "Rug", "EMEA", 1, D("99.00")),
        (3, d("2025-09-05"), "Kettle", "AMER", 2, D("20.25")),
        (4, d("2025-09-09"), "Vase", "APAC", 3, D("15.50")),
    ]
    return spark.createDataFrame(rows, BRONZE)


@pytest.fixture()
def edges(spark):
    """Ties, a date gap, half-cent means and three rows the reject rules drop."""
    rows = [
        (1, d("2026-01-01"), "A", "EMEA", 1, D("10.00")),
        (2, d("2026-01-02"), "B", "APAC", 1, D("10.01")),
        (3, d("2026-01-03"), "A", "AMER", 2, D("10.00")),
        (4, d("2026-01-04"), "B", "EMEA", 1, D("19.99")),
        (5, d("2026-01-05"), "C", "APAC", 1, D("5.00")),
        (6, d("2026-01-06"), "C", "AMER", 3, D("5.00")),
        (7, d("2026-01-07"), "D", "EMEA", 1, D("7.00")),
        (8, d("2026-01-20"), "D", "APAC", 2, D("4.00")),
        (9, d("2026-01-10"), "E", "EMEA", 0, D("9.99")),
        (10, d("2026-01-10"), "E", "EMEA", -1, D("-9.99")),
        (11, d("2026-01-02"), "A", "AMER", 4, D("0.00")),
    ]
    return spark.createDataFrame(rows, BRONZE)


def test_example_daily_summary(example):
    summary = gold.build_daily_summary(silver.build_silver(example))
    got = [tuple(r) for r in summary.orderBy("sale_date").collect()]
    assert got == [
        (d("2025-09-03"), D("180.00"), D("180.00")),
        (d("2025-09-05"), D("40.50"), D("110.25")),
        (d("2025-09-09"), D("46.50"), D("89.00")),
    ]


def test_example_leaderboard(example):
    board = reports.leaderboard(gold.build_top_products(silver.build_silver(example)))
    assert [tuple(r) for r in board.collect()] == [
        ("Kettle", D("121.50"), 6, 1),
        ("Rug", D("99.00"), 1, 2),
        ("Vase", D("46.50"), 3, 3),
    ]


def test_rolling_mean_counts_rows_not_days(edges):
    summary = gold.build_daily_summary(silver.build_silver(edges))
    got = {r.sale_date.day: (r.daily_revenue, r.rolling_7d_rev) for r in summary.collect()}
    assert got == {
        1: (D("10.00"), D("10.00")),
        2: (D("10.01"), D("10.01")),
        3: (D("20.00"), D("13.34")),
        4: (D("19.99"), D("15.00")),
        5: (D("5.00"), D("13.00")),
        6: (D("15.00"), D("13.33")),
        7: (D("7.00"), D("12.43")),
        20: (D("8.00"), D("12.14")),
    }


def test_ties_share_a_rank_without_gaps(edges):
    board = reports.leaderboard(gold.build_top_products(silver.build_silver(edges)))
    assert [tuple(r) for r in board.collect()] == [
        ("A", D("30.00"), 3, 1),
        ("B", D("30.00"), 2, 1),
        ("C", D("20.00"), 4, 2),
        ("D", D("15.00"), 3, 3),
    ]


def test_rejects_carry_their_reasons(edges):
    kept, rejected = silver.split_rejects(edges)
    assert kept.count() == 8
    reasons = {r.sale_id: r.reasons for r in rejected.collect()}
    assert reasons == {
        9: ["quantity > 0"],
        10: ["quantity > 0", "unit_price > 0"],
        11: ["unit_price > 0"],
    }


def test_nulls_are_rejected_and_odd_values_pass(spark):
    rows = [
        (1, d("2026-01-01"), "", "LATAM", 1, D("1.00")),
        (2, None, None, None, 2, D("2.00")),
        (3, d("2026-01-01"), "x", "EMEA", None, D("1.00")),
        (4, d("2026-01-01"), "x", "EMEA", 1, None),
        (4, d("2026-01-01"), "x", "EMEA", 1, None),
    ]
    bronze = spark.createDataFrame(rows, BRONZE)
    kept, rejected = silver.split_rejects(bronze)
    assert sorted(r.sale_id for r in kept.collect()) == [1, 2]
    assert sorted(r.sale_id for r in rejected.collect()) == [3, 4, 4]
    summary = gold.build_daily_summary(kept)
    assert summary.count() == 1
    assert gold.build_top_products(kept).collect()[0].product == ""


def test_large_totals_do_not_overflow(spark):
    rows = [
        (1, d("2026-01-01"), "Jet", "EMEA", 1, D("60000000.00")),
        (2, d("2026-01-01"), "Jet", "EMEA", 1, D("60000000.00")),
    ]
    top = gold.build_top_products(silver.build_silver(spark.createDataFrame(rows, BRONZE)))
    assert top.collect()[0].total_revenue == D("120000000.00")


def test_empty_input_gives_empty_gold(spark):
    empty = spark.createDataFrame([], BRONZE)
    rows = silver.build_silver(empty)
    assert gold.build_daily_summary(rows).count() == 0
    assert gold.build_top_products(rows).count() == 0


def test_prices_round_half_up_to_cents(spark):
    feed = spark.createDataFrame(
        [(1, d("2026-01-01"), "p", "EMEA", 1, D("1.005")), (2, d("2026-01-01"), "p", "EMEA", 1, D("-1.005"))],
        "sale_id long, sale_date date, product string, region string, quantity int, unit_price decimal(12,3)",
    )
    prices = {r.sale_id: r.unit_price for r in ingest_typed(feed).collect()}
    assert prices == {1: D("1.01"), 2: D("-1.01")}


def test_calendar_and_row_means_differ_across_a_gap(edges):
    frame = reports.calendar_rolling_mean(silver.build_silver(edges))
    last = frame.where(F.col("sale_date") == d("2026-01-20")).collect()[0]
    assert last.rolling_7d_rev == D("12.14")
    assert last.calendar_7d_mean == D("8.00")


def test_missing_dates_list_the_gap(edges):
    gaps = reports.missing_sale_dates(gold.build_daily_summary(silver.build_silver(edges)))
    got = sorted((r.sale_date.day, r.prior_date.day) for r in gaps.collect())
    assert got == [(day, 7) for day in range(8, 20)]


def test_latest_days_are_newest_first(edges):
    summary = gold.build_daily_summary(silver.build_silver(edges))
    assert [r.sale_date.day for r in reports.latest_days(summary, 3).collect()] == [20, 7, 6]


def test_bronze_preview_has_lowest_ids_and_total(edges):
    preview = reports.bronze_preview(edges, 2).collect()
    assert [(r.sale_id, r.total_rows) for r in preview] == [(1, 11), (2, 11)]


def test_top_k_keeps_ties(edges):
    board = gold.build_top_products(silver.build_silver(edges))
    assert [r.product for r in reports.top_k(board, 1).collect()] == ["A", "B"]


def test_distributed_rank_equals_the_window_rank(spark, medium_dir):
    from strata.plans import jobs

    totals = gold.product_totals(jobs.feed_silver(spark, medium_dir))
    ties = totals.limit(50).withColumn("total_revenue", F.lit(D("1.00")))
    nulls = totals.limit(3).withColumn("total_revenue", F.lit(None).cast("decimal(18,2)"))
    sample = totals.union(ties).union(nulls)
    by_window = gold.rank_products(sample)
    distributed = gold.distributed_dense_rank(sample, "total_revenue", slices=7)
    key = ["product", "total_revenue", "total_units", "rank"]
    assert sorted(map(tuple, by_window.select(key).collect()), key=repr) == sorted(
        map(tuple, distributed.select(key).collect()), key=repr
    )


def test_row_count_date_range_and_totals(spark, edges):
    rows = silver.build_silver(edges)
    assert reports.row_count(edges).first().rows == 11
    span = reports.date_range(edges).first()
    assert (span.min_date, span.max_date) == (d("2026-01-01"), d("2026-01-20"))
    assert span.date_range == "2026-01-01 → 2026-01-20"
    totals = reports.sales_totals(rows).first()
    assert (totals.rows_enriched, totals.total_revenue, totals.avg_unit_price) == (
        8, D("95.00"), D("8.88")
    )
    empty = reports.sales_totals(rows.limit(0)).first()
    assert (empty.rows_enriched, empty.total_revenue, empty.avg_unit_price) == (0, None, None)
    assert reports.date_range(edges.limit(0)).first().date_range is None


def test_type_format_check_flags_bad_raw_values(spark):
    from strata.operators import quality

    raw = spark.createDataFrame(
        [("2026-02-30", "12"), ("2026-4-1", "x"), ("2026", "3.0"), ("2026-04-01", ""), (None, None)],
        "sale_date string, quantity string",
    )
    report = {
        r.column_name: r.violations
        for r in quality.table_report(
            raw,
            "raw_sales",
            [quality.check_type_format("sale_date", "date"), quality.check_type_format("quantity", "int")],
        ).collect()
    }
    assert report == {"sale_date": 3, "quantity": 2}
