"""Each batch job equals its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from strata.plans import jobs, oracle, pipeline
from strata.schemas import REPORT
from tests.compare import assert_same

def load_report(spark, data_dir):
    """Report of a bronze load that the test feed always fails."""
    with pytest.raises(pipeline.LoadRejected) as rejected:
        jobs.load_bronze(spark, data_dir)
    return spark.createDataFrame(rejected.value.report, REPORT)


def after(build, read):
    """A read job that finds the table which ``build`` stores."""

    def job(spark, data_dir):
        build(spark, data_dir)
        return read(spark, data_dir)

    return job


def store_bronze(spark, data_dir):
    jobs.stored_tables(spark, data_dir).overwrite(jobs.feed_bronze(spark, data_dir), "bronze_sales")


CASES = {
    "silver": (jobs.build_silver, oracle.SILVER_SALES),
    "daily_summary": (jobs.build_daily_summary, oracle.DAILY_SUMMARY),
    "top_products": (jobs.build_top_products, oracle.TOP_PRODUCTS),
    "latest_daily_summary": (after(jobs.build_daily_summary, jobs.latest_daily_summary), oracle.LATEST_DAILY_SUMMARY),
    "leaderboard": (after(jobs.build_top_products, jobs.product_leaderboard), oracle.TOP_PRODUCTS),
    "bronze_preview": (after(store_bronze, jobs.bronze_preview), oracle.BRONZE_PREVIEW),
    "top_k": (jobs.top_k_products, oracle.TOP_K_PRODUCTS),
    "monthly": (jobs.monthly_revenue, oracle.MONTHLY_REVENUE),
    "region_daily": (jobs.region_daily_revenue, oracle.REGION_DAILY_REVENUE),
    "cumulative": (jobs.cumulative_daily_revenue, oracle.CUMULATIVE_DAILY_REVENUE),
    "calendar_rolling": (jobs.calendar_rolling_7d, oracle.CALENDAR_ROLLING_7D),
    "product_daily_rolling": (jobs.product_daily_rolling, oracle.PRODUCT_DAILY_ROLLING),
    "region_product_rank": (jobs.region_product_rank, oracle.REGION_PRODUCT_RANK),
    "revenue_share": (jobs.product_revenue_share, oracle.PRODUCT_REVENUE_SHARE),
    "missing_dates": (jobs.missing_sale_dates, oracle.MISSING_SALE_DATES),
    "split_rejects": (jobs.split_rejects, oracle.SPLIT_REJECTS),
    "load_bronze": (load_report, oracle.LOAD_BRONZE),
    "validate_contract": (jobs.validate_contract, oracle.VALIDATE_CONTRACT),
    "run_metrics": (jobs.run_metrics, oracle.RUN_METRICS),
    "check_volume": (jobs.check_volume, oracle.CHECK_VOLUME),
    "check_rolling_bound": (jobs.check_rolling_bound, oracle.CHECK_ROLLING_BOUND),
    "check_rank_integrity": (jobs.check_rank_integrity, oracle.CHECK_RANK_INTEGRITY),
    "reconcile_counts": (jobs.reconcile_counts, oracle.RECONCILE_COUNTS),
    "reconcile_sums": (jobs.reconcile_sums, oracle.RECONCILE_SUMS),
    "duplicate_keys": (jobs.duplicate_keys, oracle.DUPLICATE_KEYS),
    "region_violations": (jobs.region_violations, oracle.REGION_VIOLATIONS),
    "quality_by_batch": (jobs.quality_by_batch, oracle.QUALITY_BY_BATCH),
    "revenue_mismatches": (jobs.revenue_mismatches, oracle.REVENUE_MISMATCHES),
    "late_arrivals": (jobs.late_arrivals, oracle.LATE_ARRIVALS),
    "batch_row_reconcile": (jobs.batch_row_reconcile, oracle.BATCH_ROW_RECONCILE),
    "rejects_by_batch": (jobs.rejects_by_batch, oracle.REJECTS_BY_BATCH),
    "feed_freshness": (jobs.feed_freshness, oracle.FEED_FRESHNESS),
    "locate_differences": (jobs.locate_differences, oracle.SNAPSHOT_DRIFT),
    "snapshot_drift": (jobs.snapshot_drift, oracle.SNAPSHOT_DRIFT),
    "latest_sale_versions": (jobs.latest_sale_versions, oracle.LATEST_SALE_VERSIONS),
    "region_revenue_share": (jobs.region_revenue_share, oracle.REGION_REVENUE_SHARE),
    "sale_history": (jobs.sale_history, oracle.SALE_HISTORY),
    "merged_silver": (jobs.merge_feed_into_silver, oracle.MERGED_SILVER),
    "sales_cube": (jobs.sales_cube, oracle.SALES_CUBE),
    "late_corrections": (jobs.late_corrections, oracle.LATE_CORRECTIONS),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, medium_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys gives the same answers."""
    odd = str(data_root / "odd")
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
