"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans import jobs
from strata.sources.feed import bronze_rows


def plan_text(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_silver_filters_are_pushed_to_the_scan(spark, small_dir):
    plan = plan_text(jobs.feed_silver(spark, small_dir))
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "GreaterThan(quantity,0)" in pushed
    assert "GreaterThanOrEqual(unit_pri" in pushed
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_daily_summary_reads_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.feed_daily_summary(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<sale_date:date,quantity:int,unit_price:decimal(12,3)>" in scan
    assert "HashAggregate" in plan and "Window" in plan


def test_latest_days_is_a_top_n(spark, small_dir):
    from strata.operators import reports

    plan = plan_text(reports.latest_days(jobs.feed_daily_summary(spark, small_dir), 30))
    assert "TakeOrderedAndProject" in plan


def test_bronze_preview_uses_a_scalar_subquery_not_a_join(spark, small_dir):
    plan = plan_text(jobs.bronze_preview(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_quality_report_shuffles_once_by_key(spark, small_dir):
    from strata.plans import pipeline

    plan = plan_text(pipeline.bronze_load_report(jobs.feed_bronze(spark, small_dir)))
    assert plan.count("Exchange hashpartitioning(sale_id") == 1
    # Beside the key and its count, nothing is shuffled by key.
    keyed = plan[plan.index("Exchange hashpartitioning(sale_id") :].splitlines()[1]
    assert "keys=[sale_id" in keyed and keyed.count("partial_") == 1


def _partial_before_exchange(plan: str) -> bool:
    """Every hash exchange sits above a partial (map-side) aggregate."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1:i + 3])
            if "partial_" not in below and "HashAggregate" not in below:
                return False
    return True


def test_hot_keys_are_combined_before_shuffles(spark, small_dir):
    from strata.operators import profiling
    from strata.plans import pipeline

    feed = jobs.read_feed(spark, small_dir)
    # A made-up hot key: one sale id repeated across a third of the rows.
    hot = feed.withColumn("sale_id", F.when(F.col("sale_id") % 3 == 0, 1).otherwise(F.col("sale_id")))
    for frame in (
        pipeline.bronze_load_report(jobs.feed_bronze(spark, small_dir)),
        profiling.duplicate_keys(hot),
        profiling.quality_by_batch(hot),
    ):
        assert _partial_before_exchange(plan_text(frame))
    report = {r.check_name + r.column_name: r.violations
              for r in pipeline.bronze_load_report(bronze_rows(hot)).collect()}
    assert report["primary_keysale_id"] >= 1
    rows = profiling.duplicate_keys(hot).where("sale_id = 1").first()
    assert rows.row_count == hot.where("sale_id = 1").count()


def test_shared_folder_comes_from_the_session(spark):
    from strata.session import job_root, shared_dir

    assert shared_dir(spark) == spark.conf.get("strata.storage.dir").rstrip("/")
    first = job_root(spark, "build_silver", "/data/a")
    assert first == job_root(spark, "build_silver", "/data/a")
    assert first != job_root(spark, "build_silver", "/data/b")
    assert first.startswith(shared_dir(spark))
