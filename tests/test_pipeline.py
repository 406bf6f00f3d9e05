"""Loads, refreshes, contract checks and the batch-at-a-time refresh."""

from __future__ import annotations

import datetime as dt
import zlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.contract import Contract
from strata.functions.rules import REJECT_RULES
from strata.operators import gold, quality, silver
from strata.plans import jobs, pipeline
from strata.schemas import BRONZE, FEED, LOAD_BATCHES
from strata.sources.feed import bronze_rows
from strata.sources.tables import TableStore, Update
from tests.compare import spark_rows


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def sales(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


CLEAN = [
    (1, d("2026-01-01"), "A", "EMEA", 1, Decimal("10.00")),
    (2, d("2026-01-02"), "B", "APAC", 2, Decimal("5.00")),
    (3, d("2026-01-02"), "A", "AMER", 0, Decimal("7.00")),
]


def test_contract_reject_rules_match_silver():
    assert Contract.load().layer("silver_sales").rules("reject_row") == list(REJECT_RULES)


def test_silver_inherits_bronze_columns():
    layer = Contract.load().layer("silver_sales")
    assert layer.required == [
        "sale_id", "sale_date", "product", "region", "quantity", "unit_price", "revenue"
    ]


def test_load_bronze_rejects_repeated_ids_and_nulls(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    pipeline.load_bronze(sales(spark, CLEAN), store)
    before = spark_rows(store.scan("bronze_sales"))
    bad = CLEAN + [(1, d("2026-01-03"), "C", "EMEA", 1, Decimal("1.00")),
                   (4, None, "C", "EMEA", 1, Decimal("1.00"))]
    with pytest.raises(pipeline.LoadRejected) as failure:
        pipeline.load_bronze(sales(spark, bad), store)
    report = {(r.check_name, r.column_name): r.violations for r in failure.value.report}
    assert report[("primary_key", "sale_id")] == 1
    assert report[("not_null", "sale_date")] == 1
    assert report[("not_null", "product")] == 0
    assert spark_rows(store.scan("bronze_sales")) == before


def test_full_refresh_is_idempotent_and_replaces_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    written = pipeline.full_refresh(sales(spark, CLEAN), store)
    assert {r.table_name: r.row_count for r in written.collect()} == {
        "bronze_sales": 3, "silver_sales": 2, "gold_daily_summary": 2, "gold_top_products": 2,
    }
    first = {t: spark_rows(store.scan(t)) for t in pipeline.LAYER_ORDER}
    pipeline.full_refresh(sales(spark, CLEAN), store)
    assert {t: spark_rows(store.scan(t)) for t in pipeline.LAYER_ORDER} == first
    pipeline.full_refresh(sales(spark, CLEAN[:1]), store)
    assert store.scan("silver_sales").count() == 1
    assert [r.product for r in store.scan("gold_top_products").collect()] == ["A"]


def test_failed_refresh_leaves_tables_unchanged(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    pipeline.full_refresh(sales(spark, CLEAN), store)
    before = {t: spark_rows(store.scan(t)) for t in pipeline.LAYER_ORDER}
    with pytest.raises(pipeline.LoadRejected):
        pipeline.full_refresh(sales(spark, CLEAN + [CLEAN[0]]), store)
    assert {t: spark_rows(store.scan(t)) for t in pipeline.LAYER_ORDER} == before


@pytest.mark.parametrize("failing", [1, 3, 5])
def test_a_refresh_that_stops_while_writing_changes_nothing(spark, scratch_dir, monkeypatch, failing):
    store = TableStore(spark, scratch_dir)
    pipeline.full_refresh(sales(spark, CLEAN), store)
    before = {t: spark_rows(store.scan(t)) for t in pipeline.LAYER_ORDER}
    times = store.versions()
    writes, write = [], Update.write

    def stopping(update, frame, table):
        writes.append(table)
        if len(writes) == failing:
            frame = frame.withColumn("late", F.raise_error(F.lit("disk full")))
        write(update, frame, table)

    monkeypatch.setattr(Update, "write", stopping)
    with pytest.raises(Exception, match="disk full"):
        pipeline.full_refresh(sales(spark, CLEAN[:1]), store)
    assert len(writes) == failing and store.versions() == times
    assert {t: spark_rows(store.scan(t)) for t in pipeline.LAYER_ORDER} == before
    monkeypatch.undo()
    pipeline.full_refresh(sales(spark, CLEAN[:1]), store)
    assert store.scan("silver_sales").count() == 1


def test_appended_rows_join_a_table_when_the_update_ends(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.overwrite(sales(spark, CLEAN), "bronze_sales")
    reader = store.scan("bronze_sales")
    with store.update() as update:
        update.append(sales(spark, CLEAN[:1]), "bronze_sales")
        update.append(sales(spark, CLEAN[:1]), "bronze_sales")
        assert store.scan("bronze_sales").count() == len(CLEAN)
        assert update.scan("bronze_sales").count() == len(CLEAN) + 2
    assert store.scan("bronze_sales").count() == len(CLEAN) + 2
    assert reader.count() == len(CLEAN)


def test_run_metrics_describe_the_run(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    figures = pipeline.write_layers(sales(spark, CLEAN), store)
    metrics = store.scan("run_metrics", pipeline.RUN_METRICS).first()
    assert metrics == figures.metrics
    assert metrics.rows_loaded == 3 and metrics.rows_enriched == 2
    assert metrics.date_range == "2026-01-01 → 2026-01-02"
    assert metrics.total_revenue == Decimal("20.00")
    assert metrics.avg_unit_price == Decimal("7.50")
    assert (metrics.days_covered, metrics.product_count) == (2, 2)


def test_run_metrics_with_no_silver_rows(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    metrics = pipeline.write_layers(sales(spark, CLEAN[2:]), store).metrics
    assert metrics.rows_enriched == 0
    assert metrics.total_revenue is None and metrics.avg_unit_price is None
    assert store.scan_or_empty("gold_daily_summary").count() == 0


def test_missing_table_reads_as_empty(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.scan_or_empty("gold_top_products").count() == 0
    store.ensure("gold_top_products")
    assert store.exists("gold_top_products")


def test_contract_checks_pass_and_fail(spark):
    contract = Contract.load()
    good = silver.build_silver(sales(spark, CLEAN))
    report = quality.layer_report(good, contract.layer("silver_sales"))
    assert all(r.passed for r in report.collect())
    broken = good.union(good.limit(1)).withColumn(
        "revenue", F.when(F.col("sale_id") == 2, F.lit(Decimal("9.99"))).otherwise(F.col("revenue"))
    ).withColumn("region", F.lit("LATAM"))
    failed = {
        (r.check_name, r.column_name): r.violations
        for r in quality.layer_report(broken, contract.layer("silver_sales")).collect()
        if not r.passed
    }
    assert failed == {("primary_key", "sale_id"): 1, ("enum", "region"): 3, ("derivation", "revenue"): 1}


def test_freshness_check(spark):
    contract = Contract.load()
    frame = silver.build_silver(sales(spark, CLEAN[:1])).withColumn(
        "written_at", F.lit(dt.datetime(2026, 1, 1, 10, 0))
    )
    layer = contract.layer("silver_sales")
    fresh = quality.layer_report(frame, layer, as_of=F.lit(dt.datetime(2026, 1, 1, 11, 30)))
    stale = quality.layer_report(frame, layer, as_of=F.lit(dt.datetime(2026, 1, 1, 11, 31)))

    def freshness(report):
        return [r.violations for r in report.collect() if r.check_name == "freshness"][0]

    assert (freshness(fresh), freshness(stale)) == (0, 1)


def test_rank_integrity_and_rolling_bound(spark):
    rows = silver.build_silver(sales(spark, CLEAN))
    assert quality.check_rank_integrity(gold.build_top_products(rows)).first().passed
    assert quality.check_rolling_bound(gold.build_daily_summary(rows)).first().passed
    gap = spark.createDataFrame([("x", Decimal(1), 1, 1), ("y", Decimal(0), 1, 3)],
                                "product string, total_revenue decimal(18,2), total_units long, rank int")
    assert not quality.check_rank_integrity(gap).first().passed
    empty = quality.check_rank_integrity(gap.limit(0)).first()
    assert empty.passed and empty.products == 0


def _feed(spark):
    t = dt.datetime(2026, 1, 1, 12, 0)
    rows = [
        (1, d("2026-01-01"), "A", "EMEA", 1, Decimal("10.000"), 20, t),
        (2, d("2026-01-01"), "B", "EMEA", 2, Decimal("1.005"), 20, t),
        (3, d("2026-01-02"), "A", "EMEA", 1, Decimal("3.000"), 10, t),
        (3, d("2026-01-02"), "A", "EMEA", 1, Decimal("3.000"), 10, t),
        (4, d("2026-01-03"), "C", "EMEA", 0, Decimal("3.000"), 30, t),
        (5, d("2026-01-05"), "C", "EMEA", 4, Decimal("2.500"), 99, t),
    ]
    batches = [
        (10, "web_shop", "a.csv", dt.datetime(2026, 1, 1), None, "failed", 2),
        (20, "web_shop", "b.csv", dt.datetime(2026, 1, 2), dt.datetime(2026, 1, 2), "succeeded", 2),
        (30, "store_pos", "c.csv", dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 3), "succeeded", 1),
    ]
    return spark.createDataFrame(rows, FEED), spark.createDataFrame(batches, LOAD_BATCHES)


def test_standalone_key_and_freshness_checks(spark):
    rows = sales(spark, CLEAN + [CLEAN[0], CLEAN[0]])
    assert [(r.sale_id, r.rows) for r in quality.keys_seen_twice(rows, ["sale_id"]).collect()] == [(1, 3)]
    report = quality.check_primary_key(rows, ["sale_id"], "bronze_sales").first()
    assert (report.check_name, report.violations, report.passed) == ("primary_key", 1, False)
    stamped = rows.withColumn("loaded_at", F.lit(dt.datetime(2026, 1, 1, 0, 0)))
    fresh = quality.check_freshness(
        stamped, "loaded_at", 60, F.lit(dt.datetime(2026, 1, 1, 1, 0)), "bronze_sales"
    ).first()
    assert (fresh.check_name, fresh.violations) == ("freshness", 0)


def test_json_export_round_trips(spark, medium_dir):
    import json

    from strata.plans import jobs

    summary = {r.sale_date: r for r in jobs.feed_daily_summary(spark, medium_dir).collect()}
    records = jobs.export_json_records(spark, medium_dir).collect()
    assert len(records) == len(summary)
    for record in records:
        parsed = json.loads(record.record, parse_float=Decimal)
        assert set(parsed) == {"sale_date", "daily_revenue", "rolling_7d_rev"}
        row = summary[record.sale_date]
        assert parsed["sale_date"] == row.sale_date.isoformat()
        assert parsed["daily_revenue"] == row.daily_revenue
        assert parsed["rolling_7d_rev"] == row.rolling_7d_rev


def test_contract_reject_rules_split_like_silver(spark, medium_dir):
    from strata.plans import jobs

    bronze = jobs.feed_bronze(spark, medium_dir)
    rules = Contract.load().layer("silver_sales").rules("reject_row")
    kept, rejected = quality.apply_reject_rules(bronze, rules)
    assert spark_rows(kept) == spark_rows(silver.filter_valid_sales(bronze))
    assert spark_rows(rejected) == spark_rows(silver.rejected_rows(bronze))


def test_feed_freshness_edges(spark):
    from strata.operators import profiling

    # Made-up manifest rows covering status spellings and a future finish.
    batches = spark.createDataFrame(
        [
            (1, "web_shop", "a", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 10, 0), " SUCCEEDED ", 1),
            (2, "web_shop", "b", dt.datetime(2026, 1, 1), None, "succeeded", 1),
            (3, "store_pos", "c", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 9, 0), "failed", 1),
            (4, "partner_edi", "d", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 11, 0, 30), "succeeded", 1),
        ],
        LOAD_BATCHES,
    )
    as_of = F.lit(dt.datetime(2026, 1, 1, 11, 0))
    got = {r.feed: (r.minutes_stale, r.passed) for r in profiling.feed_freshness(batches, as_of).collect()}
    assert got == {"web_shop": (60, True), "store_pos": (None, False), "partner_edi": (-1, True)}


def test_lateness_bucket_boundaries(spark):
    from strata.operators import profiling

    day = dt.datetime(2026, 1, 1)
    cases = [
        (dt.date(2026, 1, 1), day - dt.timedelta(microseconds=1), "early"),
        (dt.date(2026, 1, 1), day, "0-1d"),
        (dt.date(2026, 1, 1), day + dt.timedelta(days=1), "1-2d"),
        (dt.date(2026, 1, 1), day + dt.timedelta(days=2), "2-7d"),
        (dt.date(2026, 1, 1), day + dt.timedelta(days=7), "7-30d"),
        (dt.date(2026, 1, 1), day + dt.timedelta(days=30), "30d+"),
        (None, day, "no_date"),
    ]
    frame = spark.createDataFrame(
        [(d, t) for d, t, _ in cases], "sale_date date, loaded_at timestamp"
    )
    got = [r.bucket for r in frame.select(
        profiling.lateness_bucket(F.col("sale_date"), F.col("loaded_at")).alias("bucket")
    ).collect()]
    assert got == [bucket for _, _, bucket in cases]


def test_reconciliations_on_built_rows(spark):
    rows = CLEAN + [(9, d("2026-01-03"), None, "EMEA", 1, Decimal("2.50"))]
    bronze = sales(spark, rows)
    kept = silver.build_silver(bronze)
    sums = quality.reconcile_sums(kept, gold.build_top_products(kept)).first()
    assert (sums.silver_revenue, sums.leaderboard_revenue, sums.difference, sums.passed) == (
        Decimal("22.50"), Decimal("20.00"), Decimal("2.50"), False
    )
    counts = quality.reconcile_counts(bronze, *silver.split_rejects(bronze)).first()
    assert (counts.bronze_rows, counts.silver_rows, counts.rejected_rows) == (4, 3, 1)
    assert counts.passed and not counts.no_rejects
    volume = {
        r.table_name: (r.row_count, r.passed)
        for r in quality.check_volume(
            {"bronze_sales": bronze, "silver_sales": kept},
            at_least={"bronze_sales": 1, "silver_sales": 1},
            at_most={"bronze_sales": 3},
        ).collect()
    }
    assert volume == {"bronze_sales": (4, False), "silver_sales": (3, True)}


def test_batch_quality_and_duplicate_keys_on_built_rows(spark):
    from strata.operators import profiling

    t = dt.datetime(2026, 1, 2)
    # Made-up feed rows: a copy within batch 1, a changed re-send in batch 2,
    # a null price, a sub-cent price, an empty name and an odd region.
    rows = [
        (1, d("2026-01-01"), "A", "EMEA", 1, Decimal("1.000"), 1, t),
        (1, d("2026-01-01"), "A", "EMEA", 1, Decimal("1.000"), 1, t),
        (1, d("2026-01-01"), "A", "EMEA", 2, Decimal("1.000"), 2, t),
        (2, d("2026-01-01"), "", "emea", 0, None, 1, t),
        (3, d("2026-01-01"), "B", "APAC", 1, Decimal("0.005"), 2, t),
    ]
    feed = spark.createDataFrame(rows, FEED)
    got = {r.batch_id: r.asDict() for r in profiling.quality_by_batch(feed).collect()}
    assert got[1] == {"batch_id": 1, "rows": 3, "null_rows": 1, "bad_region": 1, "bad_quantity": 1,
                      "bad_price": 0, "sub_cent": 0, "empty_product": 1, "repeated_ids": 1}
    assert got[2] == {"batch_id": 2, "rows": 2, "null_rows": 0, "bad_region": 0, "bad_quantity": 0,
                      "bad_price": 1, "sub_cent": 1, "empty_product": 0, "repeated_ids": 1}
    keys = {r.sale_id: (r.row_count, r.distinct_rows, r.batch_count)
            for r in profiling.duplicate_keys(feed).collect()}
    assert keys == {1: (3, 2, 2)}


def test_a_price_that_does_not_fit_stops_the_job_before_a_table_is_replaced(spark, scratch_dir):
    # A made-up sale at a price beyond decimal(10,2), and its corrected form.
    row = (1, dt.date(2026, 1, 1), "Desk", "EMEA", 1, Decimal("150000000.000"), 10, dt.datetime(2026, 1, 1))
    small = (*row[:5], Decimal("15.005"), *row[6:])
    folders = []
    for name, value in (("wide", row), ("small", small)):
        folders.append(f"{scratch_dir}/{name}")
        spark.createDataFrame([value], FEED).write.parquet(f"{folders[-1]}/sale_records.parquet")
    with pytest.raises(ValueError, match="do not fit"):
        jobs.build_silver(spark, folders[0])
    with pytest.raises(Exception, match="does not fit"):
        jobs.feed_silver(spark, folders[0]).collect()
    assert jobs.build_silver(spark, folders[1]).first().unit_price == Decimal("15.01")


def test_refresh_from_latest_versions(spark, scratch_dir):
    t = dt.datetime(2026, 1, 2)
    day = dt.date(2026, 1, 1)
    # Made-up feed: a corrected sale, a correction that lost its region, a price too large.
    rows = [
        (1, day, "Desk", "EMEA", 1, Decimal("10.000"), 1, t),
        (1, day, "Desk", "EMEA", 3, Decimal("10.000"), 2, t),
        (2, day, "Lamp", "APAC", 1, Decimal("5.000"), 1, t),
        (2, day, "Lamp", None, 1, Decimal("5.000"), 2, t + dt.timedelta(days=1)),
        (3, day, "Lamp", "APAC", 1, Decimal("150000000.000"), 1, t),
        (4, day, "Lamp", "APAC", 0, Decimal("5.000"), 1, t),
    ]
    store = TableStore(spark, scratch_dir)
    for _ in range(2):
        written = pipeline.refresh_from_latest_versions(spark.createDataFrame(rows, FEED), store)
        assert {r.table_name: (r.row_count, r.revenue) for r in written.collect()} == {
            "bronze_sales": (2, None), "silver_sales": (1, Decimal(30)), "gold_daily_summary": (1, Decimal(30)),
            "gold_top_products": (1, Decimal(30)), "quarantine": (2, None),
        }
    assert set(store.versions()) == {*pipeline.LAYER_ORDER, "quarantine", "run_metrics"}


def test_batch_checksums_equal_zlib(spark, small_dir):
    got = {r.batch_id: r for r in jobs.reconcile_batch_checksums(spark, small_dir).collect()}
    want = {}
    for r in spark.read.parquet(f"{small_dir}/sale_records.parquet").collect():
        text = "|".join("\\N" if v is None else str(v) for v in r[:6])
        want[r.batch_id] = want.get(r.batch_id, 0) + zlib.crc32(text.encode())
    declared = {r.batch_id: r.checksum for r in spark.read.parquet(f"{small_dir}/batch_checksums.parquet").collect()}
    assert set(got) == set(want) | set(declared)
    for batch, r in got.items():
        assert r.actual_checksum == want.get(batch, 0) and r.declared_checksum == declared.get(batch)
        assert r.matches == (declared.get(batch) == want.get(batch, 0))
