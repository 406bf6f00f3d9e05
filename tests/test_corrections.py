"""Corrected sales count once: in the stream, whatever the order, and when files are backfilled."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import gold, silver, versions
from strata.plans import backfill, pipeline
from strata.schemas import FEED
from strata.sources.tables import TableStore, Update
from strata.streaming import corrections
from strata.streaming.feed_stream import feed_stream
from tests.compare import spark_rows


def built_feed(seed: int) -> list[tuple]:
    """Made-up sales with copies, changed values and dates, missing values and rejected corrections."""
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 5, 8)
    rows = []
    for i in range(150):
        rows.append((
            rng.randrange(60), rng.choice([dt.date(2026, 1, 1 + i % 4), None] if i % 9 == 0 else [dt.date(2026, 1, 1 + i % 4)]),
            f"P{i % 3}", "EMEA", rng.choice([0, 1, 2, 3]), rng.choice([Decimal("1.005"), Decimal("2.500"), Decimal("150000000.000")]),
            i // 10, start + dt.timedelta(hours=i // 10),
        ))
    by_key = {(r[0], r[6]): r for r in rows}  # within a batch, rows of one sale are copies
    rows = list(by_key.values()) + rng.sample(list(by_key.values()), 20)
    # A day of which nothing remains.
    rows += [(900, dt.date(2026, 3, 1), "P1", "EMEA", 1, Decimal("5.000"), 1, start)]
    rows += [(900, dt.date(2026, 1, 1), "P1", "EMEA", 1, Decimal("5.000"), 2, start + dt.timedelta(hours=1))]
    rng.shuffle(rows)
    return rows


def drain(spark, folder, store, checkpoint):
    corrections.start_corrected_sales(feed_stream(spark, folder, 1), store, checkpoint).awaitTermination()


@pytest.mark.parametrize("seed", [1, 2])
def test_stream_equals_batch_in_any_order_and_after_a_stop(spark, scratch_dir, seed, monkeypatch):
    rows = built_feed(seed)
    folder, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/ck"
    monkeypatch.setattr(corrections, "MOST_FOLDERS", 2)
    store = TableStore(spark, f"{scratch_dir}/tables")
    for part in range(3):
        spark.createDataFrame(rows[part::3], FEED).coalesce(1).write.mode("append").parquet(folder)
        if part == 1:
            commit = Update.commit

            def lost(update):
                commit(update)
                raise RuntimeError("stopped after the tables were stored")

            monkeypatch.setattr(Update, "commit", lost)
            with pytest.raises(Exception, match="stopped"):
                drain(spark, folder, store, checkpoint)
            monkeypatch.setattr(Update, "commit", commit)
        drain(spark, folder, store, checkpoint)
        seen = spark.createDataFrame([r for i in range(part + 1) for r in rows[i::3]], FEED)
        expected = versions.current_silver(seen)
        assert spark_rows(corrections.corrected_silver(store)) == spark_rows(expected)
        days = expected.groupBy("sale_date").agg(F.sum("revenue"), F.count("*"))
        assert spark_rows(corrections.corrected_daily(store)) == spark_rows(days)


def test_backfill_equals_a_rebuild_and_changes_nothing_twice(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/tables")
    pipeline.refresh_from_latest_versions(spark.createDataFrame(built_feed(3), FEED), store)
    old = {r.sale_date: r for r in store.scan("gold_daily_summary").collect()}
    landing = f"{scratch_dir}/landing"
    os.makedirs(landing)
    header = "sale_id,sale_date,product,region,quantity,unit_price\n"
    known = store.scan("bronze_sales").first().sale_id
    # Made-up late files: a known sale, a sale in two files, a rejected one, a bad line.
    files = {
        "a.csv": [f"{known},2026-01-02,P9,EMEA,9,9.00", "1001,2026-01-02,P1,EMEA,1,1.00", "1002,2025-12-30,New,APAC,2,3.00"],
        "b.csv": ["1001,2026-01-02,P1,EMEA,4,1.00", "1003,2026-01-02,P1,EMEA,0,1.00", "x,2026-01-02,P1,EMEA,1,1.00"],
    }
    for name, lines in files.items():
        with open(f"{landing}/{name}", "w", encoding="utf-8") as file:
            file.write(header + "\n".join(lines) + "\n")
    before = store.scan("bronze_sales").count()
    report = backfill.backfill_from_files(spark, landing, store).collect()
    assert store.scan("bronze_sales").count() == before + 3
    valid = silver.build_silver(store.scan("bronze_sales"))
    rebuilt = {"silver_sales": valid, "gold_daily_summary": gold.build_daily_summary(valid), "gold_top_products": gold.build_top_products(valid)}
    for table, frame in rebuilt.items():
        assert spark_rows(store.scan(table)) == spark_rows(frame)
    new = {r.sale_date: r for r in store.scan("gold_daily_summary").collect()}
    changed = {day for day in new if new[day] != old.get(day)}
    assert {r.sale_date for r in report} == changed and dt.date(2026, 1, 3) in changed
    first = next(r for r in report if r.sale_date == dt.date(2025, 12, 30))
    assert tuple(first)[1:] == (None, Decimal(6), None, Decimal(6))
    times = store.versions()
    assert backfill.backfill_from_files(spark, landing, store).count() == 0 and store.versions() == times


def test_versions_are_compared_within_the_engine(spark, scratch_dir):
    day, start = dt.date(2026, 1, 1), dt.datetime(2026, 1, 5)

    def sale(sale_id, quantity, hour):
        return (sale_id, day, "P", "EMEA", quantity, Decimal("2.000"), hour, start + dt.timedelta(hours=hour))

    store = TableStore(spark, f"{scratch_dir}/tables")
    for rows in ([sale(1, 1, 5), sale(2, 1, 5)], [sale(1, 9, 4), sale(2, 3, 6), sale(2, 2, 5), sale(3, 4, 1)]):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        query = corrections.start_corrected_sales(feed_stream(spark, f"{scratch_dir}/in"), store, f"{scratch_dir}/ck")
        query.awaitTermination()
        # No state and no Python call per sale: either would take hours on tens of millions of sales.
        assert not any(progress.stateOperators for progress in query.recentProgress)
    changes = store.scan("sale_changes", corrections.CHANGES).select("sale_id", "quantity", "old_revenue")
    assert spark_rows(changes) == spark_rows(spark.createDataFrame([(1, 1, None), (2, 1, None), (2, 3, Decimal(2)), (3, 4, None)], changes.schema))
