"""Closed months keep their figures; withdrawn batches leave no trace."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import versions
from strata.plans import closing, pipeline, withdrawal
from strata.schemas import FEED
from strata.sources.tables import TableStore, Update
from tests.compare import spark_rows


def built_feed(seed: int, days: int = 150) -> list[tuple]:
    """Made-up deliveries in load order: copies, corrections, late, incomplete and rejected sales."""
    rng = random.Random(seed)
    rows = []
    for batch in range(days):
        loaded = dt.datetime(2026, 1, 2) + dt.timedelta(days=batch)
        for sale in rng.sample(range(120), 3):
            day = loaded.date() - dt.timedelta(days=rng.choice([0, 1, 3, 20, 60, -2]))
            price = rng.choice([Decimal("1.005"), Decimal("2.500"), Decimal("-1.000"), Decimal("150000000.000")])
            row = (sale, rng.choice([day, day, day, None]), f"P{sale % 4}", "EMEA", rng.choice([0, 1, 2]), price, batch, loaded)
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def posted(rows, grace: int = 5):
    """Postings by replaying the deliveries one by one."""
    booked, sums = {}, defaultdict(Decimal)
    for sale, day, _, _, quantity, price, _, loaded in rows:
        cents = price.quantize(Decimal("0.01"), ROUND_HALF_UP)
        valid = day and quantity > 0 and 0 < cents < 10**8
        new = (day.replace(day=1), quantity * cents) if valid else None
        for booking, sign in ((booked.get(sale), -1), (new, 1)):
            if booking:
                month = booking[0]
                while True:
                    following = (month + dt.timedelta(days=32)).replace(day=1)
                    if loaded < dt.datetime.combine(following, dt.time()) + dt.timedelta(days=grace):
                        break
                    month = following
                sums[month, booking[0]] += sign * booking[1]
        booked[sale] = new
    return {k: v for k, v in sums.items() if v}


def as_dict(frame):
    return {(r.posting_month, r.sale_month): r.amount for r in frame.collect()}


def test_postings_equal_a_replay_and_add_up_to_silver(spark, scratch_dir):
    rows = built_feed(1)
    feed = spark.createDataFrame(rows, FEED)
    got = as_dict(closing.close_months(feed, TableStore(spark, scratch_dir)))
    assert got == posted(rows) and any(a != b for a, b in got)
    months = defaultdict(Decimal)
    for (_, month), amount in got.items():
        months[month] += amount
    silver = versions.current_silver(feed).groupBy(F.trunc("sale_date", "month").alias("m")).agg(F.sum("revenue").alias("r"))
    assert {m: a for m, a in months.items() if a} == {r.m: r.r for r in silver.collect()}


def test_later_runs_only_add_postings(spark, scratch_dir):
    rows, store = built_feed(2), TableStore(spark, scratch_dir)
    for end in (180, 180, len(rows)):
        feed = spark.createDataFrame(rows[:end], FEED)
        got = as_dict(closing.close_months(feed, store))
        assert got == posted(rows[:end])
    # A delivery that turns up only now, though it claims to have arrived in January.
    late = (999, dt.date(2026, 1, 3), "P1", "EMEA", 1, Decimal("7.000"), 999, dt.datetime(2026, 1, 4))
    january = (dt.date(2026, 1, 1), dt.date(2026, 1, 1))
    for _ in range(2):
        after = as_dict(closing.close_months(spark.createDataFrame([*rows, late], FEED), store))
        changed = {k for k in got.keys() | after.keys() if got.get(k) != after.get(k)}
        assert len(changed) == 1 and january not in changed and sum(after.values()) == sum(got.values()) + 7
    assert closing.close_months(spark.createDataFrame([], FEED), TableStore(spark, scratch_dir + "/empty")).count() == 0


TABLES = ("bronze_sales", "silver_sales", "gold_daily_summary", "gold_top_products")


def contents(store):
    return {t: spark_rows(store.scan(t)) for t in TABLES} | {"quarantine": spark_rows(store.scan("quarantine", FEED))}


def test_withdrawn_batches_leave_no_trace(spark, scratch_dir, monkeypatch):
    rows = built_feed(3)
    feed = spark.createDataFrame(rows, FEED)
    store, other = TableStore(spark, scratch_dir + "/a"), TableStore(spark, scratch_dir + "/b")
    pipeline.refresh_from_latest_versions(feed, store)
    gone = list(range(5, 150, 4))
    pipeline.refresh_from_latest_versions(feed.where(~F.col("batch_id").isin(gone)), other)
    before = contents(store)

    def ids(batches):
        return spark.createDataFrame([(b,) for b in batches], "batch_id long")

    write = Update.write

    def stop(self, frame, table):
        if table == "gold_top_products":
            raise RuntimeError("stopped halfway")
        write(self, frame, table)

    with monkeypatch.context() as patch:
        patch.setattr(Update, "write", stop)
        with pytest.raises(RuntimeError, match="stopped halfway"):
            withdrawal.withdraw_batches(feed, ids(gone), store)
    assert contents(store) == before

    withdrawal.withdraw_batches(feed, ids(gone[::2]), store)
    middle = {r.sale_date: r for r in store.scan("gold_daily_summary").collect()}
    report = {r.sale_date: r for r in withdrawal.withdraw_batches(feed, ids([*gone, 10_000]), store).collect()}
    after = contents(store)
    assert after == contents(other) and after != before
    now = {r.sale_date: r for r in store.scan("gold_daily_summary").collect()}
    assert set(report) == {d for d in middle.keys() | now.keys() if middle.get(d) != now.get(d)}
    for day, r in report.items():
        old, new = middle.get(day), now.get(day)
        assert (r.old_revenue, r.old_rolling) == ((old.daily_revenue, old.rolling_7d_rev) if old else (None, None))
        assert (r.new_revenue, r.new_rolling) == ((new.daily_revenue, new.rolling_7d_rev) if new else (None, None))
    assert any(r.new_revenue is None for r in report.values())

    versions_now = store.versions()
    assert withdrawal.withdraw_batches(feed, ids(gone), store).count() == 0 and store.versions() == versions_now
    assert withdrawal.delivered(feed, store).where(F.col("batch_id").isin(gone)).count() == 0
