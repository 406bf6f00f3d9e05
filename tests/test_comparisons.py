"""Nowcast, drift and misspelt names against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import drift, misspellings, nowcast, versions
from strata.plans import jobs
from strata.schemas import FEED, LOAD_BATCHES
from strata.sources.feed import read_feed


def monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def expected_by_hand(feed, as_of):
    start = dt.datetime.combine(as_of, dt.time())
    rows = defaultdict(list)
    for r in feed.collect():
        if r.loaded_at < start:
            rows[r.sale_id].append(r)
    current = {r.sale_id: r for r in versions.current_silver(feed.where(F.col("loaded_at") < F.lit(start))).collect()}
    weeks = defaultdict(lambda: [0, Decimal(0), defaultdict(int)])
    for key, sale in current.items():
        if sale.sale_date < as_of:
            week = monday(sale.sale_date)
            first = monday(min(r.loaded_at for r in rows[key]).date())
            entry = weeks[week]
            entry[0] += 1
            entry[1] += sale.revenue
            entry[2][max(0, (first - week).days // 7)] += 1
    ago = {week: (as_of - week).days // 7 - 1 for week in weeks}

    def upto(a, age):
        return sum(n for w, entry in weeks.items() if ago[w] >= a + 1 for at, n in entry[2].items() if at <= age)

    result = {}
    for week, (sales, revenue, _) in weeks.items():
        factor = 1.0
        for a in range(ago[week], max(ago.values()) + 1):
            factor *= upto(a, a + 1) / upto(a, a) if upto(a, a) else 1
        result[week] = (sales, revenue, pytest.approx(float(revenue) * factor))
    return result


def test_nowcast_equals_the_definition(spark, small_dir):
    feed = read_feed(spark, small_dir)
    as_of = nowcast.last_monday(feed)
    newest = feed.agg(F.max("sale_date"), F.max("loaded_at")).first()
    assert as_of.weekday() == 0 and 0 <= (min(newest[0], newest[1].date()) - as_of).days < 7
    for moment in (None, as_of - dt.timedelta(weeks=20)):
        got = {r.week: tuple(r)[1:] for r in nowcast.revenue_nowcast(feed, moment).collect()}
        assert got == expected_by_hand(feed, moment or as_of)
        oldest = got[min(got)]
        assert oldest[2] == float(oldest[1])
    assert nowcast.revenue_nowcast(feed.limit(0)).count() == 0


def test_nowcast_is_nearer_to_the_final_count_than_the_raw_figure(spark, medium_dir):
    """Prices vary too much to judge revenue, so each sale counts as one unit at price one."""
    feed = read_feed(spark, medium_dir).withColumns({"quantity": F.lit(1), "unit_price": F.lit(1).cast("decimal(12,3)")})
    final = {r.week: r.sales for r in nowcast.revenue_nowcast(feed).collect()}
    raw = better = 0.0
    for back in range(30, 60, 3):
        as_of = nowcast.last_monday(feed) - dt.timedelta(weeks=back)
        recent = [r for r in nowcast.revenue_nowcast(feed, as_of).collect() if (as_of - r.week).days <= 21]
        raw += sum(abs(final[r.week] - r.sales) for r in recent)
        better += sum(abs(final[r.week] - r.expected_revenue) for r in recent)
    assert better < 0.7 * raw


def test_drift_finds_a_shift_and_equals_the_definition(spark):
    rng = random.Random(5)
    t = dt.datetime(2026, 1, 1)
    rows, batches = [], []
    for batch in range(1, 25):
        batches.append((batch, "ab"[batch % 2], "p", t + dt.timedelta(hours=batch // 3), None, "succeeded", None))
        factor = 100 if batch == 20 else 1
        for i in range(0 if batch == 9 else rng.choice([40, 150])):
            price = None if i % 17 == 0 else Decimal(rng.randrange(100, 900) * factor) / 100
            rows.append((i, t.date(), "P", "EMEA", rng.randrange(5), price, batch, t))
    rows.append((1, None, None, None, None, Decimal(5), 77, t))  # a batch that is not listed
    feed, listed = spark.createDataFrame(rows, FEED), spark.createDataFrame(batches, LOAD_BATCHES)
    got = {(r.batch_id, r.column_name): r for r in drift.batch_drift(feed, listed).collect()}
    values = defaultdict(list)
    for r in rows:
        for name, value in (("quantity", r[4]), ("unit_price", r[5])):
            if value is not None:
                values[r[6], name].append(value)
    assert set(got) == {key for key in values if key[0] != 77}
    for (batch, name), r in got.items():
        earlier = [b[0] for b in batches if b[1] == "ab"[batch % 2] and (b[3], b[0]) < (batches[batch - 1][3], batch) and (b[0], name) in values]
        assert r.previous_batch_id == (earlier[-1] if earlier else None)
        if not earlier:
            assert r.distance is None and r.drifted is False
            continue
        now, then = values[batch, name], values[earlier[-1], name]
        gaps = [abs(sum(v <= x for v in now) / len(now) - sum(v <= x for v in then) / len(then)) for x in now + then]
        assert r.distance == pytest.approx(max(gaps))
    assert {key for key, r in got.items() if r.drifted} == {(20, "unit_price"), (22, "unit_price")}


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_names_equal_all_pairs(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(160)}
    names |= {"desk lamp", "desk lmap", "dsk lamp", "esk lam", "x" * 3000, "x" * 1000 + "y" + "x" * 2001}
    counts = {name: rng.randint(1, 4) for name in names}
    want = set()
    for a in names:
        for b in names:
            if (counts[a], [-ord(c) for c in a] + [1]) < (counts[b], [-ord(c) for c in b] + [1]) and abs(len(a) - len(b)) <= 2:
                apart = distance(a, b) if len(a) < 99 else 2
                if apart <= 2:
                    want.add((a, b, apart, counts[a], counts[b]))
    frame = spark.createDataFrame(list(counts.items()), "name string, rows long")
    got = [tuple(r) for r in misspellings.misspelt_names(frame).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_misspelt_products_use_normal_forms(spark, small_dir):
    rows = jobs.misspelt_products(spark, small_dir).collect()
    assert all(r.name == r.name.casefold() and r.name_rows <= r.likely_rows and r.distance in (1, 2) for r in rows)
