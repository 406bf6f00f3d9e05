"""Comparing stored tables by checksums: planted changes are found, and little else is read."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from strata.plans import differences
from strata.schemas import SILVER
from strata.sources.tables import TableStore
from tests.test_plans import plan_text

FAR = 1 << 40


def sale(key, quantity=1):
    return key, date(2026, 1, 2), "Lamp", "EMEA", quantity, Decimal("2.00"), Decimal(2 * quantity)


def stored(spark, folder, old, new):
    store = TableStore(spark, folder)
    with store.update() as update:
        for table, rows in (("old", old), ("new", new)):
            differences.write_with_checksums(update, spark.createDataFrame(rows, SILVER), table)
    return store


def changes(store, **options):
    return {(r.sale_id, r.change) for r in differences.locate_differences(store, "old", "new", **options).collect()}


def test_finds_planted_changes_and_reads_only_their_ranges(spark, scratch_dir):
    old = [sale(k) for k in range(20_000)] + [sale(-5), sale(FAR), sale(FAR)]
    new = [sale(k, 2 if k == 7000 else 1) for k in range(20_000) if k != 15_000] + [sale(-5), sale(FAR), sale(FAR + 9)]
    store = stored(spark, scratch_dir, old, new)
    want = {(7000, "changed"), (15_000, "removed"), (FAR + 9, "added")}
    assert changes(store) == want
    trees = tuple(store.scan(f"{t}_checksums", differences.CHECKSUMS) for t in ("old", "new"))
    assert differences.differing_ranges(trees) == [(6144, 7167), (14_336, 15_359), (FAR, FAR + 1023)]
    plan = plan_text(differences.locate_differences(store, "old", "new"))
    assert "GreaterThanOrEqual(sale_id,6144)" in plan
    # With room for two ranges only, wider ones are read; the result stays.
    assert changes(store, limit=2) == want
    assert len(differences.differing_ranges(trees, limit=2)) <= 2


def test_equal_missing_and_unusual_keys(spark, scratch_dir):
    edges = [sale(None), sale(0), sale(-(1 << 63)), sale((1 << 63) - 1)]
    same = stored(spark, f"{scratch_dir}/same", edges, edges[::-1])
    assert changes(same) == set()
    assert changes(stored(spark, f"{scratch_dir}/copies", edges, edges * 2)) == set()
    got = changes(stored(spark, f"{scratch_dir}/edges", edges, [sale(None, 3)]))
    assert got == {(None, "changed"), (0, "removed"), (-(1 << 63), "removed"), ((1 << 63) - 1, "removed")}
    assert changes(stored(spark, f"{scratch_dir}/empty", [], [])) == set()
    assert changes(stored(spark, f"{scratch_dir}/new", [], edges[1:2])) == {(0, "added")}
