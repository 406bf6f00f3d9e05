"""Proposed contract rules equal a brute-force search."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from strata.operators import proposals
from strata.operators.proposals import propose_rules
from strata.schemas import BRONZE_COLUMNS
from strata.sources.feed import read_feed


def expected(rows, columns, numbers, texts, tolerance):
    """The same rules by plain loops over all rows."""
    share, n = Fraction(str(tolerance)), len(rows)
    found = {}
    for c in columns:
        found["not_null", c] = (None, sum(r[c] is None for r in rows))
    for c in numbers:
        found["positive", c] = (None, sum(r[c] is not None and r[c] <= 0 for r in rows))
    for c in texts:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        common = sorted(v for v, k in counts.items() if k > share * n)
        found["enum", c] = (common, sum(counts.values()) - sum(counts[v] for v in common))
    found = {k: v for k, v in found.items() if v[1] <= share * n}
    keys = []
    for size in range(1, len(columns) + 1):
        for group in combinations(columns, size):
            repeated = n - len({tuple(r[c] for c in group) for r in rows})
            if repeated <= share * n:
                keys.append(group)
                found["primary_key", ",".join(group)] = (None, repeated)
        if keys:
            break
    for size in (1, 2):
        for left in combinations(columns, size):
            if any(set(k) <= set(left) for k in keys):
                continue
            for right in set(columns) - set(left):
                if size == 2 and any(("dependency", f"{c}->{right}") in found for c in left):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[c] for c in left)][r[right]] += 1
                repeated = [g for g in groups.values() if sum(g.values()) > 1]
                total, removed = (sum(map(f, repeated)) for f in (lambda g: sum(g.values()), lambda g: sum(g.values()) - max(g.values())))
                if total and removed <= share * total:
                    found["dependency", f"{','.join(left)}->{right}"] = (None, removed)
    return found


def proposed(frame, tolerance):
    rules = propose_rules(frame, "t", tolerance).collect()
    assert len({(r.check_name, r.column_name) for r in rules}) == len(rules)
    return {(r.check_name, r.column_name): (r.allowed, r.violations) for r in rules}


def test_rules_of_a_built_table(spark):
    # Made-up rows: c follows from a but for one row, d from a and b together; nulls on either side differ.
    rows = [(i // 2, i % 7 if i % 11 else None, i % 3 or None, "xyzabcé"[i % 7] if i != 50 else "q", f"{i % 7}{i % 3}", i % 5 - 1) for i in range(100)]
    frame = spark.createDataFrame(rows, "id int, a int, b int, c string, d string, n int")
    plain = [r.asDict() for r in frame.collect()]
    for tolerance in (0.0, 0.03, 0.2):
        got = proposed(frame, tolerance)
        assert got == expected(plain, frame.columns, ["id", "a", "b", "n"], ["c", "d"], tolerance)
    assert any(name == "dependency" for name, _ in got)
    empty = proposed(frame.limit(0), 0.03)
    assert ("primary_key", "id") in empty and not any(name == "dependency" for name, _ in empty)


def test_broken_rules_are_not_counted_to_the_end(spark, monkeypatch):
    # Made-up rows: no key, and no column or pair of columns says anything about another.
    rows = [(i % 40, i // 40 % 40, i * i // 1600 % 40) for i in range(3200)]
    frame = spark.createDataFrame(rows, "i int, value int, pair int")
    counted, in_part = [], proposals._in_part
    monkeypatch.setattr(proposals, "_in_part", lambda part: counted.append(part) or in_part(part))
    plain = [r.asDict() for r in frame.collect()]
    assert proposed(frame, 0.0) == expected(plain, frame.columns, frame.columns, [], 0.0)
    assert counted and proposals.PARTS[-1] not in counted


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_rules_of_the_feed(spark, data_root, folder):
    feed = read_feed(spark, str(data_root / folder)).select(*BRONZE_COLUMNS)
    plain = [r.asDict() for r in feed.collect()]
    assert proposed(feed, 0.03) == expected(plain, feed.columns, ["sale_id", "quantity", "unit_price"], ["product", "region"], 0.03)
