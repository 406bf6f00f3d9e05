"""Lasting changes of a product's revenue level."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from strata.operators.breaks import cut_levels, revenue_breaks
from strata.schemas import SILVER

MONDAY = dt.date(2026, 1, 5)


def cost(levels, cuts):
    n = len(levels)
    v = np.mean(np.diff(levels) ** 2) / 2
    spans = zip([0, *cuts], [*cuts, n], strict=True)
    return sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() for a, b in spans) + 4 * math.log(n) * v * len(cuts)


def test_cuts_are_the_cheapest_of_all_divisions():
    rng = np.random.default_rng(5)
    found = 0
    for trial in range(60):
        n = int(rng.integers(1, 19))
        levels = np.repeat(rng.choice([0.0, 5.0, 9.0], 5), 4)[:n] + rng.normal(0, [0.0, 0.1, 1.0][trial % 3], n)
        divisions = [c for k in range(4) for c in combinations(range(4, n - 3), k) if all(b - a >= 4 for a, b in zip(c, c[1:], strict=False))]
        got = cut_levels(levels)
        assert tuple(got) in divisions
        if n > 1:
            lowest = min(cost(levels, c) for c in divisions)
            assert cost(levels, got) == pytest.approx(lowest, abs=1e-9)
            assert len(got) == min(len(c) for c in divisions if cost(levels, c) <= lowest + 1e-9)
        found += len(got)
    assert found > 20


def test_planted_level_is_found_and_a_peak_is_not(spark):
    rows = []
    for week in range(40):
        for product, price in (("Desk", 100 if week < 24 else 1000), ("Rug", 5000 if week == 11 else 50), ("Vase", 70)):
            if product == "Vase" and week % 3:
                continue  # sold too rarely to be judged
            price = Decimal(price + week % 3)
            rows.append((len(rows), MONDAY + dt.timedelta(days=7 * week + week % 7), product, "EMEA", 1, price, price))
    silver = spark.createDataFrame(rows, SILVER)
    (only,) = revenue_breaks(silver).collect()
    assert (only["product"], only.week) == ("Desk", MONDAY + dt.timedelta(weeks=24))
    assert only.typical_before == pytest.approx(101, abs=1) and only.typical_after == pytest.approx(1001, abs=1)
    assert revenue_breaks(silver.limit(0)).count() == 0
