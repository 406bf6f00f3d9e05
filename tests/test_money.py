"""Exact half-up means in cents, against a brute-force Decimal computation."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.money import mean_half_up


def brute_force_mean(values: list[Decimal]) -> Decimal:
    with localcontext() as context:
        context.prec = 80
        exact = sum(values, Decimal(0)) / len(values)
        return exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_double_rounding_trap(spark):
    """10,000 values of 1.01 and 10,001 of 1.00 average 1.00499..., which rounds to 1.00."""
    frame = spark.createDataFrame(
        [(Decimal("1.01"),)] * 10_000 + [(Decimal("1.00"),)] * 10_001, "v decimal(18,2)"
    )
    result = frame.agg(mean_half_up(F.sum("v"), F.count("v")).alias("m")).first().m
    assert result == Decimal("1.00")


cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=9))
def test_mean_matches_brute_force(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    got = frame.agg(mean_half_up(F.sum("v"), F.count("v")).alias("m")).first().m
    assert got == brute_force_mean(values)


def test_mean_of_nothing_is_null(spark):
    frame = spark.createDataFrame([], "v decimal(18,2)")
    assert frame.agg(mean_half_up(F.sum("v"), F.count("v")).alias("m")).first().m is None
