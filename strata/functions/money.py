"""Exact money arithmetic as Spark column expressions.

All amounts stay ``DecimalType``. Spark's own decimal ``avg`` and division round
the quotient to six places before any later ``round(x, 2)``, which can round a
half-cent twice; the means here divide in whole cents with integer division, so
the half-up rounding happens exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.schemas import MONEY, PRICE

CENT = Decimal("0.01")


#: Prices from here on do not fit ``decimal(10,2)``.
PRICE_LIMIT = Decimal(10) ** 8


def fits_price(price: Column) -> Column:
    """Whether a price, rounded to cents, fits ``decimal(10,2)``; null for a null price."""
    return F.abs(F.round(price, 2)) < F.lit(PRICE_LIMIT)


def to_cents(price: Column) -> Column:
    """Round a price half up (away from zero) to whole cents as ``decimal(10,2)``.

    A price too large for that type stops the job: turned into null, its sale
    would vanish from every figure.
    """
    message = F.concat(F.lit("unit_price does not fit decimal(10,2): "), price.cast("string"))
    return F.when(fits_price(price), F.round(price, 2).try_cast(PRICE)).when(price.isNotNull(), F.raise_error(message).cast(PRICE))


def cents_or_null(price: Column) -> Column:
    """Like :func:`to_cents`, but null where the price does not fit, for lines that can be quarantined."""
    return F.round(price, 2).try_cast(PRICE)


def revenue(quantity: Column, unit_price: Column) -> Column:
    """``quantity * unit_price``, exact, as ``decimal(18,2)``."""
    return (quantity.cast("decimal(10,0)") * unit_price).cast(MONEY)


def as_money(amount: Column) -> Column:
    """Cast a summed amount back to ``decimal(18,2)`` (fails loudly on overflow)."""
    return amount.cast(MONEY)


def is_whole_cents(amount: Column) -> Column:
    """True when a decimal amount has no fraction of a cent."""
    return (amount % F.lit(CENT)) == 0


def mean_half_up(total: Column, count: Column) -> Column:
    """Exact ``total / count`` rounded half up (away from zero) to cents.

    ``total`` must have at most two decimals. Null when ``count`` is 0 or the
    total is null, like ``avg``.
    """
    cents = (total * 100).cast("decimal(38,0)")
    magnitude = F.call_function("div", F.abs(cents) * 2 + count, count * 2)
    signed = F.when(cents < 0, -magnitude).otherwise(magnitude)
    return F.when(count > 0, (signed.cast("decimal(20,0)") * F.lit(CENT)).cast(MONEY))


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, dividing the two amounts as doubles; null if the whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
