"""Row rules of the sales contract as column expressions.

Silver keeps a bronze row only when both reject rules hold; a null value breaks
its rule. The same two expressions drive silver, the reject side output, the
per-batch reject counts and the streaming quarantine, so they can never disagree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.money import is_whole_cents
from strata.schemas import REGIONS

#: The silver reject rules, in the order reasons are reported.
REJECT_RULES = ("quantity > 0", "unit_price > 0")


def _rule_holds(rule: str) -> Column:
    """A rule's predicate, with null counting as broken."""
    return F.coalesce(F.expr(rule), F.lit(False))


def keeps_row() -> Column:
    """True for rows silver keeps: every reject rule holds.

    A null value makes this null, which a filter or ``count_if`` treats as not
    kept. The plain comparisons (no ``coalesce``) let Spark push them into the
    Parquet scan. Use :func:`is_rejected` for the complement.
    """
    kept = None
    for rule in REJECT_RULES:
        kept = F.expr(rule) if kept is None else kept & F.expr(rule)
    return kept


def is_rejected() -> Column:
    """True for rows that break at least one reject rule (a null breaks its rule)."""
    return ~F.coalesce(keeps_row(), F.lit(False))


def reject_reasons() -> Column:
    """The list of broken reject rules, in rule order; empty for kept rows."""
    return F.array_compact(
        F.array(*[F.when(~_rule_holds(rule), F.lit(rule)) for rule in REJECT_RULES])
    )


def bad_region(region: Column) -> Column:
    """A non-null region outside the vocabulary (nulls count only as nulls)."""
    return region.isNotNull() & ~region.isin(*REGIONS)


def below(column: Column, bound) -> Column:
    """A non-null value below an inclusive lower bound."""
    return column.isNotNull() & (column < F.lit(bound))


def sub_cent(amount: Column) -> Column:
    """A non-null amount that is not a whole number of cents."""
    return amount.isNotNull() & ~is_whole_cents(amount)


def empty_text(text: Column) -> Column:
    """A non-null, empty string."""
    return text.isNotNull() & (F.length(text) < 1)

