"""Bronze to silver: keep valid sales and derive exact revenue.

A row reaches silver when its quantity and its (cent-rounded) price are both
above zero. Nothing else is filtered: odd regions, empty product names and
repeated rows pass unchanged, and the quality checks report them instead. The
rejected rows are available as a side output with the rules each one broke.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import revenue
from strata.functions.rules import keeps_row, reject_reasons
from strata.schemas import BRONZE_COLUMNS, SILVER
from strata.sources.feed import bronze_rows


def filter_valid_sales(bronze: DataFrame) -> DataFrame:
    """Rows whose quantity and unit price are each above 0; nulls are dropped."""
    return bronze.where(keeps_row())


def derive_revenue(frame: DataFrame) -> DataFrame:
    """Append ``revenue = quantity * unit_price`` as exact ``decimal(18,2)``."""
    return frame.withColumn("revenue", revenue(F.col("quantity"), F.col("unit_price")))


def project_columns(frame: DataFrame, columns: Sequence[str | tuple[str, str]] | None = None) -> DataFrame:
    """Select, rename (``(source, alias)`` pairs) and reorder columns; ``None`` keeps all."""
    if columns is None:
        return frame
    selected = []
    for column in columns:
        if isinstance(column, tuple):
            source, alias = column
            selected.append(F.col(source).alias(alias))
        else:
            selected.append(F.col(column))
    return frame.select(*selected)


def build_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows: the six bronze columns of valid rows, then revenue."""
    kept = filter_valid_sales(project_columns(bronze, list(BRONZE_COLUMNS)))
    return project_columns(derive_revenue(kept), [f.name for f in SILVER.fields])


#: Smallest raw price that rounds to a positive number of cents.
HALF_CENT = Decimal("0.005")


def silver_from_feed(feed: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Silver rows straight from raw feed rows, with the lineage columns named in ``extra``.

    The reject rules apply to the cent-rounded price, an expression Parquet
    cannot evaluate. A raw price rounds to a positive number of cents exactly
    when it is at least half a cent, so that comparison (and ``quantity > 0``)
    is applied to the raw columns first, where it is pushed into the scan and
    skips row groups. The exact rules still run afterwards.
    """
    raw = feed.where((F.col("quantity") > 0) & (F.col("unit_price") >= F.lit(HALF_CENT)))
    kept = filter_valid_sales(bronze_rows(raw, keep_lineage=bool(extra)))
    return derive_revenue(kept).select(*SILVER.names, *extra)


def latest_versions(
    feed: DataFrame,
    key: str = "sale_id",
    order: Sequence[str] = ("loaded_at", "batch_id"),
    over_all: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the version delivered last (largest ``order`` values).

    ``over_all`` adds aggregates over all versions of the key.

    ``max_by`` is a regular aggregate, so versions are reduced map-side and a key
    with many deliveries never gathers them in one task. Rows that tie on
    ``order`` within a key are copies of each other in the sales feed.
    """
    others = [c for c in feed.columns if c != key]
    newest = feed.groupBy(key).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("newest"), *over_all
    )
    return newest.select(key, *[F.col(f"newest.{c}").alias(c) for c in others], *newest.columns[2:])


def latest_silver(feed: DataFrame) -> DataFrame:
    """Silver rows built from the newest version of each sale, with its lineage.

    The feed re-sends some sales with a changed quantity, price or date; counting
    only the newest version keeps gold from counting such a sale twice. The
    newest version is chosen first and the reject rules apply to it, so an
    invalid correction removes the sale rather than reviving an older version.
    """
    typed = bronze_rows(latest_versions(feed), keep_lineage=True)
    kept = derive_revenue(filter_valid_sales(typed))
    return kept.select(*[f.name for f in SILVER.fields], "batch_id", "loaded_at")


def rejected_rows(bronze: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rows that break at least one reject rule, with ``reasons`` in rule order.

    ``extra`` names columns (such as ``batch_id``) to carry beside the bronze ones.
    """
    tagged = bronze.select(*BRONZE_COLUMNS, *extra, reject_reasons().alias("reasons"))
    return tagged.where(F.size("reasons") > 0)


def split_rejects(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bronze rows into (silver rows, rejected rows with reasons).

    Every input row lands on exactly one side: the two filters are complements
    of each other because both come from the same rule expressions.
    """
    return build_silver(bronze), rejected_rows(bronze)
