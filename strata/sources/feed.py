"""The typed sales feed and its bronze view.

The feed arrives as Parquet with the bronze columns as the source sent them plus
``batch_id`` and ``loaded_at``. Bronze keeps every value as sent except the price,
which is rounded half up to cents; nothing is trimmed, recased or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import fits_price, to_cents
from strata.schemas import BRONZE, BRONZE_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales feed (``sale_records``) in ``folder``."""
    return read_table(spark, folder, "sale_records")


def bronze_rows(feed: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Type feed rows to the bronze schema, matching columns by name.

    Only the price changes: it is rounded half up to whole cents. With
    ``keep_lineage`` the ``batch_id`` and ``loaded_at`` columns ride along.
    """
    columns = []
    for field in BRONZE.fields:
        column = F.col(field.name)
        if field.name == "unit_price":
            column = to_cents(column)
        else:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    if keep_lineage:
        columns += [F.col("batch_id").cast("long"), F.col("loaded_at").cast("timestamp")]
    return feed.select(*columns)


def check_prices(feed: DataFrame) -> None:
    """Raise ``ValueError`` if a price does not fit the bronze type.

    Jobs call this before they replace a stored table. Only the price column is read.
    """
    wide = feed.agg(F.count_if(~fits_price(F.col("unit_price")))).first()[0]
    if wide:
        raise ValueError(f"{wide} unit_price values do not fit decimal(10,2); no table was replaced")


def ingest_typed(frame: DataFrame) -> DataFrame:
    """Load any frame with the bronze column names into the bronze schema."""
    missing = [c for c in BRONZE_COLUMNS if c not in frame.columns]
    if missing:
        raise ValueError(f"input lacks bronze columns: {missing}")
    return bronze_rows(frame)
