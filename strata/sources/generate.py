"""Sample sales rows for demos and load tests, generated in parallel.

Every field of row ``i`` is drawn from a hash of ``(seed, field, i)``, so the
rows do not depend on how many partitions or executors produce them, and any
number of rows can be generated without a loop on the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE, PRICE, REGIONS

# The sample product catalogue.
PRODUCTS = ("Desk lamp", "Rain jacket", "Seed tray", "Tea kettle", "Wall clock")
MIN_PRICE_CENTS = 999
MAX_PRICE_CENTS = 29_999


def _draw(seed: int, field: str, modulus: int) -> Column:
    """A uniform integer in ``[0, modulus)`` from the hash of (seed, field, id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(modulus))


def generate_sales(
    spark: SparkSession,
    as_of: dt.date,
    n: int = 500,
    seed: int = 42,
    days: int = 90,
    partitions: int | None = None,
) -> DataFrame:
    """``n`` sales with ids 1..n, dates up to ``days - 1`` days before ``as_of``,
    five products, three regions, quantities 1 to 20 and prices 9.99 to 299.99."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    product = F.element_at(F.array(*[F.lit(p) for p in PRODUCTS]), (_draw(seed, "product", len(PRODUCTS)) + 1).cast("int"))
    region = F.element_at(F.array(*[F.lit(r) for r in REGIONS]), (_draw(seed, "region", len(REGIONS)) + 1).cast("int"))
    cents = _draw(seed, "price", MAX_PRICE_CENTS - MIN_PRICE_CENTS + 1) + MIN_PRICE_CENTS
    return ids.select(
        F.col("id").alias("sale_id"),
        F.date_sub(F.lit(as_of), _draw(seed, "date", days).cast("int")).alias("sale_date"),
        product.alias("product"),
        region.alias("region"),
        (_draw(seed, "quantity", 20) + 1).cast("int").alias("quantity"),
        (cents.cast("decimal(12,0)") / 100).cast(PRICE).alias("unit_price"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in BRONZE.fields])
