"""Table schemas of the sales layers and the raw feed.

Money is exact decimal throughout. Revenue and unit totals are wider than the
narrowest types that would hold a toy data set, so product and day totals over a
large feed never overflow.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The controlled region vocabulary, matched exactly (case and spaces matter).
REGIONS = ("EMEA", "APAC", "AMER")

PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(18, 2)

BRONZE_COLUMNS = ("sale_id", "sale_date", "product", "region", "quantity", "unit_price")

BRONZE = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", PRICE),
    ]
)

SILVER = T.StructType(BRONZE.fields + [T.StructField("revenue", MONEY)])

GOLD_DAILY = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("daily_revenue", MONEY),
        T.StructField("rolling_7d_rev", MONEY),
    ]
)

GOLD_TOP = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("total_revenue", MONEY),
        T.StructField("total_units", T.LongType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

#: The typed sales feed: bronze columns as the source sent them, plus load lineage.
FEED = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

#: Bronze rows that keep their load lineage (used by streams and batch refreshes).
BRONZE_WITH_LINEAGE = T.StructType(
    BRONZE.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
)

LOAD_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

#: One row per check in every data-quality report.
REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

TABLES = {
    "bronze_sales": BRONZE,
    "silver_sales": SILVER,
    "gold_daily_summary": GOLD_DAILY,
    "gold_top_products": GOLD_TOP,
}
