"""Take faulty deliveries back out of the stored tables.

Only sales that a withdrawn batch delivered are looked up in the feed again; each returns
to its newest remaining version or disappears. Both gold tables are continued from their
own rows by what these sales lose and gain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import silver
from strata.operators.versions import is_complete
from strata.plans.backfill import CHANGED_DAYS, changed_days, continue_daily, continue_products
from strata.schemas import BRONZE_COLUMNS, FEED
from strata.session import checkpointed
from strata.sources.feed import bronze_rows
from strata.sources.tables import TableStore


def failed_batches(load_batches: DataFrame) -> DataFrame:
    """``batch_id`` of the loads that their source reports as failed."""
    return load_batches.where(F.lower(F.trim("status")) == "failed").select("batch_id")


def delivered(feed: DataFrame, store: TableStore) -> DataFrame:
    """``feed`` without the batches withdrawn so far; later refreshes should read this."""
    withdrawn = store.scan_or_empty("withdrawn_sales", FEED).select("batch_id").distinct()
    return feed.join(withdrawn, "batch_id", "left_anti")


def _negated(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.withColumns({"quantity": -F.col("quantity"), "revenue": (-F.col("revenue")).cast("decimal(18,2)")})


def withdraw_batches(feed: DataFrame, batches: DataFrame, store: TableStore) -> DataFrame:
    """Withdraw the ``batch_id`` in ``batches``; one row per day whose published figures change.

    The stored tables must come from :func:`~strata.plans.pipeline.refresh_from_latest_versions`.
    The withdrawn rows are kept in ``withdrawn_sales``. All tables change together.
    Batches that are withdrawn already, or have no rows, change nothing.
    """
    spark = store.spark
    standing = delivered(feed.select(*FEED.names), store)
    faulty = checkpointed(standing.join(batches.select("batch_id").distinct(), "batch_id", "left_semi").select(*FEED.names))
    if faulty.isEmpty():
        return spark.createDataFrame([], CHANGED_DAYS)
    sales = faulty.select("sale_id").distinct()
    rest = standing.join(sales, "sale_id", "left_semi").join(faulty.select("batch_id").distinct(), "batch_id", "left_anti")
    newest = checkpointed(silver.latest_versions(rest.select(*FEED.names)).withColumn("complete", is_complete()))
    bronze = bronze_rows(newest.where("complete")).select(*BRONZE_COLUMNS)
    valid = silver.build_silver(bronze)

    before = store.scan("gold_daily_summary")
    old_silver = store.scan("silver_sales")
    change = valid.unionByName(_negated(old_silver.join(sales, "sale_id", "left_semi")))
    change = checkpointed(change)

    def replaced(table: str, rows: DataFrame, schema=None) -> DataFrame:
        kept = store.scan_or_empty(table, schema).join(sales, "sale_id", "left_anti")
        return kept.select(*rows.columns).unionByName(rows)

    with store.update() as update:
        update.append(faulty, "withdrawn_sales")
        update.write(replaced("quarantine", newest.where(~F.col("complete")).select(*FEED.names), FEED), "quarantine")
        update.write(replaced("bronze_sales", bronze), "bronze_sales")
        update.write(replaced("silver_sales", valid), "silver_sales")
        update.write(continue_daily(before, change).orderBy("sale_date"), "gold_daily_summary")
        top = continue_products(store.scan("gold_top_products"), change)
        update.write(top.orderBy("rank", "product"), "gold_top_products")
    return changed_days(before, store.scan("gold_daily_summary"))
