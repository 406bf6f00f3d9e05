"""Silver and daily revenue that stay right while sales are re-sent with corrections.

For every sale the stored tables hold the newest version seen so far. When a newer one arrives,
its old value is taken back from the day it counted for and the new value is added, so no sale
counts twice, whatever the order of arrival. Each micro-batch is reduced to one version per sale
and joined with the stored versions of the same sales. It changes the tables in one step
that also records its number, so a repeated one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.money import as_money, cents_or_null, revenue
from strata.functions.rules import keeps_row
from strata.operators.silver import latest_versions
from strata.operators.versions import is_complete
from strata.schemas import MONEY, SILVER
from strata.sources.tables import TableStore

#: When a version was delivered: load time in microseconds, then batch.
VERSION = T.StructType([T.StructField("loaded", T.LongType()), T.StructField("batch_id", T.LongType())])
#: The silver row of a version, all null if it is incomplete or rejected.
CHANGES = T.StructType(
    [*SILVER.fields, *VERSION.fields, T.StructField("old_date", T.DateType()), T.StructField("old_revenue", MONEY)]
)
DAILY_SALES = T.StructType(
    [T.StructField("sale_date", T.DateType()), T.StructField("daily_revenue", MONEY), T.StructField("sales", T.LongType())]
)
APPLIED = T.StructType([T.StructField("micro_batch", T.LongType())])

#: Folders a table may consist of before its rows are written anew into one.
MOST_FOLDERS = 30


def sale_versions(feed: DataFrame) -> DataFrame:
    """Each feed row as the silver row it would give, with null values if it gives none."""
    typed = feed.withColumn("complete", is_complete()).withColumn("unit_price", cents_or_null(F.col("unit_price")))
    typed = typed.withColumn("revenue", revenue(F.col("quantity"), F.col("unit_price")))
    counts = F.col("complete") & keeps_row()
    values = [F.when(counts, F.col(name)).alias(name) for name in SILVER.names if name != "sale_id"]
    return typed.select("sale_id", *values, F.unix_micros("loaded_at").alias("loaded"), "batch_id")


def daily_after(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily sales once ``changes`` have been taken back and added; days without sales go."""
    gains = changes.select("sale_date", F.col("revenue").alias("daily_revenue"), F.lit(1).cast("long").alias("sales"))
    losses = changes.select(F.col("old_date").alias("sale_date"), (-F.col("old_revenue")).alias("daily_revenue"), F.lit(-1).cast("long").alias("sales"))
    moves = gains.unionByName(losses).where(F.col("sale_date").isNotNull())
    sums = as_money(F.sum("daily_revenue")).alias("daily_revenue"), F.sum("sales").alias("sales")
    return daily.unionByName(moves).groupBy("sale_date").agg(*sums).where("sales > 0")


def newest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each sale."""
    return latest_versions(changes, order=("loaded", "batch_id"))


def changes_by(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """The sales of which ``versions`` holds a newer version than ``changes``, beside the value they had.

    Only the sales at hand are looked up, by the few columns that a change needs.
    """
    newest = newest_changes(versions)
    known = changes.select("sale_id", "loaded", "batch_id", "sale_date", "revenue").join(newest.select("sale_id"), "sale_id", "left_semi")
    old = newest_changes(known).select(
        "sale_id", F.struct("loaded", "batch_id").alias("old"), F.col("sale_date").alias("old_date"), F.col("revenue").alias("old_revenue")
    )
    newer = F.col("old").isNull() | (F.struct("loaded", "batch_id") > F.col("old"))
    return newest.join(old, "sale_id", "left").where(newer).select(*CHANGES.names)


def corrected_silver(store: TableStore) -> DataFrame:
    """Silver rows of all sales streamed so far, each with its newest version."""
    return newest_changes(store.scan_or_empty("sale_changes", CHANGES)).where("revenue IS NOT NULL").select(*SILVER.names)


def corrected_daily(store: TableStore) -> DataFrame:
    """``(sale_date, daily_revenue, sales)`` of all sales streamed so far."""
    return store.scan_or_empty("daily_sales", DAILY_SALES)


def _apply(store: TableStore) -> Callable[[DataFrame, int], None]:
    def apply(versions: DataFrame, micro_batch: int) -> None:
        last = store.scan_or_empty("applied", APPLIED).first()
        if last and last.micro_batch >= micro_batch:
            return  # stored before a stop
        changes = changes_by(versions, store.scan_or_empty("sale_changes", CHANGES))
        daily = corrected_daily(store)
        with store.update() as update:
            update.append(changes, "sale_changes")
            written = update.scan("sale_changes", CHANGES, newest=True)
            update.write(daily_after(daily, written).coalesce(1), "daily_sales")
            update.write(store.spark.createDataFrame([(micro_batch,)], APPLIED).coalesce(1), "applied")
            if len(update.folders["sale_changes"]) > MOST_FOLDERS:
                update.write(newest_changes(update.scan("sale_changes", CHANGES)), "sale_changes")

    return apply


def start_corrected_sales(feed: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep :func:`corrected_silver` and :func:`corrected_daily` current after each micro-batch.

    Any sale can still be corrected, so each micro-batch looks its sales up among all stored
    ones. A few large micro-batches therefore cost less than many small ones.
    """
    writer = sale_versions(feed).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_apply(store))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
