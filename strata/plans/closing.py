"""Close each month's revenue for good, as an accounting ledger does.

Every version of a sale books its revenue when it arrives and takes back what the version
before it had booked. A booking goes to the month of the sale while that is open, and
otherwise to the earliest month that still is, so reported months never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.money import cents_or_null, revenue
from strata.functions.rules import keeps_row
from strata.operators.versions import is_complete
from strata.sources.tables import TableStore

POSTINGS = T.StructType(
    [
        T.StructField("posting_month", T.DateType()),
        T.StructField("sale_month", T.DateType()),
        T.StructField("amount", T.DecimalType(38, 2)),
    ]
)
#: One row: the earliest month that was open when the newest posted row arrived.
OPEN_FROM = T.StructType([T.StructField("open_from", T.DateType())])


def summed(postings: DataFrame) -> DataFrame:
    """Postings added up per posting month and sale month, without sums of 0."""
    total = F.sum("amount").cast("decimal(38,2)").alias("amount")
    return postings.groupBy("posting_month", "sale_month").agg(total).where("amount != 0")


def month_postings(feed: DataFrame, grace_days: int = 5) -> DataFrame:
    """``(posting_month, sale_month, amount)`` of all deliveries in ``feed``.

    A month closes ``grace_days`` after its last day ends. Sales that are incomplete or
    rejected book nothing. A copy takes back what it books, so copies need no removal.
    """
    typed = feed.withColumn("complete", is_complete()).withColumn("unit_price", cents_or_null(F.col("unit_price")))
    counts = F.col("complete") & F.coalesce(keeps_row(), F.lit(False))
    amount = F.when(counts, revenue(F.col("quantity"), F.col("unit_price"))).otherwise(F.lit(0)).cast("decimal(38,2)")
    booked = typed.select(
        "sale_id", "loaded_at", "batch_id",
        F.struct(F.trunc("sale_date", "month").alias("sale_month"), amount.alias("amount")).alias("now"),
    )
    deliveries = Window.partitionBy("sale_id").orderBy("loaded_at", "batch_id")
    booked = booked.withColumn("before", F.lag("now").over(deliveries))
    taken_back = F.struct("before.sale_month", (-F.col("before.amount")).cast("decimal(38,2)").alias("amount"))
    bookings = booked.select("loaded_at", F.explode(F.array("now", taken_back)).alias("b")).select("loaded_at", "b.*").where("amount != 0")
    return summed(bookings.withColumn("posting_month", F.greatest("sale_month", _open_from(grace_days))))


def _open_from(grace_days: int) -> Column:
    """The earliest month still open when a row arrives."""
    return F.trunc(F.date_sub(F.col("loaded_at").cast("date"), grace_days), "month")


def close_months(feed: DataFrame, store: TableStore, grace_days: int = 5) -> DataFrame:
    """Post what ``feed`` has beyond the stored postings; all postings, added up.

    Postings are only ever added. Should the feed later hold rows that claim to have arrived
    before a month was closed by an earlier run, they are posted to the earliest month
    that was open after that run, so closed months stay as they are.
    """
    held = store.scan_or_empty("month_postings", POSTINGS)
    row = store.scan_or_empty("months_open", OPEN_FROM).first()
    closed_until = F.lit(row.open_from if row else None).cast("date")
    missing = summed(month_postings(feed, grace_days).unionByName(held.withColumn("amount", (-F.col("amount")).cast("decimal(38,2)"))))
    # What an earlier run had to post later than it arrived shows up as two opposite amounts, which cancel here.
    added = summed(missing.withColumn("posting_month", F.greatest("posting_month", closed_until)))
    with store.update() as update:
        update.append(added.select(*POSTINGS.names), "month_postings")
        newest = feed.agg(F.max(_open_from(grace_days)).alias("open_from"))
        update.write(newest.select(F.greatest("open_from", closed_until).alias("open_from")), "months_open")
    return summed(store.scan("month_postings", POSTINGS))
