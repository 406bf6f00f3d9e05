"""Add late CSV files to the stored tables without rebuilding them.

Only sales that bronze does not hold yet are added, so applying the same files again
changes nothing. Bronze and silver get new folders beside those they have; both gold tables are
continued from their own rows, one per day or product, so the stored sales are not read again
but for their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.money import as_money
from strata.operators import gold, silver
from strata.plans.csv_load import analyse_folder
from strata.schemas import BRONZE_COLUMNS, GOLD_DAILY, MONEY
from strata.session import checkpointed
from strata.sources import csv_files
from strata.sources.feed import bronze_rows
from strata.sources.tables import TableStore

CHANGED_DAYS = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("old_revenue", MONEY),
        T.StructField("new_revenue", MONEY),
        T.StructField("old_rolling", MONEY),
        T.StructField("new_rolling", MONEY),
    ]
)


def unknown_sales(parsed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bronze rows of the parsed lines whose sale is not in ``bronze``, each sale once.

    Of several lines of a sale the last counts, by file name and then line number. The ids of
    ``bronze`` are matched against those of the files first, so that few of them are left
    for the join that leaves known sales out.
    """
    newest = silver.latest_versions(parsed, order=("file_name", "line_no"))
    known = bronze.select("sale_id").join(newest.select("sale_id"), "sale_id", "left_semi").distinct()
    return bronze_rows(newest.join(known, "sale_id", "left_anti"))


def continue_daily(summary: DataFrame, added: DataFrame) -> DataFrame:
    """The daily summary after the silver rows ``added`` join those it was built from.

    Rows with negative amounts take sales away again. Every sale has revenue, so a day left without any has none.
    """
    both = summary.select("sale_date", "daily_revenue").unionByName(gold.daily_revenue(added))
    daily = both.groupBy("sale_date").agg(as_money(F.sum("daily_revenue")).alias("daily_revenue"))
    return gold.rolling_average(daily.where("daily_revenue != 0")).select(*GOLD_DAILY.names)


def continue_products(top: DataFrame, added: DataFrame) -> DataFrame:
    """The leaderboard after the silver rows ``added`` join those it was built from.

    Rows with negative amounts take sales away again.
    """
    both = top.drop("rank").unionByName(gold.product_totals(added))
    sums = as_money(F.sum("total_revenue")).alias("total_revenue"), F.sum("total_units").alias("total_units")
    totals = both.groupBy("product").agg(*sums).where("total_revenue != 0")
    return gold.rank_products(totals).select("product", "total_revenue", "total_units", "rank")


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days that only one of two daily summaries has, or that differ between them."""
    before = old.select("sale_date", F.col("daily_revenue").alias("old_revenue"), F.col("rolling_7d_rev").alias("old_rolling"))
    after = new.select("sale_date", F.col("daily_revenue").alias("new_revenue"), F.col("rolling_7d_rev").alias("new_rolling"))
    same = F.col("old_revenue").eqNullSafe(F.col("new_revenue")) & F.col("old_rolling").eqNullSafe(F.col("new_rolling"))
    return after.join(before, "sale_date", "full_outer").where(~same).select(*CHANGED_DAYS.names)


def backfill_from_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Add the sales in the CSV files under ``folder``; one row per day whose figures change.

    All four stored tables change together. Lines that do not parse are added to the
    table ``quarantined_lines``, each once.
    """
    lines = checkpointed(analyse_folder(spark, folder))
    added = checkpointed(unknown_sales(csv_files.parsed_rows(lines), store.scan("bronze_sales")))
    rejected = csv_files.quarantined_lines(lines)
    place = ["file_name", "line_no"]
    rejected = rejected.join(store.scan_or_empty("quarantined_lines", rejected.schema).select(*place), place, "left_anti")
    before = store.scan("gold_daily_summary")
    if added.isEmpty():
        if not rejected.isEmpty():
            with store.update() as update:
                update.append(rejected, "quarantined_lines")
        return spark.createDataFrame([], CHANGED_DAYS)
    valid = silver.build_silver(added)
    with store.update() as update:
        update.append(rejected, "quarantined_lines")
        update.append(added.select(*BRONZE_COLUMNS), "bronze_sales")
        update.append(valid, "silver_sales")
        update.write(continue_daily(before, valid).orderBy("sale_date"), "gold_daily_summary")
        top = continue_products(store.scan("gold_top_products"), valid)
        update.write(top.orderBy("rank", "product"), "gold_top_products")
    return changed_days(before, store.scan("gold_daily_summary"))
