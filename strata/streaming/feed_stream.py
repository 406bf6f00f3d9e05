"""Structured Streaming versions of the ingest, quarantine and rollups.

Sources are landing folders: Parquet files of feed rows, or CSV files. Every
query has its own checkpoint, so a restart resumes after the last committed
micro-batch and never reads a file twice or loses one.

* Row streams (bronze ingest, rejects) append to a Parquet sink, whose commit
  log makes the appends exactly-once.
* Rollups (daily revenue, product totals, rule counts) keep their state in
  Spark's state store and are emitted in complete mode; ``foreachBatch``
  replaces the result table with the full current result, which is idempotent
  if a micro-batch is replayed after a failure. No watermark is set: a late row,
  however late, still updates its day. State holds one row per day or product,
  so it grows with the calendar and the catalogue, not with the sales.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.contract import Contract
from strata.functions.money import as_money
from strata.operators import silver
from strata.operators.quality import layer_checks
from strata.schemas import FEED
from strata.sources import csv_files
from strata.sources.feed import bronze_rows


def feed_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Feed rows from Parquet files landing in ``folder``, oldest files first."""
    reader = spark.readStream.schema(FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return replace


def start_bronze_ingest(
    feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every feed row, typed to bronze with its lineage, to the bronze sink."""
    writer = (
        bronze_rows(feed, keep_lineage=True)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def start_rejects(
    feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append rows that break a reject rule, with their reasons, to a quarantine sink."""
    rejected = silver.rejected_rows(bronze_rows(feed, keep_lineage=True), extra=("batch_id",))
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def daily_revenue_rollup(feed: DataFrame) -> DataFrame:
    """Running revenue and sales per sale date over silver rows of the stream."""
    rows = silver.silver_from_feed(feed)
    return (
        rows.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(as_money(F.sum("revenue")).alias("daily_revenue"), F.count(F.lit(1)).alias("sales"))
    )


def product_totals_rollup(feed: DataFrame) -> DataFrame:
    """Running revenue and units per product over silver rows of the stream."""
    rows = silver.silver_from_feed(feed)
    return (
        rows.where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            as_money(F.sum("revenue")).alias("total_revenue"),
            F.sum(F.col("quantity").cast("long")).alias("total_units"),
        )
    )


def quality_counts_rollup(feed: DataFrame, contract: Contract | None = None) -> DataFrame:
    """Running violation counts of every bronze row rule on raw feed values."""
    checks = layer_checks((contract or Contract.load()).layer("bronze_sales"))
    counts = feed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(check.violation).alias(f"v{i}") for i, check in enumerate(checks)],
    )
    entries = [
        F.struct(
            F.lit(check.check_name).alias("check_name"),
            F.lit(check.column_name).alias("column_name"),
            F.col(f"v{i}").alias("violations"),
        )
        for i, check in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*entries)), "rows")


def start_rollup(
    rollup: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to the rollup's current result after every micro-batch."""
    writer = (
        rollup.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(table))
    )
    return _trigger(writer, available_now).start()


def csv_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw lines of CSV files landing in ``folder`` with their file and block."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def start_csv_ingest(
    lines: DataFrame,
    folder: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse each micro-batch of landed files; parsed rows and quarantined lines
    are written under ``batch=<id>`` folders, replaced if a batch is replayed.

    A micro-batch always holds whole files, so line numbers and headers are
    resolved inside it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        positioned = batch.withColumn("position", F.monotonically_increasing_id()).persist()
        try:
            lines = csv_files.number_lines(positioned, folder)
            analysed = csv_files.parse_lines(lines).persist()
            csv_files.parsed_rows(analysed).write.mode("overwrite").parquet(
                f"{sink}/batch={batch_id}"
            )
            csv_files.quarantined_lines(analysed).write.mode("overwrite").parquet(
                f"{quarantine}/batch={batch_id}"
            )
            analysed.unpersist()
        finally:
            positioned.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, available_now).start()
