"""Streams stop and restart without losing or repeating input, and end at the batch result."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from strata.operators import gold, silver
from strata.schemas import FEED
from strata.sources.feed import bronze_rows
from strata.streaming import feed_stream as streams
from tests.compare import spark_rows


def feed_rows():
    base = dt.datetime(2026, 1, 1, 8, 0)
    rows = []
    for i in range(60):
        quantity = 0 if i % 11 == 0 else (i % 4) + 1
        price = None if i % 13 == 0 else Decimal(f"{(i % 7) + 1}.{i % 10}05")
        region = "emea " if i % 9 == 0 else "EMEA"
        product = None if i % 17 == 0 else f"P{i % 5}"
        day = None if i % 19 == 0 else dt.date(2026, 1, 1 + i % 6)
        rows.append((100 + i % 50, day, product, region, quantity, price, i // 20,
                     base + dt.timedelta(hours=i)))
    return rows


def land(spark, folder, rows, files):
    """Write feed rows as ``files`` Parquet files, one after the other."""
    per_file = len(rows) // files
    for n in range(files):
        chunk = rows[n * per_file:(n + 1) * per_file]
        spark.createDataFrame(chunk, FEED).coalesce(1).write.mode("append").parquet(folder)


def run_in_two_parts(spark, folder, start):
    """Run one micro-batch, stop, then restart and drain the rest."""
    first = start(streams.feed_stream(spark, folder, max_files_per_trigger=1), False)
    try:
        first.processAllAvailable()
    finally:
        first.stop()
    start(streams.feed_stream(spark, folder, max_files_per_trigger=1), True).awaitTermination()


def test_bronze_ingest_survives_restart(spark, scratch_dir):
    folder, sink, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "ck"))
    rows = feed_rows()
    land(spark, folder, rows, 3)
    run_in_two_parts(
        spark, folder, lambda feed, now: streams.start_bronze_ingest(feed, sink, checkpoint, now)
    )
    expected = bronze_rows(spark.createDataFrame(rows, FEED), keep_lineage=True)
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(expected)


def test_rejects_stream_equals_batch_split(spark, scratch_dir):
    folder, sink, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "ck"))
    rows = feed_rows()
    land(spark, folder, rows, 3)
    run_in_two_parts(
        spark, folder, lambda feed, now: streams.start_rejects(feed, sink, checkpoint, now)
    )
    batch = silver.rejected_rows(
        bronze_rows(spark.createDataFrame(rows, FEED), keep_lineage=True), extra=("batch_id",)
    )
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(batch)


def test_daily_rollup_includes_late_rows(spark, scratch_dir):
    folder, table, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "ck"))
    rows = feed_rows()
    land(spark, folder, rows, 3)
    run_in_two_parts(
        spark,
        folder,
        lambda feed, now: streams.start_rollup(
            streams.daily_revenue_rollup(feed), table, checkpoint, now
        ),
    )
    # A row for the first day that arrives after everything else.
    late = [(999, dt.date(2026, 1, 1), "P1", "EMEA", 1, Decimal("1.000"), 9,
             dt.datetime(2026, 6, 1))]
    land(spark, folder, late, 1)
    streams.start_rollup(
        streams.daily_revenue_rollup(streams.feed_stream(spark, folder)), table, checkpoint
    ).awaitTermination()
    everything = silver.build_silver(bronze_rows(spark.createDataFrame(rows + late, FEED)))
    expected = gold.daily_revenue(everything)
    got = spark.read.parquet(table)
    assert spark_rows(got.select("sale_date", "daily_revenue")) == spark_rows(expected)
    counts = {r.sale_date: r.sales for r in got.collect()}
    assert counts[dt.date(2026, 1, 1)] == everything.where("sale_date = '2026-01-01'").count()


def test_quality_counts_count_every_row(spark, scratch_dir):
    folder, table, checkpoint = (os.path.join(scratch_dir, n) for n in ("in", "out", "ck"))
    rows = feed_rows()
    land(spark, folder, rows, 3)
    run_in_two_parts(
        spark,
        folder,
        lambda feed, now: streams.start_rollup(
            streams.quality_counts_rollup(feed), table, checkpoint, now
        ),
    )
    got = {(r.check_name, r.column_name): (r.violations, r.rows) for r in spark.read.parquet(table).collect()}
    assert got[("not_null", "unit_price")] == (sum(1 for r in rows if r[5] is None), 60)
    assert got[("enum", "region")] == (sum(1 for r in rows if r[3] == "emea "), 60)
    assert got[("minimum", "quantity")] == (sum(1 for r in rows if r[4] < 1), 60)


def test_csv_stream_matches_batch_ingest(spark, scratch_dir):
    from strata.plans import csv_load

    landing = os.path.join(scratch_dir, "landing")
    header = "sale_id,sale_date,product,region,quantity,unit_price"
    for n in range(4):
        path = os.path.join(landing, f"day{n}", "sales.csv")
        os.makedirs(os.path.dirname(path))
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(header + "\n")
            handle.write(f"{n},2026-01-0{n + 1},P,EMEA,1,1.00\n")
            handle.write(f"{n}x,2026-01-01,P,EMEA,1,1.00\n")
    parsed, quarantine, checkpoint = (os.path.join(scratch_dir, n) for n in ("p", "q", "ck"))
    lines = streams.csv_line_stream(spark, landing, max_files_per_trigger=1)
    first = streams.start_csv_ingest(lines, landing, parsed, quarantine, checkpoint, False)
    try:
        first.processAllAvailable()
    finally:
        first.stop()
    lines = streams.csv_line_stream(spark, landing, max_files_per_trigger=1)
    streams.start_csv_ingest(lines, landing, parsed, quarantine, checkpoint).awaitTermination()
    got = spark.read.parquet(parsed).drop("batch")
    assert spark_rows(got) == spark_rows(csv_load.ingest_csv_folder(spark, landing))
    assert spark.read.parquet(quarantine).count() == 4
