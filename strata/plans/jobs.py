"""Runnable jobs over a folder of feed tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the Parquet tables
``sale_records``, ``load_batches``, ``silver_snapshot`` and ``feed_lines``. Jobs
that store layers keep them under :func:`strata.session.job_root` in the shared
folder and return what they stored, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import (
    breaks,
    drift,
    gold,
    misspellings,
    nowcast,
    profiling,
    proposals,
    quality,
    reports,
    silver,
    sketches,
    timeseries,
    versions,
)
from strata.plans import closing, differences, pipeline
from strata.plans.incremental import BatchRefresh
from strata.schemas import BRONZE_COLUMNS, SILVER
from strata.session import checkpointed, job_root
from strata.sources.export import export_json, read_json_records
from strata.sources.feed import bronze_rows, check_prices, read_feed, read_table
from strata.sources.tables import TableStore


def feed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as unvalidated bronze."""
    return bronze_rows(read_feed(spark, data_dir))


def feed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows built from the feed, in one lazy plan."""
    return silver.silver_from_feed(read_feed(spark, data_dir))


def feed_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily summary built from the feed, in one lazy plan."""
    return gold.build_daily_summary(feed_silver(spark, data_dir))


def feed_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold product leaderboard built from the feed, in one lazy plan."""
    return gold.build_top_products(feed_silver(spark, data_dir))


def stored_tables(spark: SparkSession, data_dir: str) -> TableStore:
    """The stored layers of the feed in ``data_dir``, shared by all jobs that write or read them."""
    return TableStore(spark, job_root(spark, "tables", data_dir))


# -- layer builds -------------------------------------------------------------


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored silver table with silver rows of the feed."""
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    store.overwrite(feed_silver(spark, data_dir), "silver_sales")
    return store.scan("silver_sales")


def build_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored gold daily summary with one built from the feed."""
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    store.overwrite(reports.sort_for_write(feed_daily_summary(spark, data_dir), "sale_date"),
                    "gold_daily_summary")
    return store.scan("gold_daily_summary")


def build_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored gold leaderboard with one built from the feed."""
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    store.overwrite(reports.sort_for_write(feed_top_products(spark, data_dir), "rank", "product"),
                    "gold_top_products")
    return store.scan("gold_top_products")


# -- read-side reports --------------------------------------------------------


def latest_daily_summary(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Newest ``n`` rows of the stored daily summary; empty if it was never built."""
    return reports.latest_days(stored_tables(spark, data_dir).scan_or_empty("gold_daily_summary"), n)


def product_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored leaderboard in rank order; empty if it was never built."""
    return reports.leaderboard(stored_tables(spark, data_dir).scan_or_empty("gold_top_products"))


def bronze_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id rows of stored bronze with its row count; empty if it was never loaded."""
    return reports.bronze_preview(stored_tables(spark, data_dir).scan_or_empty("bronze_sales"), n)


def top_k_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Leaderboard rows with rank <= k (ties included), in rank then product order."""
    return reports.top_k(feed_top_products(spark, data_dir), k)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, sales and distinct products per calendar month of sale."""
    return reports.monthly_revenue(feed_silver(spark, data_dir))


def region_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per sale date and region, regions as stored."""
    return reports.region_daily_revenue(feed_silver(spark, data_dir))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the running total up to each date."""
    return reports.cumulative_daily_revenue(feed_silver(spark, data_dir))


def calendar_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with a seven-calendar-day mean beside the row-based mean."""
    return reports.calendar_rolling_mean(feed_silver(spark, data_dir))


def product_daily_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day, revenue with the mean over the product's last seven dated rows."""
    return reports.product_daily_rolling(feed_silver(spark, data_dir))


def region_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product leaderboard within each region."""
    return reports.region_product_rank(feed_silver(spark, data_dir))


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of all leaderboard revenue, beside its rank."""
    return reports.product_revenue_share(feed_top_products(spark, data_dir))


def missing_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates inside the covered range with no summary row, and the date before each gap."""
    return reports.missing_sale_dates(feed_daily_summary(spark, data_dir))


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store kept rows as silver and rejected ones beside them; the rejects and the rules each broke."""
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    kept, rejected = silver.split_rejects(feed_bronze(spark, data_dir))
    with store.update() as update:
        update.write(kept, "silver_sales")
        update.write(rejected, "rejects")
    return store.scan("rejects", rejected.schema)


# -- loads and refreshes ------------------------------------------------------


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated bronze load of the feed; returns the load report.

    When a check fails the load writes nothing and raises
    :class:`pipeline.LoadRejected`, which carries the report.
    """
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    return pipeline.load_bronze(feed_bronze(spark, data_dir), store)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four layers from the feed; the tables written and their row counts.

    A failed bronze check raises :class:`pipeline.LoadRejected` before any write.
    """
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    return pipeline.full_refresh(feed_bronze(spark, data_dir), store)


def refresh_from_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all layers from the newest version of each sale, incomplete sales set aside."""
    return pipeline.refresh_from_latest_versions(
        read_feed(spark, data_dir), stored_tables(spark, data_dir)
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the layers from unvalidated bronze and return the figures of that run."""
    check_prices(read_feed(spark, data_dir))
    store = stored_tables(spark, data_dir)
    pipeline.write_layers(feed_bronze(spark, data_dir), store)
    return store.scan("run_metrics", pipeline.RUN_METRICS)


def _as_of(value: datetime | Column | None, default: Column) -> Column:
    if value is None:
        return default
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def validate_contract(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Every contract rule on bronze (the feed), silver (the stored snapshot) and gold.

    Gold layers are built from the snapshot by the gold build rules. ``as_of``
    defaults to the latest load time in the feed.
    """
    feed = read_feed(spark, data_dir)
    snapshot = read_table(spark, data_dir, "silver_snapshot")
    when = _as_of(as_of, feed.select(F.max("loaded_at")).scalar())
    layers = {
        "bronze_sales": feed.select(*BRONZE_COLUMNS, "loaded_at"),
        "silver_sales": snapshot,
        "gold_daily_summary": gold.build_daily_summary(snapshot),
        "gold_top_products": gold.build_top_products(snapshot),
    }
    return pipeline.validate_contract(layers, when)


# -- checks between layers ----------------------------------------------------


def check_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze, daily summary and leaderboard against lower bounds (500, 80, 5)."""
    bronze = feed_bronze(spark, data_dir)
    silver_rows = silver.build_silver(bronze)
    tables = {
        "bronze_sales": bronze,
        "gold_daily_summary": gold.build_daily_summary(silver_rows),
        "gold_top_products": gold.build_top_products(silver_rows),
    }
    bounds = {"bronze_sales": 500, "gold_daily_summary": 80, "gold_top_products": 5}
    return quality.check_volume(tables, bounds)


def check_rolling_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """No rolling mean exceeds the largest daily revenue (within 0.01)."""
    return quality.check_rolling_bound(feed_daily_summary(spark, data_dir))


def check_rank_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard ranks start at 1 and leave no gaps (ties allowed)."""
    return quality.check_rank_integrity(feed_top_products(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row is either a silver row or a reject."""
    bronze = feed_bronze(spark, data_dir)
    return quality.reconcile_counts(bronze, feed_silver(spark, data_dir), silver.rejected_rows(bronze))


def reconcile_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard revenue adds up to silver revenue within 1.00."""
    silver_rows = feed_silver(spark, data_dir)
    return quality.reconcile_sums(silver_rows, gold.build_top_products(silver_rows))


# -- feed profiling -----------------------------------------------------------


def reconcile_batch_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load batch's checksum over the delivered rows beside the one its source sent."""
    tables = [read_table(spark, data_dir, name) for name in ("load_batches", "batch_checksums")]
    return profiling.reconcile_batch_checksums(read_feed(spark, data_dir), *tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids found in two or more feed rows, with row, version and batch counts."""
    return profiling.duplicate_keys(read_feed(spark, data_dir))


def region_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region values outside the vocabulary, as stored, with their row counts."""
    return profiling.region_violations(read_feed(spark, data_dir))


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rule violations on raw feed values per load batch."""
    return profiling.quality_by_batch(read_feed(spark, data_dir))


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot silver rows whose stored revenue differs from quantity x price by over 0.01."""
    return profiling.revenue_mismatches(read_table(spark, data_dir, "silver_snapshot"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows and silver revenue per lateness bucket (load time minus sale date)."""
    return profiling.late_arrivals(bronze_rows(read_feed(spark, data_dir), keep_lineage=True))


def batch_row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared row count per load batch against the feed rows carrying its id."""
    return profiling.batch_row_reconcile(
        read_feed(spark, data_dir), read_table(spark, data_dir, "load_batches")
    )


def rejects_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch: rows, rejected rows and the reject rate, with the feed name."""
    return profiling.rejects_by_batch(
        bronze_rows(read_feed(spark, data_dir), keep_lineage=True),
        read_table(spark, data_dir, "load_batches"),
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None, limit_minutes: int = 60
) -> DataFrame:
    """Staleness per feed; ``as_of`` defaults to the last recorded load activity."""
    batches = read_table(spark, data_dir, "load_batches")
    latest = batches.select(F.max(F.coalesce("finished_at", "started_at"))).scalar()
    return profiling.feed_freshness(batches, _as_of(as_of, latest), limit_minutes)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids whose silver rows differ between the stored snapshot and silver rebuilt now."""
    return profiling.snapshot_drift(
        read_table(spark, data_dir, "silver_snapshot"), feed_silver(spark, data_dir)
    )


def locate_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differences of ``snapshot_drift``, found by checksums stored beside both tables."""
    store = TableStore(spark, job_root(spark, "locate_differences", data_dir))
    with store.update() as update:
        differences.write_with_checksums(update, read_table(spark, data_dir, "silver_snapshot"), "silver_before")
        differences.write_with_checksums(update, feed_silver(spark, data_dir), "silver_now")
    return differences.locate_differences(store, "silver_before", "silver_now")


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that differ only in case, white space or Unicode form."""
    return profiling.product_name_variants(read_feed(spark, data_dir))


# -- sketches -----------------------------------------------------------------


def approx_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, estimated distinct sale ids (HyperLogLog) and repeated-row share."""
    return sketches.approx_distinct_sales(read_feed(spark, data_dir))


def approx_daily_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: silver rows and estimated distinct products (Theta sketch)."""
    return sketches.approx_daily_distinct_products(feed_silver(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: approximate p50, p90 and p99 unit price over silver rows."""
    return sketches.approx_price_quantiles(feed_silver(spark, data_dir))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding more than 1% of silver rows, with their counts and shares."""
    return sketches.heavy_hitter_products(feed_silver(spark, data_dir))


# -- incremental refresh, export and time series -------------------------------


def refresh_by_batch(spark: SparkSession, data_dir: str, max_batches: int | None = None) -> DataFrame:
    """Apply load batches one at a time (resuming after a stop); the final daily summary."""
    refresh = BatchRefresh(
        spark,
        read_feed(spark, data_dir),
        read_table(spark, data_dir, "load_batches"),
        job_root(spark, "refresh_by_batch", data_dir),
    )
    return refresh.run(max_batches)


def export_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary as JSON lines and return the records read back."""
    folder = f"{job_root(spark, 'export_json_records', data_dir)}/daily_summary_json"
    export_json(feed_daily_summary(spark, data_dir), folder)
    return read_json_records(spark, folder, "sale_date", "date")


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates whose revenue departs sharply from the same weekday in nearby weeks."""
    return timeseries.anomalous_days(feed_silver(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue forecast for the 28 days after the last summary date."""
    return timeseries.revenue_forecast(feed_silver(spark, data_dir))


def latest_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the newest delivered version of each sale, with batch and load time."""
    return silver.latest_silver(read_feed(spark, data_dir))


def load_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month of sale: median and 95th percentile hours from sale day to load."""
    return sketches.load_latency_percentiles(
        bronze_rows(read_feed(spark, data_dir), keep_lineage=True),
        read_table(spark, data_dir, "load_batches"),
    )


def region_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and region (unknown regions as ``other``): revenue and share of the month."""
    return reports.region_revenue_share(feed_silver(spark, data_dir))


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored product name with its normal form and canonical (most used) spelling."""
    return profiling.product_catalogue(read_feed(spark, data_dir))


def canonical_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product leaderboard with case, spacing and Unicode variants merged under one name."""
    feed = read_feed(spark, data_dir)
    return profiling.canonical_leaderboard(
        silver.silver_from_feed(feed), profiling.product_catalogue(feed)
    )


def late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date: revenue when the date first appeared, final revenue, and the change."""
    feed = read_feed(spark, data_dir)
    rows = silver.filter_valid_sales(bronze_rows(feed, keep_lineage=True))
    return profiling.late_corrections(
        silver.derive_revenue(rows),
        profiling.batch_sequence(feed, read_table(spark, data_dir, "load_batches")),
    )


# -- sales sent more than once --------------------------------------------------


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each sale with the time it was valid and what changed."""
    return versions.sale_history(read_feed(spark, data_dir))


def merge_feed_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the earlier silver snapshot up to date with the feed, keeping sales only it has."""
    store = stored_tables(spark, data_dir)
    current = versions.current_silver(read_feed(spark, data_dir))
    store.overwrite(versions.merge_silver(read_table(spark, data_dir, "silver_snapshot"), current), "silver_sales")
    return store.scan("silver_sales")


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Sales priced more than ``factor`` times above or below their product's median price."""
    return profiling.price_outliers(checkpointed(versions.current_silver(read_feed(spark, data_dir))), factor)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue by products gained and lost, units sold and prices."""
    return reports.revenue_bridge(versions.current_silver(read_feed(spark, data_dir)))


def stored_table_status(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Refresh the stored tables, then report their rows, newest sale date and freshness."""
    store = stored_tables(spark, data_dir)
    pipeline.refresh_from_latest_versions(read_feed(spark, data_dir), store)
    return pipeline.stored_table_status(store, as_of)


# -- estimates and comparisons ---------------------------------------------------


def revenue_nowcast(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Per sale week: revenue so far and what it will be once late sales are in."""
    return nowcast.revenue_nowcast(read_feed(spark, data_dir), as_of)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All totals and subtotals of sales by month, source feed and region."""
    deliveries = versions.current_deliveries(read_feed(spark, data_dir))
    return reports.sales_cube(deliveries, read_table(spark, data_dir, "load_batches"))


def batch_drift(spark: SparkSession, data_dir: str, alarm_rate: float = 0.001) -> DataFrame:
    """Load batches whose quantities or prices are spread unlike those of the batch before."""
    return drift.batch_drift(read_feed(spark, data_dir), read_table(spark, data_dir, "load_batches"), alarm_rate)


def misspelt_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product names that are one or two characters apart, the likely typing error first."""
    return misspellings.misspelt_names(checkpointed(profiling.normal_names(read_feed(spark, data_dir))))


def revenue_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a product's revenue moved to a lasting new level, price outliers left out."""
    rows = checkpointed(versions.current_silver(read_feed(spark, data_dir)))
    outliers = profiling.price_outliers(rows).select("sale_id")
    return breaks.revenue_breaks(checkpointed(rows.join(outliers, "sale_id", "left_anti")))


def propose_contract(spark: SparkSession, data_dir: str, tolerance: float = 0.03) -> DataFrame:
    """Contract rules that almost all rows of the feed and of the silver snapshot keep."""
    bronze = read_feed(spark, data_dir).select(*BRONZE_COLUMNS)
    snapshot = read_table(spark, data_dir, "silver_snapshot").select(*SILVER.names)
    return proposals.propose_rules(bronze, "bronze_sales", tolerance).unionByName(
        proposals.propose_rules(snapshot, "silver_sales", tolerance)
    )


def close_months(spark: SparkSession, data_dir: str, grace_days: int = 5) -> DataFrame:
    """Revenue posted per month and sale month; months stay as they are once closed."""
    return closing.close_months(read_feed(spark, data_dir), stored_tables(spark, data_dir), grace_days)
