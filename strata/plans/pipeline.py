"""End-to-end layer jobs: validated bronze load, full refresh and run metrics.

Order of work in a refresh: validate bronze (nothing is written if a check
fails), write bronze, build silver from the *stored* bronze, then both gold
tables from the *stored* silver. Readers see all new tables
at once, when the last is complete, so a run that stops changes nothing and can be repeated. Run figures are
collected with ``DataFrame.observe`` while the tables are written, so they cost
no extra scan and always describe the run that wrote the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.contract import Contract
from strata.operators import gold, silver
from strata.operators.quality import check_not_null, layer_report, table_report
from strata.operators.versions import is_complete
from strata.schemas import BRONZE_COLUMNS, REPORT
from strata.session import checkpointed
from strata.sources.feed import bronze_rows
from strata.sources.tables import TableStore

LAYER_ORDER = ("bronze_sales", "silver_sales", "gold_daily_summary", "gold_top_products")

RUN_METRICS = T.StructType(
    [
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("min_sale_date", T.DateType()),
        T.StructField("max_sale_date", T.DateType()),
        T.StructField("date_range", T.StringType()),
        T.StructField("rows_enriched", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("avg_unit_price", T.DecimalType(18, 2)),
        T.StructField("days_covered", T.LongType()),
        T.StructField("product_count", T.LongType()),
    ]
)

WRITTEN = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


class LoadRejected(RuntimeError):
    """A load failed its checks; nothing was written. ``report`` holds the check rows."""

    def __init__(self, table: str, report: list[Row]):
        failed = [f"{r.check_name}({r.column_name})={r.violations}" for r in report if not r.passed]
        super().__init__(f"{table} load rejected: {', '.join(failed)}")
        self.table = table
        self.report = report


def bronze_load_report(bronze: DataFrame) -> DataFrame:
    """Not-null on every bronze column and uniqueness of ``sale_id``, in one pass."""
    return table_report(bronze, "bronze_sales", check_not_null(BRONZE_COLUMNS), key=("sale_id",))


def validate_or_raise(report: DataFrame, table: str) -> DataFrame:
    """Evaluate a (small) report; raise ``LoadRejected`` if any check failed."""
    rows = report.collect()
    if not all(r.passed for r in rows):
        raise LoadRejected(table, rows)
    return report.sparkSession.createDataFrame(rows, REPORT)


def load_bronze(bronze: DataFrame, store: TableStore) -> DataFrame:
    """Replace stored bronze with typed rows, all or nothing; return the load report."""
    report = validate_or_raise(bronze_load_report(bronze), "bronze_sales")
    store.overwrite(bronze.select(*BRONZE_COLUMNS), "bronze_sales")
    return report


@dataclass
class RunFigures:
    """Rows and revenue of each table written, and the figures stored as ``run_metrics``."""

    rows: dict[str, int]
    revenue: dict[str, Decimal | None]
    metrics: Row


def write_layers(bronze: DataFrame, store: TableStore, quarantine: DataFrame | None = None) -> RunFigures:
    """Write bronze, silver and both gold tables in order, observing run figures.

    Silver is built from the bronze just written, gold from the silver just written. Readers
    see the new tables together when all are complete, ``quarantine`` included if given.
    """
    seen = {name: Observation(name) for name in (*LAYER_ORDER, "quarantine")}
    rows = F.count(F.lit(1)).alias("rows")
    with store.update() as update:
        if quarantine is not None:
            update.write(quarantine.observe(seen["quarantine"], rows), "quarantine")
        dates = F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date")
        update.write(bronze.select(*BRONZE_COLUMNS).observe(seen["bronze_sales"], rows, *dates), "bronze_sales")
        sums = F.sum("revenue").alias("revenue"), F.sum("unit_price").alias("prices")
        built = silver.build_silver(update.scan("bronze_sales"))
        update.write(built.observe(seen["silver_sales"], rows, *sums), "silver_sales")
        stored_silver = update.scan("silver_sales")
        daily = gold.build_daily_summary(stored_silver).orderBy("sale_date")
        total = F.sum("daily_revenue").alias("revenue")
        update.write(daily.observe(seen["gold_daily_summary"], rows, total), "gold_daily_summary")
        top = gold.build_top_products(stored_silver).orderBy("rank", "product")
        total = F.sum("total_revenue").alias("revenue")
        update.write(top.observe(seen["gold_top_products"], rows, total), "gold_top_products")
        found = {name: seen[name].get for name in LAYER_ORDER}
        b, s = found["bronze_sales"], found["silver_sales"]
        metrics = Row(
            rows_loaded=b["rows"],
            min_sale_date=b["min_date"],
            max_sale_date=b["max_date"],
            date_range=_date_range(b["min_date"], b["max_date"]),
            rows_enriched=s["rows"],
            total_revenue=_cents(s["revenue"]),
            avg_unit_price=_mean_half_up(s["prices"], s["rows"]),
            days_covered=found["gold_daily_summary"]["rows"],
            product_count=found["gold_top_products"]["rows"],
        )
        update.write(store.spark.createDataFrame([metrics], RUN_METRICS), "run_metrics")
    if quarantine is not None:
        found["quarantine"] = seen["quarantine"].get
    revenue = {name: _cents(figures.get("revenue")) for name, figures in found.items()}
    return RunFigures({name: figures["rows"] for name, figures in found.items()}, revenue, metrics)


def full_refresh(bronze: DataFrame, store: TableStore) -> DataFrame:
    """Validate bronze, then rebuild all four layer tables; one row per table written."""
    load_report = bronze_load_report(bronze)
    validate_or_raise(load_report, "bronze_sales")
    figures = write_layers(bronze, store)
    return bronze.sparkSession.createDataFrame(
        [(name, figures.rows[name]) for name in LAYER_ORDER], WRITTEN
    )


REFRESHED = T.StructType(WRITTEN.fields + [T.StructField("revenue", T.DecimalType(38, 2))])


def refresh_from_latest_versions(feed: DataFrame, store: TableStore) -> DataFrame:
    """Rebuild all layers from each sale's newest version; one row per stored table.

    A newest version with a null in a bronze column, or a price that does not fit the
    bronze type, is stored in ``quarantine``; no older version takes its place.
    The rest must pass the bronze checks before any table is replaced.
    """
    newest = checkpointed(silver.latest_versions(feed).withColumn("complete", is_complete()))
    bronze = bronze_rows(newest.where("complete"))
    validate_or_raise(bronze_load_report(bronze), "bronze_sales")
    written = write_layers(bronze, store, newest.where(~F.col("complete")).drop("complete"))
    rows = [(name, n, written.revenue[name]) for name, n in written.rows.items()]
    return feed.sparkSession.createDataFrame(rows, REFRESHED)


TABLE_STATUS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("latest_sale_date", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("limit_minutes", T.IntegerType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def stored_table_status(store: TableStore, as_of: datetime | None = None, contract: Contract | None = None) -> DataFrame:
    """Rows, newest sale date and freshness of each stored layer at ``as_of`` (default: now).

    Only stored tables are read. A table passes while its last write, as the store's log
    has it, is no older than the contract allows; a missing one does not pass.
    """
    contract = contract or Contract.load()
    clock = (as_of or datetime.now(timezone.utc)).timestamp()
    written = store.versions()
    rows = []
    for name in LAYER_ORDER:
        limit = contract.layer(name).freshness_minutes
        if not store.exists(name):
            rows.append((name, 0, None, None, limit, False))
            continue
        table = store.scan(name)
        latest = F.max("sale_date") if "sale_date" in table.columns else F.lit(None).cast("date")
        count, day = table.agg(F.count(F.lit(1)), latest).first()
        entry = written.get(name)
        fresh = entry is not None and clock - entry.micros / 1e6 <= 60 * limit
        rows.append((name, count, day, entry and entry.written_at, limit, fresh))
    return store.spark.createDataFrame(rows, TABLE_STATUS)


def written_tables(spark: SparkSession) -> DataFrame:
    """The (empty) list of tables a refresh wrote when it stopped before any write."""
    return spark.createDataFrame([], WRITTEN)


def validate_contract(
    layers: dict[str, DataFrame], as_of, contract: Contract | None = None
) -> DataFrame:
    """Evaluate every rule of the contract on each given layer; one report for all."""
    contract = contract or Contract.load()
    reports = [
        layer_report(frame, contract.layer(name), as_of=as_of, table_name=name)
        for name, frame in layers.items()
    ]
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def _date_range(low: date | None, high: date | None) -> str | None:
    if low is None or high is None:
        return None
    return f"{low.isoformat()} → {high.isoformat()}"


def _cents(value) -> Decimal | None:
    return None if value is None else Decimal(value).quantize(Decimal("0.01"))


def _mean_half_up(total, count: int) -> Decimal | None:
    """Exact mean in whole cents, rounded half up (away from zero) once."""
    if total is None or not count:
        return None
    cents = int(Decimal(total) * 100)
    magnitude = (2 * abs(cents) + count) // (2 * count)
    return Decimal(magnitude if cents >= 0 else -magnitude).scaleb(-2)
