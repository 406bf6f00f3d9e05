"""Jobs over a landing folder of headered CSV sales files.

``ingest_csv_folder`` keeps every line that parses and quarantines the rest;
``load_bronze_from_files`` is all or nothing: any malformed line, empty field or
repeated sale id fails the load before stored bronze is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import keys_seen_twice
from strata.plans.pipeline import LoadRejected
from strata.schemas import BRONZE_COLUMNS, REPORT
from strata.sources import csv_files
from strata.sources.tables import TableStore


def analyse_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of the CSV files under ``folder``, split, typed and judged."""
    lines = csv_files.number_lines(csv_files.scan_lines(spark, folder), folder)
    return csv_files.parse_lines(lines)


def ingest_csv_folder(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Parsed, bronze-typed rows of every CSV file under ``folder``.

    Lines that do not parse are written (file name, line number, text, reasons)
    to the ``quarantine`` folder when one is given.
    """
    analysed = analyse_folder(spark, folder)
    if quarantine is not None:
        csv_files.quarantined_lines(analysed).write.mode("overwrite").parquet(quarantine)
    return csv_files.parsed_rows(analysed)


def csv_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per bronze column, raw values that do not fit the declared type or format."""
    return csv_files.format_report(analyse_folder(spark, folder))


def files_load_report(analysed: DataFrame) -> DataFrame:
    """Load report for CSV files: unparsable lines, empty fields, repeated sale ids.

    Line-level counts need no shuffle by id; the key check groups the ids of parsed
    lines alone.
    """
    counts = [F.count_if(F.col("malformed")).alias("parse")]
    counts += [F.count_if(F.coalesce(F.col(f"empty_{n}"), F.lit(False))).alias(n) for n in BRONZE_COLUMNS]
    twice = keys_seen_twice(analysed.where("parsed"), ["sale_id"]).select(F.count(F.lit(1))).scalar()
    totals = analysed.agg(*counts).select("*", twice.alias("primary_key"))
    entries = [("parse", "_line", "parse")]
    entries += [("not_null", n, n) for n in BRONZE_COLUMNS]
    entries += [("primary_key", "sale_id", "primary_key")]
    structs = [
        F.struct(
            F.lit("bronze_sales").alias("table_name"),
            F.lit(check).alias("check_name"),
            F.lit(column).alias("column_name"),
            F.coalesce(F.col(source), F.lit(0)).cast("long").alias("violations"),
        )
        for check, column, source in entries
    ]
    return totals.select(F.inline(F.array(*structs))).withColumn("passed", F.col("violations") == 0)


def load_bronze_from_files(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace stored bronze with the parsed CSV rows, all or nothing; return the report."""
    analysed = analyse_folder(spark, folder)
    rows = files_load_report(analysed).collect()
    if not all(r.passed for r in rows):
        raise LoadRejected("bronze_sales", rows)
    store.overwrite(csv_files.parsed_rows(analysed).select(*BRONZE_COLUMNS), "bronze_sales")
    return spark.createDataFrame(rows, REPORT)
