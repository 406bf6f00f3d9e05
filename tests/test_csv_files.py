"""CSV landing folders: numbering, header matching, strict parsing and quarantine."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from strata.plans import csv_load
from strata.plans.pipeline import LoadRejected
from strata.sources import csv_files
from strata.sources.tables import TableStore

HEADER = "sale_id,sale_date,product,region,quantity,unit_price"
SWAPPED = "sale_id,sale_date,region,product,unit_price,quantity"


def write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    # Made-up deliveries with deliberately broken lines.
    write(folder, "store/2026/one.csv", [
        "\ufeff" + HEADER + "\r",
        "1,2026-03-30,Kettle,APAC,7,20.25\r",
        '2,2026-03-30,"Rug, ""round""",EMEA,3,98.995\r',
        "3,2026-02-30,Desk,APAC,1,10.00\r",
        "4,2026-4-1,Desk,APAC,1,10.00\r",
        "5,2026-04-11,Desk,APAC,3.0,10.00\r",
        "6,2026-04-11,Desk,APAC, 4,10.00\r",
        "7,2026-04-11,Desk,APAC,1,$5.00\r",
        '8,2026-04-11,Desk,APAC,1,"1,234.50"\r',
        "9,2026-04-11,Desk,,1,1e3\r",
        "10,2026-04-11,Desk,APAC,1\r",
        "",
        "11,2026-04-12,Lamp,EMEA,-2,-3.5\r",
        "11,2026-04-12,Lamp,EMEA,-2,-3.5\r",
    ])
    write(folder, "web/two.csv", [
        SWAPPED,
        "20,2026-05-01,LATAM,Chair,9.99,4",
        "21,2026-05-02,APAC,,1.00,1",
        "abc,2026-05-02,APAC,Chair,1.00,1",
    ])
    return folder


def test_lines_are_numbered_per_file(spark, landing):
    lines = csv_files.read_lines(spark, landing)
    got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    assert got[("store/2026/one.csv", 1)].lstrip("\ufeff").startswith("sale_id")
    assert got[("store/2026/one.csv", 12)] == ""
    assert got[("web/two.csv", 4)].startswith("abc,")
    assert len(got) == 14 + 4


def test_parsed_rows_match_by_header_name(spark, landing):
    rows = csv_load.ingest_csv_folder(spark, landing)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in rows.collect()}
    assert got == {
        ("store/2026/one.csv", 2): (1, dt.date(2026, 3, 30), "Kettle", "APAC", 7, Decimal("20.25")),
        ("store/2026/one.csv", 3): (2, dt.date(2026, 3, 30), 'Rug, "round"', "EMEA", 3, Decimal("99.00")),
        ("store/2026/one.csv", 13): (11, dt.date(2026, 4, 12), "Lamp", "EMEA", -2, Decimal("-3.50")),
        ("store/2026/one.csv", 14): (11, dt.date(2026, 4, 12), "Lamp", "EMEA", -2, Decimal("-3.50")),
        ("web/two.csv", 2): (20, dt.date(2026, 5, 1), "Chair", "LATAM", 4, Decimal("9.99")),
    }


def test_quarantine_keeps_every_failing_line(spark, landing, scratch_dir):
    quarantine = os.path.join(scratch_dir, "quarantine")
    csv_load.ingest_csv_folder(spark, landing, quarantine)
    bad = {(r.file_name, r.line_no): r.reasons for r in spark.read.parquet(quarantine).collect()}
    assert sorted(n for f, n in bad if f == "store/2026/one.csv") == [4, 5, 6, 7, 8, 9, 10, 11]
    assert bad[("store/2026/one.csv", 10)] == ["empty region", "invalid unit_price"]
    assert bad[("store/2026/one.csv", 11)] == ["field count"]
    assert bad[("web/two.csv", 3)] == ["empty product"]
    assert bad[("web/two.csv", 4)] == ["invalid sale_id"]


def test_format_report_counts_raw_values(spark, landing):
    report = {r.column_name: r.violations for r in csv_load.csv_format_report(spark, landing).collect()}
    assert report == {
        "sale_id": 1, "sale_date": 2, "product": 0, "region": 0,
        "quantity": 2, "unit_price": 3, "_line": 1,
    }


def test_load_from_files_is_all_or_nothing(spark, landing, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    with pytest.raises(LoadRejected) as failure:
        csv_load.load_bronze_from_files(spark, landing, store)
    report = {(r.check_name, r.column_name): r.violations for r in failure.value.report}
    assert report[("parse", "_line")] == 9
    assert report[("not_null", "region")] == 1
    assert report[("not_null", "product")] == 1
    assert report[("primary_key", "sale_id")] == 1
    assert not store.exists("bronze_sales")

    clean = os.path.join(scratch_dir, "clean")
    write(clean, "ok.csv", [HEADER, "1,2026-03-30,Kettle,APAC,7,20.25"])
    csv_load.load_bronze_from_files(spark, clean, store)
    assert store.scan("bronze_sales").count() == 1


def test_line_numbers_hold_across_file_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "big")
    lines = [HEADER] + [f"{i},2026-01-01,P{i},EMEA,1,1.00" for i in range(1, 30_001)]
    write(folder, "big.csv", lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = csv_files.read_lines(spark, folder)
        assert csv_files.scan_lines(spark, folder).rdd.getNumPartitions() > 5
        wrong = numbered.where(f"line_no > 1 and line != concat(line_no - 1, ',2026-01-01,P', line_no - 1, ',EMEA,1,1.00')")
        assert wrong.count() == 0
        assert numbered.count() == len(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


# -- brute force over the feed_lines test table --------------------------------

INTEGER = re.compile(r"-?[0-9]+")
PRICE = re.compile(r"-?[0-9]+(\.[0-9]{1,3})?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def brute_force_parse(files: dict[str, list[str]]) -> set[tuple]:
    """A plain-Python reading of the same parsing rules."""
    result = set()
    for name, lines in files.items():
        header = next(csv.reader([lines[0].removeprefix("\ufeff").removesuffix("\r")]))
        for number, line in enumerate(lines[1:], start=2):
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                continue
            value = dict(zip(header, fields))
            try:
                row = (
                    name, number, _integer(value["sale_id"], 63), _date(value["sale_date"]),
                    _text(value["product"]), _text(value["region"]),
                    _integer(value["quantity"], 31), _price(value["unit_price"]),
                )
            except ValueError:
                continue
            result.add(row)
    return result


def _integer(text: str, bits: int) -> int:
    if not INTEGER.fullmatch(text) or not -(2**bits) <= int(text) < 2**bits:
        raise ValueError(text)
    return int(text)


def _date(text: str) -> dt.date:
    if not DATE.fullmatch(text):
        raise ValueError(text)
    return dt.date.fromisoformat(text)


def _text(text: str) -> str:
    if text == "":
        raise ValueError(text)
    return text


def _price(text: str) -> Decimal:
    if not PRICE.fullmatch(text):
        raise ValueError(text)
    try:
        value = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation as error:
        raise ValueError(text) from error
    if abs(value) >= Decimal("100000000") or abs(Decimal(text)) >= Decimal("1000000000"):
        raise ValueError(text)
    return value


def test_feed_lines_parse_like_brute_force(spark, medium_dir, scratch_dir):
    table = pd.read_parquet(os.path.join(medium_dir, "feed_lines.parquet"))
    table = table.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    files = {name: list(group["line"]) for name, group in table.groupby("file_name")}
    folder = os.path.join(scratch_dir, "feed")
    for name, lines in files.items():
        write(folder, name, lines)
    got = {tuple(r) for r in csv_load.ingest_csv_folder(spark, folder).collect()}
    assert got == brute_force_parse(files)


def test_long_quoted_fields_and_file_names_with_spaces(spark, scratch_dir):
    name = 'Box, "large" ' * 2000
    quoted = name.replace('"', '""')
    write(scratch_dir, "late+new files/a b.csv", [HEADER, f'1,2026-04-10,"{quoted}",AMER,2,1.50', '2,2026-04-10,5" pipe,AMER,2,1.50', "3,short"])
    rows = csv_load.ingest_csv_folder(spark, scratch_dir).collect()
    assert [(r.file_name, r.line_no, r.product) for r in rows] == [("late+new files/a b.csv", 2, name)]
    report = {r.column_name: r.violations for r in csv_load.csv_format_report(spark, scratch_dir).collect()}
    assert report["_line"] == 1
