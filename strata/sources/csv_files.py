"""Headered CSV sales files in a landing folder: line numbering, parsing, quarantine.

Files may order the six bronze columns differently, start with a byte-order mark
or end lines with a carriage return, so Spark's own CSV reader (which matches a
schema by position) is not used. Instead the folder is read as text, one row per
line, and each line is split, unquoted and typed with built-in expressions:

* Line numbers come from the scan itself. Every file split (block) is read in
  order inside one task, so a line's position in its block plus the number of
  lines in the file's earlier blocks is its line number. Large files stay
  splittable; no file is ever gathered into one task.
* The header (line 1) of each file rides on the same per-split table, so every
  line meets its header in the numbering join: no extra pass, no join on file
  name. That table has one row per split, which adaptive execution broadcasts
  when it is small.
* A field is valid only when it fits the bronze type exactly: plain integers,
  ``yyyy-MM-dd`` calendar dates, plain decimals with at most three places.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import cents_or_null
from strata.schemas import BRONZE_COLUMNS
from strata.session import checkpointed

# A field with the comma before it: quoted with doubled inner quotes, or free of quotes.
# Possessive repeats, so long fields need neither a deep stack nor a second look.
_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

PLAIN_INTEGER = r"^-?[0-9]+$"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PRICE_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,3})?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

PARSED_COLUMNS = ("file_name", "line_no", *BRONZE_COLUMNS)


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text rows of every file under ``folder`` with file, split and position.

    Lines are split on ``\\n`` only, so a trailing ``\\r`` stays in the text. The
    result is saved: positions then stay the same for every later pass.
    """
    return checkpointed(
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("position"),
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: ``(file_name, line_no, line)``.

    ``file_name`` is the file's path relative to ``folder``; ``line_no`` starts at 1.
    """
    return number_lines(scan_lines(spark, folder), folder).drop("header")


def number_lines(raw: DataFrame, folder: str) -> DataFrame:
    """Turn ``(path, block, line, position)`` scan rows into numbered lines.

    Each row also carries ``header``, the field names of its file's first line.
    Numbers come from one small aggregate per file split (line count, first
    position); the header is the line at its file's first position. No text is
    sorted or grouped for either.
    """
    blocks = raw.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("lines"), F.min("position").alias("first")
    )
    firsts = blocks.where(F.col("block") == 0).select("path", F.col("first").alias("position"))
    headers = raw.join(firsts, ["path", "position"]).select("path", header_fields(F.col("line")).alias("header"))
    same_file = Window.partitionBy("path")
    earlier = same_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path",
        "block",
        "first",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("offset"),
    ).join(headers, "path", "left")
    numbered = raw.join(offsets, ["path", "block"])
    line_no = F.col("offset") + F.col("position") - F.col("first") + 1
    return numbered.select(
        relative_name(F.col("path"), folder).alias("file_name"),
        line_no.cast("int").alias("line_no"),
        "line",
        "header",
    )


def relative_name(path: Column, folder: str) -> Column:
    """A scanned file's path relative to the folder that was read."""
    root = urlparse(folder).path.rstrip("/") + "/"
    # Paths come percent-encoded; a plus sign in them is a plus sign.
    plain = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.element_at(F.split(plain, re.escape(root), 2), -1)


def clean_text(line: Column, line_no: Column) -> Column:
    """Line text without a trailing carriage return and, on line 1, a byte-order mark."""
    text = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)


def header_fields(line: Column) -> Column:
    """Column names of a header line: byte-order mark and CR removed, unquoted."""
    return F.transform(split_fields(clean_text(line, F.lit(1))), unquote)


def split_fields(text: Column) -> Column:
    """Split a CSV line on commas outside quotes (raw fields, quotes kept).

    Joined by commas the fields give the line again, unless its quoting is broken.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """The value of one raw field: outer quotes removed, doubled quotes halved."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, '^"|"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def computed_once(frame: DataFrame, columns: dict[str, Column], keep: list[str]) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    The optimizer would otherwise inline an aliased expression into every place
    that uses it, repeating the regular-expression splits many times per line;
    producing the values from a one-row generator keeps them computed once.
    """
    packed = F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    return frame.select(*keep, F.inline(packed))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Analyse data lines of headered CSV files, matching columns by header name.

    ``lines`` has ``(file_name, line_no, line)`` and, when it comes from
    :func:`number_lines`, ``header``; without it the header (line 1 of each
    file) is joined back by file name. Returns one row per non-blank data line
    with the typed bronze values, whether each field was empty or invalid, and
    the line's status. Blank lines are skipped.
    """
    if "header" not in lines.columns:
        firsts = lines.where(F.col("line_no") == 1).select(
            "file_name", header_fields(F.col("line")).alias("header")
        )
        lines = lines.join(firsts, "file_name", "left")
    text = clean_text(F.col("line"), F.col("line_no"))
    split = computed_once(
        lines.where(F.col("line_no") > 1),
        {"text": text, "raw_fields": split_fields(text)},
        ["file_name", "line_no", "line", "header"],
    ).where(F.col("text") != "")
    split = computed_once(
        split,
        {
            "well_formed": F.array_join("raw_fields", ",") == F.col("text"),
            "fields": F.transform("raw_fields", unquote),
        },
        ["file_name", "line_no", "line", "header"],
    )
    count_ok = F.coalesce(F.size("fields") == F.size("header"), F.lit(False))
    shaped = F.col("well_formed") & count_ok
    columns = {"shaped": shaped, "count_ok": count_ok, "well_formed": F.col("well_formed")}
    for name in BRONZE_COLUMNS:
        position = F.coalesce(F.array_position("header", F.lit(name)), F.lit(0)).cast("int")
        columns[f"raw_{name}"] = F.when(shaped & (position > 0), F.element_at("fields", position))
    data = computed_once(split, columns, ["file_name", "line_no", "line"])

    raw_columns = [f"raw_{n}" for n in BRONZE_COLUMNS]
    data = computed_once(
        data,
        {name: _typed_value(name, F.col(f"raw_{name}")) for name in BRONZE_COLUMNS},
        ["file_name", "line_no", "line", "shaped", "count_ok", "well_formed", *raw_columns],
    )
    flags = []
    for name in BRONZE_COLUMNS:
        raw = F.col(f"raw_{name}")
        flags += [
            (raw == "").alias(f"empty_{name}"),
            ((raw != "") & F.col(name).isNull()).alias(f"invalid_{name}"),
        ]
    data = data.select("*", *flags)
    missing_header = F.lit(False)
    for name in BRONZE_COLUMNS:
        missing_header = missing_header | (F.col("shaped") & F.col(f"raw_{name}").isNull())
    any_invalid = missing_header
    any_empty = F.lit(False)
    for name in BRONZE_COLUMNS:
        any_invalid = any_invalid | F.coalesce(F.col(f"invalid_{name}"), F.lit(False))
        any_empty = any_empty | F.coalesce(F.col(f"empty_{name}"), F.lit(False))
    return data.withColumns(
        {
            "malformed": ~F.col("shaped") | any_invalid,
            "has_empty": any_empty,
            "parsed": F.col("shaped") & ~any_invalid & ~any_empty,
        }
    )


def _typed_value(name: str, raw: Column) -> Column:
    """The bronze-typed value of a raw field, or null when it does not fit exactly."""
    if name == "sale_id":
        return F.when(raw.rlike(PLAIN_INTEGER), raw.try_cast("long"))
    if name == "quantity":
        return F.when(raw.rlike(PLAIN_INTEGER), raw.try_cast("int"))
    if name == "sale_date":
        return F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    if name == "unit_price":
        return F.when(raw.rlike(PRICE_DECIMAL), cents_or_null(raw.try_cast("decimal(12,3)")))
    return F.when(raw != "", raw)


def parsed_rows(analysed: DataFrame) -> DataFrame:
    """Data lines whose six fields all parse, typed to bronze with file and line."""
    return analysed.where("parsed").select(*PARSED_COLUMNS)


def quarantined_lines(analysed: DataFrame) -> DataFrame:
    """Data lines that do not parse, with file name, line number, text and reasons."""
    reasons = F.array_compact(
        F.array(
            F.when(~F.col("well_formed"), F.lit("malformed quoting")),
            F.when(F.col("well_formed") & ~F.col("count_ok"), F.lit("field count")),
            *[
                F.when(F.coalesce(F.col(f"empty_{n}"), F.lit(False)), F.lit(f"empty {n}"))
                for n in BRONZE_COLUMNS
            ],
            *[
                F.when(F.coalesce(F.col(f"invalid_{n}"), F.lit(False)), F.lit(f"invalid {n}"))
                for n in BRONZE_COLUMNS
            ],
            *[
                F.when(F.col("shaped") & F.col(f"raw_{n}").isNull(), F.lit(f"no column {n}"))
                for n in BRONZE_COLUMNS
            ],
        )
    )
    return analysed.where(~F.col("parsed")).select(
        "file_name", "line_no", "line", reasons.alias("reasons")
    )


def format_report(analysed: DataFrame) -> DataFrame:
    """Raw values that do not fit the declared type or date format, per column.

    Only lines with the header's field count are looked at; ``_line`` counts the
    others. Empty fields are not counted. Names and regions always fit.
    """
    shaped = F.col("shaped")
    fits = {
        "sale_id": lambda v: v.rlike(PLAIN_INTEGER) & v.try_cast("long").isNotNull(),
        "sale_date": lambda v: v.rlike(ISO_DATE)
        & F.try_to_date(v, "yyyy-MM-dd").isNotNull(),
        "product": lambda v: F.lit(True),
        "region": lambda v: F.lit(True),
        "quantity": lambda v: v.rlike(PLAIN_INTEGER) & v.try_cast("int").isNotNull(),
        "unit_price": lambda v: v.rlike(PLAIN_DECIMAL),
    }
    counts = [
        F.count_if(shaped & (F.col(f"raw_{n}") != "") & ~fits[n](F.col(f"raw_{n}"))).alias(n)
        for n in BRONZE_COLUMNS
    ]
    counts.append(F.count_if(~F.col("count_ok")).alias("_line"))
    totals = analysed.agg(*counts)
    entries = [
        F.struct(F.lit(n).alias("column_name"), F.col(n).alias("violations"))
        for n in (*BRONZE_COLUMNS, "_line")
    ]
    return totals.select(F.inline(F.array(*entries))).withColumn(
        "passed", F.col("violations") == 0
    )
