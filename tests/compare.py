"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with a view of every table in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        con.execute(f"""CREATE VIEW "{path.stem}" AS SELECT * FROM read_parquet('{path}')""")
    return con


def normalize(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("float", "nan")
        return ("float", round(value, 9))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("dec", Decimal(value).normalize() if value != 0 else Decimal(0))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(frame) -> list[tuple]:
    rows = [tuple(normalize(v) for v in row) for row in frame.collect()]
    return sorted(rows, key=sort_key)


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = connect(data_dir)
    rows = [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]
    return sorted(rows, key=sort_key)


def duck_columns(sql: str, data_dir: str) -> list[str]:
    con = connect(data_dir)
    return [d[0] for d in con.execute(sql).description]


def assert_same(frame, sql: str, data_dir: str) -> None:
    got = spark_rows(frame)
    want = duck_rows(sql, data_dir)
    assert frame.columns == duck_columns(sql, data_dir), (frame.columns, duck_columns(sql, data_dir))
    assert len(got) == len(want), (len(got), len(want))
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set]
    extra = [r for r in got if r not in want_set]
    assert not missing and not extra, {"missing": missing[:5], "extra": extra[:5]}
