"""Stored layer tables, replaced or extended several at a time in one step.

A table is one or more Parquet folders under a root folder. Writers put new rows into new
folders and then add one record to a log, which names the folders that now make up each
table. Readers follow the log, so they see all tables of an update or none: a job that stops
halfway leaves every table as it was, and nobody meets a table that is missing or half written.
Earlier folders stay for readers that began before; nothing here deletes them. One writer
at a time may update the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import TABLES

#: One row per table of an update: the folders that make up the table from then on.
LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("micros", T.LongType()),
    ]
)


class TableStore:
    """The four layer tables (and any helper tables) kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str, schema: T.StructType | None = None) -> T.StructType:
        if schema is not None:
            return schema
        if table not in TABLES:
            raise KeyError(f"no schema known for table {table!r}; pass one")
        return TABLES[table]

    def versions(self) -> dict[str, Row]:
        """The newest log row of each table that was ever written through an update."""
        try:
            log = self.spark.read.schema(LOG).parquet(self.path("_log"))
        except AnalysisException as error:
            if _is_missing_path(error):
                return {}
            raise
        newest = log.groupBy("table_name").agg(F.max_by(F.struct("folders", "written_at", "micros"), "micros").alias("v"))
        return {row.table_name: row.v for row in newest.collect()}

    def _read(self, folders: list[str], table: str, schema: T.StructType | None) -> DataFrame:
        return self.spark.read.schema(self.schema(table, schema)).parquet(*map(self.path, folders))

    def scan(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of a stored table as they are now; fails if it does not exist."""
        version = self.versions().get(table)
        return self._read(version.folders if version else [table], table, schema)

    def exists(self, table: str, schema: T.StructType | None = None) -> bool:
        """Whether the table was ever stored (it may be empty)."""
        try:
            self.scan(table, schema or TABLES.get(table, T.StructType()))
        except AnalysisException as error:
            if _is_missing_path(error):
                return False
            raise
        return True

    def scan_or_empty(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """A table not built yet reads as no rows; any other error is raised."""
        if self.exists(table, schema):
            return self.scan(table, schema)
        return self.spark.createDataFrame([], self.schema(table, schema))

    def ensure(self, table: str, schema: T.StructType | None = None) -> None:
        """Create an empty typed table if absent; leave an existing one alone."""
        if not self.exists(table, schema):
            self.overwrite(self.spark.createDataFrame([], self.schema(table, schema)), table)

    @contextmanager
    def update(self) -> Iterator[Update]:
        """Write several tables that readers get to see together, when the block ends.

        If the block raises, all tables stay as they were.
        """
        update = Update(self)
        yield update
        update.commit()

    def overwrite(self, frame: DataFrame, table: str) -> None:
        """Replace every row of ``table`` with ``frame`` in one step."""
        with self.update() as update:
            update.write(frame, table)


class Update:
    """Tables written so far in an update, which only the update itself can read."""

    def __init__(self, store: TableStore):
        self.store = store
        self.before = store.versions()
        self.folders: dict[str, list[str]] = {}

    def write(self, frame: DataFrame, table: str) -> None:
        """Replace every row of ``table`` with ``frame``."""
        folder = f"{table}_{uuid.uuid4().hex}"
        frame.write.parquet(self.store.path(folder))
        self.folders[table] = [folder]

    def append(self, frame: DataFrame, table: str) -> None:
        """Add the rows of ``frame`` to ``table``; the rows it has are not copied."""
        held = self.folders.get(table) or (self.before[table].folders if table in self.before else [])
        self.write(frame, table)
        self.folders[table] = [*held, *self.folders[table]]

    def scan(self, table: str, schema: T.StructType | None = None, newest: bool = False) -> DataFrame:
        """The rows that ``table`` will have once the update is complete, or only those written last."""
        return self.store._read(self.folders[table][-1:] if newest else self.folders[table], table, schema)

    def commit(self) -> None:
        """Show all written tables to readers: one file in the log names them."""
        last = max((version.micros for version in self.before.values()), default=0)
        micros = max(int(datetime.now(timezone.utc).timestamp() * 1e6), last + 1)
        moment = datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)
        rows = [(table, folders, moment, micros) for table, folders in self.folders.items()]
        if rows:
            self.store.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(self.store.path("_log"))


def _is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else None
    return condition == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error)
