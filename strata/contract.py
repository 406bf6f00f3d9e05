"""The sales data contract: loading it and resolving inherited layers.

A layer lists its columns with their type and value rules, its primary key, an
optional freshness limit and, for silver, the row rules. ``extends`` copies a
parent layer's columns (and their rules) before adding the layer's own.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from decimal import Decimal
from importlib import resources

from pyspark.sql import types as T

DEFAULT_CONTRACT = "sales_v1.json"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    nullable: bool = True
    minimum: Decimal | None = None
    enum: tuple[str, ...] | None = None
    min_length: int | None = None
    multiple_of: Decimal | None = None
    derivation: str | None = None
    format: str | None = None

    @property
    def spark_type(self) -> T.DataType:
        return spark_type(self.type)


@dataclass(frozen=True)
class Layer:
    name: str
    columns: dict[str, ColumnSpec]
    primary_key: tuple[str, ...] = ()
    freshness_column: str | None = None
    freshness_minutes: int | None = None
    row_rules: tuple[dict, ...] = field(default_factory=tuple)

    @property
    def required(self) -> list[str]:
        return list(self.columns)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type) for c in self.columns.values()])

    def rules(self, action: str) -> list[str]:
        return [r["rule"] for r in self.row_rules if r["action"] == action]


class Contract:
    def __init__(self, document: dict):
        self.document = document
        self._raw = document["layers"]

    @classmethod
    def load(cls, path: str | None = None) -> Contract:
        """Load a contract file, or the packaged sales contract."""
        if path is None:
            text = resources.files("strata.contracts").joinpath(DEFAULT_CONTRACT).read_text()
        else:
            with open(path, encoding="utf-8") as handle:
                text = handle.read()
        return cls(json.loads(text))

    @property
    def layer_names(self) -> list[str]:
        return list(self._raw)

    def layer(self, name: str) -> Layer:
        raw = self._raw[name]
        columns: dict[str, ColumnSpec] = {}
        rules: list[dict] = []
        if "extends" in raw:
            parent = self.layer(raw["extends"])
            columns.update(parent.columns)
            rules.extend(parent.row_rules)
        for column_name, spec in raw.get("columns", {}).items():
            columns[column_name] = _column(column_name, spec)
        rules.extend(raw.get("row_rules", []))
        freshness = raw.get("freshness") or {}
        return Layer(
            name=name,
            columns=columns,
            primary_key=tuple(raw.get("primary_key", ())),
            freshness_column=freshness.get("column"),
            freshness_minutes=freshness.get("minutes", raw.get("freshness_minutes")),
            row_rules=tuple(rules),
        )


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a contract type name such as ``bigint`` or ``decimal(10,2)``."""
    name = name.strip().lower()
    if name.startswith("decimal(") and name.endswith(")"):
        precision, scale = (int(p) for p in name[len("decimal("):-1].split(","))
        return T.DecimalType(precision, scale)
    return _SIMPLE_TYPES[name]


def _column(name: str, spec: dict) -> ColumnSpec:
    def dec(key):
        return Decimal(spec[key]) if key in spec else None

    return ColumnSpec(
        name=name,
        type=spec["type"],
        nullable=spec.get("nullable", True),
        minimum=dec("minimum"),
        enum=tuple(spec["enum"]) if "enum" in spec else None,
        min_length=spec.get("min_length"),
        multiple_of=dec("multiple_of"),
        derivation=spec.get("derivation"),
        format=spec.get("format"),
    )
