"""Export of report rows as JSON records for consumers outside the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def json_records(frame: DataFrame) -> Column:
    """One JSON object per row: dates as ``yyyy-MM-dd``, decimals as JSON numbers."""
    return F.to_json(F.struct(*[F.col(c) for c in frame.columns]), {"dateFormat": "yyyy-MM-dd"})


def export_json(frame: DataFrame, folder: str) -> None:
    """Write one JSON object per line to text files in ``folder`` (replacing it)."""
    frame.select(json_records(frame).alias("value")).write.mode("overwrite").text(folder)


def read_json_records(spark: SparkSession, folder: str, key: str, key_type: str) -> DataFrame:
    """Read exported records back as ``(key, record)``, the key parsed from each object."""
    lines = spark.read.text(folder)
    key_value = F.get_json_object("value", f"$.{key}").cast(key_type)
    return lines.select(key_value.alias(key), F.col("value").alias("record"))
