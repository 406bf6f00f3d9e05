"""Product names that differ by one or two characters, found without comparing all pairs.

Two edits touch at most two of three parts of a name, so one part survives, moved by at most
two places. Names meet on such parts and on their length; only then is their distance computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(index: Column, length: Column) -> tuple[Column, Column]:
    """Start and size of a third of a name of that length."""
    start = F.floor(index * length / 3).cast("int")
    return start, F.floor((index + 1) * length / 3).cast("int") - start


def misspelt_names(names: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of the names in ``(name, rows)`` at most ``edits`` (1 or 2) characters apart.

    The rarer name comes first, as ``name``; of equally frequent ones ``likely_name`` is the
    smaller. Every such pair is returned once; ``names`` must hold each name once.
    """
    thirds = F.explode(F.array(*map(F.lit, range(3))))
    own = names.select("name", "rows", F.length("name").alias("length")).withColumn("part", thirds)
    start, size = _part(F.col("part"), F.col("length"))
    parts = own.select("length", "part", F.xxhash64(F.substring("name", start + 1, size)).alias("text"), F.struct("name", "rows").alias("a"))
    moves = [(less, move) for less in range(edits + 1) for move in range(-edits, edits + 1)]
    sought = names.withColumn("move", F.explode(F.array(*[F.struct(F.lit(x).alias("less"), F.lit(y).alias("by")) for x, y in moves])))
    sought = sought.withColumn("part", thirds).withColumn("length", F.length("name") - F.col("move.less")).where("length > 0")
    start, size = _part(F.col("part"), F.col("length"))
    place = start + F.col("move.by")
    found = sought.where((place >= 0) & (place + size <= F.length("name"))).select(
        "length", "part", F.xxhash64(F.substring("name", place + 1, size)).alias("text"), F.struct("name", "rows").alias("b")
    )
    pairs = found.distinct().join(parts, ["length", "part", "text"])
    # Of two names of one length, both look for the other.
    longer = F.length("b.name") > F.length("a.name")
    pairs = pairs.where(longer | (F.length("b.name") == F.length("a.name")) & (F.col("a.name") < F.col("b.name")))
    near = pairs.select("a", "b").distinct().withColumn("distance", F.levenshtein("a.name", "b.name", edits)).where("distance > 0")
    first = (F.col("a.rows") < F.col("b.rows")) | (F.col("a.rows") == F.col("b.rows")) & (F.col("a.name") > F.col("b.name"))
    rare, usual = F.when(first, F.col("a")).otherwise(F.col("b")), F.when(first, F.col("b")).otherwise(F.col("a"))
    return near.select(rare.alias("rare"), usual.alias("usual"), "distance").select(
        F.col("rare.name").alias("name"), F.col("usual.name").alias("likely_name"), "distance",
        F.col("rare.rows").alias("name_rows"), F.col("usual.rows").alias("likely_rows"),
    )
