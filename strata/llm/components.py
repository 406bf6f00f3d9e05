"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node reachable.

    ``links`` has two columns of one type; direction, repeats and self-links do not
    matter. Alternates two steps until nothing changes: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones. Chains
    halve each time, so the number of passes grows with the logarithm of the
    longest chain. A node with very many links is reduced to one minimum before
    it is shuffled, and its links are spread by adaptive skew-join splitting.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        outward = (
            both.join(lowest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        outward = stored(outward, "outward")
        lowest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = (
            outward.join(lowest, "node")
            .where(F.col("root") != F.col("low"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        edges = stored(inward.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), "links")
