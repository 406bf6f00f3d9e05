"""How document filters interact: what each removes in every order, and its fair share.

Filters hide each other: one that runs late has little left to remove. Each set of filters (a
coalition) has a value, the documents that fail at least one of its filters. All
figures follow from these values: a step of an order removes the difference of two
coalitions, and a filter's Shapley value is the potential of all filters minus the
potential without it. The documents are read once and reduced to one count per
part and set of failed filters.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

REPORT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)

#: Counts by part and set of failed filters, filter i being bit i of ``failed``.
MEASURES = ("documents", "good", "toxic")


def text_rules(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: too short, repetitive, upper case, or holding symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def count_failures(
    documents: DataFrame,
    labels: DataFrame,
    rules=text_rules,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "source",
) -> DataFrame:
    """``(part, failed, documents, good, toxic)``: one row per part and set of failed filters.

    The last filter, after those of ``rules``, fails every text that a smaller id has too.
    Null texts and parts count as empty. Of rows that repeat both id and text, one is first.
    A document without label is neither good nor toxic; one with several labels is what any
    of them says. Copies are counted per task before they are shuffled, so a text with very
    many copies is no burden.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    conditions = list(rules(F.col("text")).values())
    failed = sum((c.cast("int") * (1 << i) for i, c in enumerate(conditions)), F.lit(0))
    rows = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), text.alias("text")
    ).select("id", "part", failed.alias("failed"), F.sha2("text", 256).alias("copy_of"))
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = rows.join(marks, "id", "left").fillna(0, ["good", "toxic"])
    alike = marked.groupBy("copy_of", "part", "failed", "good", "toxic").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id")
    )
    order = Window.partitionBy("copy_of").orderBy(F.asc_nulls_last("id"), "part", "good", "toxic")
    first = (F.row_number().over(order) == 1).cast("int")
    repeat = 1 << len(conditions)
    both = F.array(
        F.struct(F.col("failed"), F.col("first").cast("long").alias("n")),
        F.struct((F.col("failed") + repeat).alias("failed"), (F.col("n") - F.col("first")).alias("n")),
    )
    split = alike.withColumn("first", first).select("part", "good", "toxic", F.inline(both))
    return split.where("n > 0").groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def potentials(values: list[int]) -> list[int]:
    """Potential of every coalition, times the number of orders of all players.

    A coalition is a set of bits. Its potential is its value plus the potentials of
    the coalitions with one player less, divided by its size; with that factor it is whole.
    """
    players = (len(values) - 1).bit_length()
    scale = factorial(players)
    result = [0] * len(values)
    for coalition in range(1, len(values)):
        without = sum(result[coalition ^ (1 << i)] for i in range(players) if coalition >> i & 1)
        result[coalition] = (scale * values[coalition] + without) // coalition.bit_count()
    return result


def audit_filters(counts: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from the result of :func:`count_failures`.

    ``kept`` and ``removed``: documents after and by this step. ``redundant``: those that fail
    its filter but were removed earlier. ``unique_fails``: those that fail only its filter.
    ``good_lost``, ``toxic_lost``: removed documents with that label. ``shapley``: what the filter
    removes, summed over all orders. No documents give no rows.
    """
    everything = (1 << len(names)) - 1

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lost = {
            m: [int(rows[m][rows["failed"] & coalition != 0].sum()) for coalition in range(everything + 1)] for m in MEASURES
        }
        value, total, potential = lost["documents"], int(rows["documents"].sum()), potentials(lost["documents"])
        lines = []
        for order in permutations(range(len(names))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed, good, toxic = (lost[m][after] - lost[m][before] for m in MEASURES)
                alone = value[everything] - value[everything ^ 1 << i]
                share = potential[everything] - potential[everything ^ 1 << i]
                name = "".join(names[j] for j in order)
                lines.append((key[0], name, step, total - value[after], removed, value[1 << i] - removed, alone, good, toxic, share))
                before = after
        return pd.DataFrame(lines, columns=[field.split()[0] for field in REPORT.split(", ")])

    return counts.groupBy("part").applyInPandas(report, REPORT)


#: The same report in SQL over ``documents`` and ``labels``: every order applied step by step.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 50 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 5 * length(body) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY body) THEN 'E' ELSE '' END AS failed
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) r(step)
), outcomes AS (
    SELECT part, good, toxic, failed, filter_order, step, letter, contains(failed, letter) AS fails,
           translate(earlier, failed, '') <> earlier AS gone
    FROM failures, steps
), counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (WHERE NOT gone AND NOT fails) AS kept,
           count(*) FILTER (WHERE NOT gone AND fails) AS removed,
           count(*) FILTER (WHERE gone AND fails) AS redundant,
           count(*) FILTER (WHERE failed = letter) AS unique_fails,
           count(*) FILTER (WHERE NOT gone AND fails AND good) AS good_lost,
           count(*) FILTER (WHERE NOT gone AND fails AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted
"""
