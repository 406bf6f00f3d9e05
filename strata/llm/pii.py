"""Personal data: exact formats first, then identifiers that only their context gives away.

Formats (e-mail and IP addresses, card and phone numbers) are found by pattern and checked.
They are the seeds of a bootstrap: the two words before a seed form a lexical
pattern, and patterns and the instances that follow them form a graph over the
whole corpus. A pattern that nearly always introduces one kind of identifier passes that
kind on to the other long numbers it introduces ("card number 4000 1234 ..." with a
wrong check digit, a phone number without its country code). These then count for
their other patterns, and so on until nothing new is found.

Everything is a DataFrame expression, so the texts never leave the JVM. The graph holds
distinct pairs only: a passage copied very often counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import free_name, stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# Each equals the plain format, written so that no stretch of text is tried twice:
# possessive repeats, and a start only where a run begins or the last match ended.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers long enough to identify someone, in any of the usual groupings.
_NUMBER = r"(?:\G|(?<![0-9]))[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Cheap tests that a text must pass before it is searched for a kind.
_HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){11}",
    "phone": r"\+[0-9]",
    "number": r"[0-9](?:[\x20().-]{0,2}[0-9]){6}",
}
_SPAN = "array<struct<start:int,end:int,kind:string,value:string,pattern:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it for each item of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, both: Callable[[Column, Column], Column]) -> Column:
    """Each value combined with all before it. Doubles its reach in every pass, so ``n`` values take ``log n`` passes."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))

    def double(done: Column, n: Column) -> Column:
        reach = F.pow(F.lit(2), n).cast("int")
        return F.transform(done, lambda v, i: F.when(i >= reach, both(v, F.get(done, i - reach))).otherwise(v))

    return F.aggregate(passes, values, double)


def _find(text: Column, kind: str, pattern: str) -> Column:
    """All matches of ``pattern`` with their place and the two words before them."""
    whole = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    pieces = F.arrays_zip(
        F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(text, whole, F.lit(2)).alias("value")
    )

    def span(piece: Column) -> Column:
        before = F.reverse(F.regexp_extract(F.reverse(piece["gap"]), r"^\s*+(\S++\s++\S++)", 1))
        return F.struct(
            (piece["end"] - F.length(piece["value"])).alias("start"), piece["end"].alias("end"), F.lit(kind).alias("kind"),
            piece["value"].alias("value"), F.regexp_replace(F.lower(before), r"\s+", " ").alias("pattern"),
        )

    def placed(pieces: Column) -> Column:
        ends = _running(F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["value"])), lambda a, b: a + b)
        found = F.filter(F.arrays_zip(pieces["gap"].alias("gap"), pieces["value"].alias("value"), ends.alias("end")), lambda p: p["value"] != "")
        return F.transform(found, span)

    spans = _let(pieces, placed)
    if kind in KINDS:
        spans = F.filter(spans, lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(_HINTS[kind]), spans).otherwise(F.array()).cast(_SPAN)


def _below(values: Column, limit: Column) -> Column:
    """How many of the sorted ``values`` are less than ``limit``, by halving."""
    steps = F.array(*[F.lit(1 << n) for n in range(30, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(values, n + step - 1) < limit, n + step).otherwise(n))


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``: as many of these end before a span as begin before its end."""
    edges = F.struct(
        F.array_sort(F.transform(others, lambda s: s["start"])).alias("starts"), F.array_sort(F.transform(others, lambda s: s["end"])).alias("ends")
    )
    return _let(edges, lambda e: F.filter(spans, lambda s: _below(e["starts"], s["end"]) == _below(e["ends"], s["start"] + 1)))


def _ordered(spans: Column) -> Column:
    """Spans by start, then by kind as listed in :data:`KINDS`."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["end"], s["kind"]))


def _learn(graph: DataFrame, support: int, confidence: float) -> DataFrame:
    """``(value, kind)`` of the unlabelled instances that reliable patterns introduce.

    ``graph`` has distinct ``(pattern, value, kind)``, the kind null where unknown. Each
    round labels at least one more of its values, or is the last.
    """
    seeds = graph.where("kind is not null").select("value", "kind").distinct()
    found = seeds.limit(0)
    for n in count(1):
        known = seeds.unionAll(found)
        edges = graph.select("pattern", "value").distinct().join(known, "value", "left")
        by_kind = edges.groupBy("pattern", "kind").agg(F.countDistinct("value").alias("n"))
        scored = by_kind.groupBy("pattern").agg(
            F.sum("n").alias("all"), F.max(F.when(F.col("kind").isNotNull(), F.struct("n", "kind"))).alias("top")
        )
        good = scored.where((F.col("top.n") >= support) & (F.col("top.n") >= confidence * F.col("all"))).select("pattern", "top.kind", "top.n")
        new = stored(
            edges.where("kind is null").select("pattern", "value").join(good, "pattern")
            .groupBy("value").agg(F.max(F.struct("n", "kind")).alias("best")).select("value", "best.kind"),
            "identifiers",
        )
        if new.isEmpty():
            return found
        found = new if n == 1 else found.unionAll(new)
        if n % 16 == 0:  # keeps the plan short
            found = stored(found, "identifiers")


def find_personal_data(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    support: int = 5,
    confidence: float = 0.8,
) -> DataFrame:
    """``(<id_column>, text_key, base, spans)`` for every document.

    ``base`` holds the checked formats and ``spans`` these plus what context revealed,
    each as ``(start, end, kind)`` in code points, end exclusive, by start. A pattern is
    trusted when it introduces at least ``support`` different identifiers of one kind
    and these make up ``confidence`` of all long numbers and identifiers after it.

    ``text_key`` tells rows with equal ids but different texts apart. Null and empty
    texts have no spans, repeated rows are each returned, an empty table gives no
    rows, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    scan = documents.select(F.col(id_column).alias("id"), _key(F.col(id_column), text).alias("text_key"), text.alias("text"))
    scan = scan.select(
        "id", "text_key", F.concat(*[_find(F.col("text"), k, p) for k, p in _PATTERNS.items()]).alias("base"),
        _find(F.col("text"), "number", _NUMBER).alias("numbers"),
    )
    scan = scan.withColumn("numbers", _apart(F.col("numbers"), F.col("base")))
    scan = stored(scan, "identifiers")
    marks = scan.select("text_key", F.explode(F.concat("base", "numbers")).alias("m")).select("text_key", "m.*")
    marks = marks.withColumn("kind", F.when(F.col("kind") != "number", F.col("kind")))
    graph = stored(marks.where("pattern != ''").select("pattern", "value", "kind").distinct(), "patterns")
    learned = _learn(graph, support, confidence)
    extra = (
        marks.where("kind is null").drop("kind").join(learned, "value")
        .groupBy("text_key").agg(F.collect_set(F.struct("start", "end", "kind")).alias("extra"))
    )
    plain = F.transform("base", lambda s: F.struct(s["start"], s["end"], s["kind"]))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return scan.join(extra, "text_key", "left").select(
        F.col("id").alias(id_column), "text_key", _ordered(plain).alias("base"),
        _ordered(F.concat(plain, F.coalesce("extra", none))).alias("spans"),
    )


def _key(key: Column, text: Column) -> Column:
    return F.xxhash64(key, text)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each of the ``spans`` (by start) replaced by its kind; of overlapping ones the first counts.

    Reaching a place in a text takes time in proportion to its distance from the beginning, so
    the text is first cut into stretches of 64 spans.
    """
    reached = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    done = F.concat(F.array(F.lit(0)), reached)
    placed = F.filter(F.arrays_zip(spans.alias("span"), done.alias("done")), lambda p: p["span"].isNotNull() & (p["span"]["start"] >= p["done"]))

    def stretch(part: Column) -> Column:
        first = F.get(part, F.lit(0))["done"]
        words = F.substring(text, first + 1, F.element_at(part, -1)["span"]["start"] - first)

        def piece(words: Column, p: Column) -> Column:
            between = F.substring(words, p["done"] - first + 1, p["span"]["start"] - p["done"])
            return F.concat(between, F.lit("["), p["span"]["kind"], F.lit("]"))

        return _let(words, lambda w: F.array_join(F.transform(part, lambda p: piece(w, p)), ""))

    def joined(placed: Column) -> Column:
        heads = F.sequence(F.lit(1), F.size(placed), F.lit(64))
        return F.array_join(F.transform(heads, lambda head: _let(F.slice(placed, head, F.lit(64)), stretch)), "")

    return F.concat(_let(placed, joined), F.substring(text, F.array_max(reached) + 1, F.length(text)))


def redact(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with every identifier replaced by its kind in brackets, as ``[email]``.

    Columns, rows and all other text stay as they are. Null and empty texts hold nothing to
    replace; an empty table gives no rows; columns may have any names.
    """
    key, spans = free_name(documents, "text_key"), free_name(documents, "spans")
    found = find_personal_data(documents, id_column, text_column).where(F.size("spans") > 0)
    found = found.select(F.col("text_key").alias(key), F.col("spans").alias(spans)).dropDuplicates([key])
    text = F.col(text_column)
    masked = _let(F.col(spans), lambda s: _masked(text, s))
    keyed = documents.withColumn(key, _key(F.col(id_column), F.coalesce(text.cast("string"), F.lit(""))))
    joined = keyed.join(found, key, "left")
    return joined.withColumn(text_column, F.when(F.col(spans).isNotNull(), masked).otherwise(text)).drop(key, spans)
