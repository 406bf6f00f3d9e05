"""Main text of web pages, by markup and by comparing pages of the same site.

Each page is cut into lines (its blocks of text), without what the markup names as menu,
advert, form and the like. All pages are sorted by host and path, so that the most similar
addresses of a site lie next to each other, and aligned with the nearer neighbour by longest
common subsequence. Lines that both have are the site's furniture and are deleted. Pages of a
host with equal lines are copies: they take part once and share the result.

The markup then settles what the comparison cannot know. Lines inside an ``<article>`` or
``<main>`` are the author's own words even where another page repeats them, so they stay,
and the text of a page that has them is nothing else.

The comparison needs only a hash of each line, so texts are moved once, to meet its result.
Sorting is by range, so a host with very many pages is spread over many tasks. Pages where
two tasks meet are compared afterwards, so results do not depend on the number of tasks.
"""

from __future__ import annotations

import html as references
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg\b(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>
    |<(script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*+>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/][^>]*+>""",
    re.S | re.I | re.X,
)
#: Elements that never hold an article's text.
_FURNITURE = {
    "head", "nav", "menu", "header", "footer", "aside", "form", "button", "select", "dialog", "audio", "video", "canvas",
    "object", "annotation", "annotation-xml",
}
#: Words that say the same of any element, as its whole class, id or role.
_LABEL = re.compile(
    r"""ads?|adsbygoogle|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|sidebar|menu|navbar|nav|navigation|breadcrumbs?
    |header|masthead|footer|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|signup|login|comments?|disqus|replies|respond
    |share|sharing|social|related|recommended|widget|complementary|contentinfo|search""",
    re.X,
)
#: Words that such a label may also have ("site-header", "comments-area"). Any other changes its meaning ("with-sidebar").
_BESIDE = {
    "area", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons", "inner", "item", "items",
    "left", "link", "links", "list", "main", "media", "mobile", "page", "posts", "primary", "right", "secondary", "section", "site", "slot",
    "text", "thread", "top", "unit", "wrap", "wrapper",
}
_LABELLED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "mfrac", "mi", "mn", "mo", "mover", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtext",
    "munder", "munderover", "semantics", "svg",
}


@lru_cache(1 << 14)
def _names_furniture(labels: str) -> bool:
    for label in labels.lower().replace("side-bar", "sidebar").split():
        words = [w for w in re.split("[-_0-9]+", label) if w]
        named = [bool(_LABEL.fullmatch(w)) for w in words]
        if any(named) and all(n or w in _BESIDE for n, w in zip(named, words, strict=True)):
            return True
    return False


def _marked(name: str, attributes: str) -> bool:
    """Whether an element is furniture by its name or labels."""
    if name in _FURNITURE:
        return True
    if "=" not in attributes or name in ("html", "body", "article", "main"):
        return False
    labels = {k.lower(): a or b or c for k, a, b, c in _LABELLED.findall(attributes)}
    # Ids of headings and sections are link targets and name what the text is about.
    if name not in ("div", "ul", "ol") or "section" in labels.get("class", "").split():
        labels.pop("id", None)
    return any(map(_names_furniture, labels.values()))


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """Text blocks outside marked furniture, and which of them lie in an article.

    An article can also stand in an element that is marked as furniture: a form around
    the whole page, or a teaser beside the text. It counts if no other article has text
    and it is longer than the text outside.
    """
    lines: list[str] = []
    inside: list[int] = []
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]  # name, furniture, article (2) or one in furniture (1)
    words: list[str] = []
    at = 0

    def end_line() -> None:
        line = " ".join("".join(words).split())
        words.clear()
        if line:
            lines.append(line)
            inside.append(open_tags[-1][2])

    for token in _TOKEN.finditer(page):
        if token.start() > at and not open_tags[-1][1]:
            words.append(references.unescape(page[at : token.start()]))
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_line()
        if token[2]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == name:
                    if any(t[0] not in _INLINE for t in open_tags[depth:]):
                        end_line()
                    del open_tags[depth:]
                    break
        elif name not in _VOID and not token[4].endswith("/"):
            _, skipped, article = open_tags[-1]
            if name in ("article", "main") and not (skipped and any(t[0] == "article" for t in open_tags)):
                skipped, article = False, 1 if skipped or article == 1 else 2
            if name == "p" and open_tags[-1][0] == "p":
                open_tags.pop()
            open_tags.append((name, skipped or _marked(name, token[4]), article))
    if not open_tags[-1][1]:
        words.append(references.unescape(page[at:]))
    end_line()
    sizes = [sum(len(line) for line, kind in zip(lines, inside, strict=True) if kind == k) for k in range(3)]
    if sizes[2] or sizes[1] <= sizes[0]:
        kept = [i for i, kind in enumerate(inside) if kind != 1]
        return [lines[i] for i in kept], [inside[i] == 2 for i in kept]
    return lines, [kind == 1 for kind in inside]


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which items of ``a`` belong to a longest common subsequence with ``b``.

    Halves ``a`` and splits ``b`` where both halves match best, so memory stays linear.
    """
    shared = np.zeros(len(a), bool)
    if not len(a) or not len(b):
        return shared
    if len(a) == 1:
        shared[0] = (b == a[0]).any()
        return shared
    half = len(a) // 2
    split = int((_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
    shared[:half] = common_lines(a[:half], b[:split])
    shared[half:] = common_lines(a[half:], b[split:])
    return shared


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Longest common subsequence of ``a`` with every beginning of ``b``."""
    row = np.zeros(len(b) + 1, np.int64)
    for item in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], np.where(b == item, row[:-1] + 1, 0)))
    return row


def _alike(a: str, b: str) -> int:
    """Length of the common beginning of two addresses."""
    same = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        same += 1
    return same


def _parse(batches):
    """Arrow function: the ``lines`` of every page, and which are its author's ``own``."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            pages = [page_lines(page.as_py() or "") for page in part.column("html")]
            columns = [part.column(c) for c in ("id", "url", "host", "path")]
            columns += [pa.array([p[0] for p in pages], pa.list_(pa.string())), pa.array([p[1] for p in pages], pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "host", "path", "lines", "own"])


#: Pages on their way through the comparison.
_COMPARED = "host string, path string, key bigint, lines array<bigint>, wanted boolean, shared array<boolean>"


def _compare(whole: bool):
    """Arrow function over different pages sorted by host and path: which lines each wanted one shares.

    Unless a task sees the ``whole`` order, its first and last page have neighbours in other tasks.
    These two are returned with their lines instead of a result, and so are, not wanted, the pages next to them.
    """

    def shared_lines(before, current, after):
        host, path, key, lines, wanted = current
        if not wanted:
            return []
        near = [p for p in (before, after) if p and p[0] == host]
        other = max(near, key=lambda p: _alike(p[1], path))[3] if near else []
        return [(host, path, key, None, True, common_lines(np.array(lines, np.int64), np.array(other, np.int64)))]

    def batch_of(rows):
        types = {"host": pa.string(), "path": pa.string(), "key": pa.int64(), "lines": pa.list_(pa.int64()), "wanted": pa.bool_(), "shared": pa.list_(pa.bool_())}
        columns = list(zip(*rows, strict=True)) or [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))

    def run(batches):
        before = current = None
        seen = 0
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                after = tuple(batch.column(c)[i].as_py() for c in ("host", "path", "key", "lines", "wanted"))
                if seen == 1 and not whole:
                    rows.append((*current, None))
                elif seen:
                    rows += shared_lines(before, current, after)
                    if seen == 2 and not whole:
                        rows.append((*current[:4], False, None))
                before, current = current, after
                seen += 1
                if len(rows) >= 500:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)
        if whole and seen:
            yield batch_of(shared_lines(before, current, None))
        elif seen:
            yield batch_of([(*current, None)] + ([(*before[:4], False, None)] if seen > 3 else []))

    return run


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(<id_column>, url, text)`` for every page; ``text`` is its blocks joined by one space.

    A null or empty page, or one without text of its own, gives an empty text. Pages
    without a host form a site of their own. Repeated rows are each returned; an
    empty table gives no rows; other columns are ignored.
    """
    url = F.col(url_column).cast("string")
    address = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    rows = pages.select(
        F.col(id_column).alias("id"), url.alias("url"), F.lower(F.regexp_extract(address, r"^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1).alias("path"), F.col(html_column).cast("string").alias("html"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    parsed = rows.mapInArrow(_parse, f"id {kind}, url string, host string, path string, lines array<string>, own array<boolean>")
    parsed = parsed.withColumn("key", F.xxhash64("lines", "own"))
    # An author's words equal no line of a page whose markup does not tell them apart.
    hashes = F.zip_with("lines", "own", lambda line, own: F.xxhash64(line, own)).alias("lines")
    hashed = stored(parsed.where(F.size("lines") > 0).select("host", "path", "key", hashes), "pages")
    different = hashed.groupBy("host", "key").agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
    different = different.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    different = different.select("host", "path", "key", "lines", F.lit(True).alias("wanted"))
    inner = stored(different.mapInArrow(_compare(False), _COMPARED), "page-lines")
    # At most four pages of each task are left, few enough for one.
    edges = inner.where("shared is null").drop("shared").coalesce(1).sortWithinPartitions("host", "path", "key")
    compared = inner.unionAll(edges.mapInArrow(_compare(True), _COMPARED)).where("shared is not null").select("host", "key", "shared")
    kept = F.when(F.exists("own", lambda own: own), F.col("own")).otherwise(F.transform("shared", lambda shared: ~shared))
    found = parsed.drop("path").join(compared, ["host", "key"], "left").withColumn("kept", kept)
    words = F.filter("lines", lambda line, i: F.get("kept", i))
    return found.select(F.col("id").alias(id_column), "url", F.coalesce(F.array_join(words, " "), F.lit("")).alias("text"))
