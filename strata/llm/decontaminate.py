"""Find benchmark passages inside training documents, edited copies included.

Seed and extend: word n-grams of the test items are looked up in every document; where
one occurs, the words around it are aligned with the whole item (Smith-Waterman), and
the share of the item's words found in order decides. Everyday phrases seed as well; most
of these places lack too many of the item's words in any order and are not aligned.

The test items are the query side. They are read in blocks of bounded size, and every
block meets all documents where these lie: the documents are never shuffled, so one
passage copied into a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, combine, find_words, slices, utf8, window_hashes, word_hashes

#: Benchmark text (bytes) held by every task at a time.
BLOCK_BYTES = 8 << 20
#: Seeds, or words around them, that a task examines at a time.
PLACES = 1 << 20
#: One point of an alignment's score; the words matched are counted below it.
SCORE = 1 << 20

_FOLD = LOWER.copy()
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def folded(data: np.ndarray) -> np.ndarray:
    """Letters in lower case (Latin-1 accents included), punctuation as spaces."""
    plain = _FOLD[data]
    accent = np.flatnonzero((plain[1:] >= 0x80) & (plain[1:] <= 0x9E) & (plain[:-1] == 0xC3) & (plain[1:] != 0x97)) + 1
    plain[accent] += 32
    return plain


class Items(NamedTuple):
    """Test items of one block: their word hashes and their seeds, sorted by hash."""

    ids: list
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray
    size: int


def _read_items(rows: list, size: int) -> Items:
    data, offsets = utf8(pa.array([r["text"] for r in rows], pa.string()))
    data = folded(data)
    words = find_words(data, offsets)
    hashes = word_hashes(data, words)
    seeds = window_hashes(hashes, size)
    place = np.arange(len(seeds))
    inside = words.row[place] == words.row[place + size - 1] if len(seeds) else np.zeros(0, bool)
    place = place[inside]
    order = np.argsort(seeds[place], kind="stable")
    place = place[order]
    item = words.row[place] if len(place) else place
    return Items([r["id"] for r in rows], hashes, words.bounds, seeds[place], item, place - words.bounds[item], size)


def _hits(items: Items, bloom: np.ndarray, hashes: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    """Places in the text where a seed begins, and where its first entry is in ``items.seeds``."""
    grams = window_hashes(hashes, items.size)
    place = np.flatnonzero(bloom[(grams & np.uint64(len(bloom) - 1)).astype(np.intp)])
    first = np.searchsorted(items.seeds, grams[place])
    real = items.seeds[np.minimum(first, len(items.seeds) - 1)] == grams[place]
    place, first = place[real], first[real]
    inside = words.row[place] == words.row[place + items.size - 1]
    return place[inside], first[inside]


def _bloom(items: Items) -> np.ndarray:
    """A table by the low bits of a hash: false means that no seed has them."""
    table = np.zeros(1 << 21, bool)
    table[(items.seeds & np.uint64(len(table) - 1)).astype(np.intp)] = True
    return table


def alignment_scores(items: np.ndarray, regions: np.ndarray):
    """Smith-Waterman over rows of word hashes: the best local alignment ending in each column.

    A match scores 2, a mismatch or gap -1. Score and matches share one integer
    (``SCORE`` is one point), so the best score wins and the matches of its path come
    along. Padding must differ between the two sides.
    """
    match, miss = 2 * SCORE + 1, -SCORE
    slope = np.arange(items.shape[1]) * SCORE
    row = np.zeros(items.shape, np.int64)
    for column in regions.T:
        step = np.where(items == column[:, None], match, miss)
        step[:, 1:] += row[:, :-1]
        step = np.maximum(np.maximum(step, row + miss), 0)
        row = np.maximum.accumulate(step + slope, axis=1) - slope
        yield row.max(axis=1)


def align(items: np.ndarray, regions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local score of each row and the words matched in it."""
    best = np.zeros(len(items), np.int64)
    for ending in alignment_scores(items, regions):
        best = np.maximum(best, ending)
    return best // SCORE, best % SCORE


def _shared_words(items: Items):
    """Function: how many words of an item a region of a text holds, in any order.

    No alignment of the two can match more.
    """
    lengths = np.diff(items.bounds)
    keys, owned = np.unique(combine(np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64), items.words), return_counts=True)
    table = np.zeros(1 << 23, bool)
    table[(keys & np.uint64(len(table) - 1)).astype(np.intp)] = True

    def count(item: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.zeros(len(item), np.int64)
        for part in _portions(high - low, PLACES):
            size = (high - low)[part]
            region = np.repeat(np.arange(len(size)), size)
            word = np.arange(len(region)) + np.repeat(low[part] - np.cumsum(size) + size, size)
            key = combine(item[part].astype(np.uint64)[region], hashes[word])
            near = np.flatnonzero(table[(key & np.uint64(len(table) - 1)).astype(np.intp)])
            at = np.minimum(np.searchsorted(keys, key[near]), len(keys) - 1)
            real = keys[at] == key[near]
            pair, n = np.unique(region[near[real]] * len(keys) + at[real], return_counts=True)
            total[part] = np.bincount(pair // len(keys), np.minimum(n, owned[pair % len(keys)]), len(size))
        return total

    return count


def _portions(sizes: np.ndarray, limit: int):
    """Slices of consecutive entries whose sizes sum up to at most ``limit``, or one larger entry."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")))
        yield slice(start, stop)
        start = stop


def _search(items: Items, similarity: float, kind: pa.DataType):
    """Arrow function: ``(id, item, score, similarity, word)`` of the items each text holds."""
    bloom = _bloom(items)
    lengths = np.diff(items.bounds)
    shared_words = _shared_words(items)

    def extend(words, hashes, place, first, copies, best) -> None:
        """Align the items around their seeds; ``best`` takes the best place of each row and item."""
        entry = np.repeat(first, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        item = items.seed_item[entry]
        begin = np.repeat(place, copies) - items.seed_place[entry]
        row = words.row[np.repeat(place, copies)]
        order = np.lexsort((begin, item, row))
        item, begin, row = item[order], begin[order], row[order]
        # Seeds of one copy point at nearly the same beginning; edits shift it a little.
        slack = lengths[item] // 4 + 2
        fresh = np.ones(len(order), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > slack[1:])
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(order)) - 1
        low = np.maximum(begin[heads] - slack[heads], words.bounds[row[heads]])
        high = np.minimum(begin[tails] + lengths[item[heads]] + slack[heads], words.bounds[row[heads] + 1])
        item, row = item[heads], row[heads]
        enough = shared_words(item, hashes, low, high) / lengths[item] >= similarity
        item, row, low, high = item[enough], row[enough], low[enough], high[enough]
        by_size = np.argsort(np.maximum(lengths[item], high - low), kind="stable")
        at = 0
        while at < len(by_size):
            wide = 256
            group = by_size[at : at + wide]
            while len(group) > 1 and len(group) * int(lengths[item[group]].max()) > 1 << 20:
                group = group[: len(group) // 2]
            at += len(group)
            left = padded(items.words, items.bounds[item[group]], lengths[item[group]], 1)
            right = padded(hashes, low[group], high[group] - low[group], 2)
            score, matched = align(left, right)
            for g, s, m in zip(group.tolist(), score.tolist(), matched.tolist(), strict=True):
                share = m / lengths[item[g]]
                key = (int(row[g]), int(item[g]))
                if share >= similarity and (share, s) > best.get(key, (0.0, 0, 0))[:2]:
                    best[key] = (share, s, int(low[g] - words.bounds[row[g]]))

    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            data = folded(data)
            words = find_words(data, offsets)
            hashes = word_hashes(data, words)
            place, first = _hits(items, bloom, hashes, words)
            copies = np.searchsorted(items.seeds, items.seeds[first], "right") - first
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            # All seeds of a row stay together.
            heads = np.flatnonzero(np.diff(words.row[place], prepend=-1))
            for rows in _portions(np.add.reduceat(copies, heads) if len(heads) else heads, PLACES):
                seeds = slice(heads[rows.start], heads[rows.stop] if rows.stop < len(heads) else len(place))
                extend(words, hashes, place[seeds], first[seeds], copies[seeds], best)
            keys = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array([k[0] for k in keys], pa.int64())),
                    pa.array([items.ids[k[1]] for k in keys], kind),
                    pa.array([best[k][1] for k in keys], pa.int64()),
                    pa.array([best[k][0] for k in keys], pa.float64()),
                    pa.array([best[k][2] for k in keys], pa.int64()),
                ],
                names=["id", "item", "score", "similarity", "word"],
            )

    return run


def padded(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, filler: int) -> np.ndarray:
    """Stretches of ``values`` as rows of equal width, filled up with ``filler``."""
    width = int(lengths.max()) if len(lengths) else 0
    place = starts[:, None] + np.arange(width)
    inside = np.arange(width) < lengths[:, None]
    return np.where(inside, values[np.minimum(place, len(values) - 1)], np.uint64(filler))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(<id_column>, <item_column>, score, similarity, word)`` for each leaked item.

    ``similarity`` is the share of the item's words that its best alignment matches in
    the document, ``score`` the alignment's score and ``word`` about where in
    the document (counted in words) the passage begins. Every place that has
    ``seed_words`` words of an item in a row is examined, however often they occur.

    Letter case and punctuation are ignored. Null or empty documents hold nothing;
    items of fewer than ``seed_words`` words (or null) cannot be told from ordinary
    language and match nothing. Repeated rows on either side are each reported. Other
    columns are ignored; an empty table on either side gives no rows.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    id_type, item_type = (x.schema["id"].dataType.simpleString() for x in (texts, items))
    schema = f"id {id_type}, item {item_type}, score bigint, similarity double, word bigint"
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = int(size // BLOCK_BYTES) + 1
    found = documents.sparkSession.createDataFrame([], schema)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        kind = rows.limit(0).toArrow().schema.field("id").type
        known = _read_items(rows.collect(), seed_words)
        if not len(known.seeds):
            continue
        found = found.unionAll(texts.mapInArrow(_search(known, similarity, kind), schema))
    return found.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "score", "similarity", "word")
