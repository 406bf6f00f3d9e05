"""Spelling variants: rare words that are one edit away from a much more frequent one.

Near words are found by scanning sorted word lists. Going down a list, the rows of the
edit matrix that belong to the prefix shared with the word before are kept, only the three
cells around the diagonal are computed, and all words that continue a prefix already two edits
away are skipped.

To spread the lists, a word is cut into a few regions. One edit lies in one region, so near
words agree in everything else; each list holds the words that agree outside one region. Such
a list is small however large the vocabulary, since its words differ in a few letters only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Letters of a region, and the most regions a word is cut into.
REGION, MOST_REGIONS = 2, 8

#: Words compared with their lists at a time; bounds the memory of a task.
SLICE = 5_000


def shared_prefixes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Letters that each word has in common with the one before it; -1 at the start of a list."""
    shared = np.where(np.diff(lists, prepend=-1) != 0, -1, 0)
    same, depth = np.flatnonzero(shared == 0), 0
    while len(same):
        same = same[(sizes[same] > depth) & (sizes[same - 1] > depth)]
        same = same[letters[starts[same] + depth] == letters[starts[same - 1] + depth]]
        depth += 1
        shared[same] = depth
    return shared


def one_edit_apart(words: list[str], lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words that one insertion, deletion or replacement separates, both ways round.

    ``words`` are sorted within each of the ``lists`` (ascending numbers); only words of one list are
    compared. All words go down their lists together, a letter at a time: a range of words
    with a common prefix has one row of the edit matrix, which its parts go on from.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le") + bytes(12), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    shared = shared_prefixes(letters, starts, sizes, lists)

    def letter(word, place):
        return np.where((place >= 0) & (place < sizes[word]), letters[np.maximum(starts[word] + place, 0)], 0)

    for at in range(0, len(words), SLICE):
        word = np.arange(at, min(at + SLICE, len(words)))
        low, high = np.searchsorted(lists, lists[word]), np.searchsorted(lists, lists[word], "right")
        # Edits between the prefix and as many letters of the word, less one, and plus one.
        left, middle, right = np.full(len(word), 2), np.zeros(len(word), int), np.ones(len(word), int)
        depth = 0
        while len(word):
            gap = sizes[word] - depth
            edits = np.select([gap == 0, gap == -1, gap == 1], [middle, left, right], 2)
            found = (sizes[low] == depth) & (edits == 1)
            yield word[found], low[found]
            # Cut each range where the next letter changes; a word that ends here has none.
            cuts = np.append(np.flatnonzero(shared <= depth), len(words))
            first = np.searchsorted(cuts, low)
            parts = np.searchsorted(cuts, high) - first
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts - first, parts)
            word, left, middle, right = (np.repeat(x, parts) for x in (word, left, middle, right))
            low, high = cuts[part], cuts[part + 1]
            following = letter(low, depth)
            left = np.minimum(left + (following != letter(word, depth - 1)), middle + 1)
            middle = np.minimum(np.minimum(middle + (following != letter(word, depth)), right + 1), left + 1)
            right = np.minimum(right + (following != letter(word, depth + 1)), middle + 1)
            near = (sizes[low] > depth) & (np.minimum(np.minimum(left, middle), right) < 2)
            word, low, high, left, middle, right = (x[near] for x in (word, low, high, left, middle, right))
            depth += 1


def whole_lists(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted batches cut so that no list is divided, and the number of the list of each row."""
    held = None
    for batch in chain(batches, [None]):
        rows = held if batch is None else batch if held is None else pa.concat_batches([held, batch])
        if rows is None or not rows.num_rows:
            continue
        changes = np.zeros(rows.num_rows, bool)
        for column in rows.columns[:keys]:
            changes[1:] |= np.diff(column.to_numpy()) != 0
        lists = np.cumsum(changes)
        end = rows.num_rows if batch is None else int(np.searchsorted(lists, lists[-1]))
        held = rows.slice(end)
        # A word alone in its list has no near word there.
        several = np.bincount(lists)[lists] > 1
        several[end:] = False
        yield rows.filter(pa.array(several)), lists[several]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, lists in whole_lists(batches, keys=4):
        length, low, high, _ = (column.to_numpy() for column in rows.columns[:4])
        inner, words = rows.column("inner").to_pylist(), rows.column("word").to_pylist()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for a, b in one_edit_apart(inner, lists):
            fits = np.minimum(sizes[a], sizes[b]) == length[a]
            a, b = a[fits], b[fits]
            kept = []
            for i, j, start, end, size in zip(a.tolist(), b.tolist(), low[a].tolist(), high[a].tolist(), length[a].tolist(), strict=True):
                shorter, longer = sorted((inner[i], inner[j]), key=len)
                # A letter added at the end of a region is also one added at the start of the next.
                again = end < size and len(shorter) < len(longer) and longer.startswith(shorter)
                kept.append(not again and words[i][:start] == words[j][:start])
            a, b = pa.array(a[kept] if kept else a), pa.array(b[kept] if kept else b)
            yield pa.record_batch([rows.column("word").take(a), rows.column("word").take(b), rows.column("n").take(b)], ["word", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``(word, n)`` one edit apart, both ways round."""
    # Of two near words the shorter has this word's length or one letter less.
    lengths = F.array(F.length("word") - 1, F.length("word"))
    regions = F.least(F.greatest(F.ceil(F.col("length") / REGION), F.lit(1)), F.lit(MOST_REGIONS)).cast("int")
    cut = (
        vocabulary.where("word != ''").select("word", "n", F.explode(lengths).alias("length"))
        .withColumn("regions", regions)
        .withColumn("region", F.explode(F.sequence(F.lit(0), F.col("regions") - 1)))
        .withColumn("low", F.expr("region * length div regions").cast("int"))
        .withColumn("high", F.expr("(region + 1) * length div regions").cast("int"))
    )
    outside = F.xxhash64(F.expr("left(word, low)"), F.expr("right(word, length - high)"))
    keys = ["length", "low", "high", "outside"]
    inner = F.expr("substring(word, low + 1, high - low + length(word) - length)")
    lists = cut.select("length", "low", "high", outside.alias("outside"), inner.alias("inner"), "word", "n")
    return lists.repartition(*keys).sortWithinPartitions(*keys, "inner").mapInArrow(_scan, "word string, near string, near_n bigint")


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` from word to word ends.

    Each pass doubles the steps taken. Chains must end, as they do when forms are ever more frequent.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)`` for the words of at least that length and number of occurrences."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def group_variants(vocabulary: DataFrame, factor: int = 2) -> DataFrame:
    """The usual form of every word in ``(word, n)``, which must hold each word once.

    ``form`` is the most frequent near word (ties: the smallest), if it is at least ``factor``
    times as frequent, with its count ``form_n``; else both are null. ``root`` is the
    last word that following forms leads to, ``n_near`` the number of near words. Null
    and empty words are left out; an empty table gives no rows.
    """
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("bigint").alias("n")).where("word != ''"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = F.coalesce(-F.col("best.order") >= factor * F.col("n"), F.lit(False))
    words = stored(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.order")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
