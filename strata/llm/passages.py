"""Remove word passages that an earlier document already has, by level-wise doubling.

A long window can only repeat if the shorter windows in it do. The search therefore
begins with half-length windows and extends to twice their length only those that
another place in the corpus shares, until the full length is reached.
At the shorter lengths one window speaks for its surroundings: of all short windows in a
long one, that with the smallest hash. Equal long windows pick equal ones, so
nothing is missed, and about one word in fourteen is asked about.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strata.llm.arrays import find_words, utf8, window_hashes, window_minimum, word_hashes
from strata.llm.firsts import EARLIER, SHARD_BYTES, SHARED, in_shards, solve


def id_ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """Order of the rows' ids, equal ids alike; null comes first."""
    return pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="min").to_numpy().astype(np.int64)


def distinct_with_owner(keys: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, each input's place among them, and each key's lowest and highest rank."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    fresh = np.append(True, ranked[1:] != ranked[:-1])[: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(fresh) - 1
    first = np.flatnonzero(fresh)
    if not len(first):
        return ranked, which, ranked.astype(np.int64), ranked.astype(np.int64)
    return ranked[first], which, np.minimum.reduceat(rank[order], first), np.maximum.reduceat(rank[order], first)


def covered(starts: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a window beginning at one of ``starts``."""
    change = np.zeros(total + 1, np.int32)
    change[starts] += 1
    np.subtract.at(change, starts + width, 1)
    return np.cumsum(change[:-1]) > 0


def _kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> list[bytes]:
    """Words of each row joined by one space."""
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    text = np.append(data, np.uint8(32))[np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)]
    text[stops - 1] = 32
    bounds = np.append(0, stops)[np.searchsorted(rows, np.arange(n_rows + 1))]
    text = text.tobytes()
    return [text[a : max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _work(window: int, lengths: list[int]):
    def run(table: pa.Table):
        data, offsets = utf8(table["text"])
        rank = id_ranks(table["id"])
        words = find_words(data, offsets)
        hashes = word_hashes(data, words)
        n = max(0, len(hashes) - window + 1)
        live = np.flatnonzero(words.row[:n] == words.row[window - 1 :]) if n else np.zeros(0, np.int64)
        for length in lengths:
            short = window_minimum(window_hashes(hashes, length), window - length + 1)[live] if n else hashes[:0]
            keys, which, low, high = distinct_with_owner(short, rank[words.row[live]])
            answers = yield keys, None
            if length < window:
                live = live[((answers & SHARED) > 0)[which] | (low != high)[which]]
        live = live[((answers & EARLIER) > 0)[which] | (low[which] < rank[words.row[live]])]
        gone = covered(live, window, len(hashes))
        removed = np.bincount(words.row[gone], minlength=table.num_rows)
        kept = _kept_text(data, words.starts[~gone], words.ends[~gone], words.row[~gone], table.num_rows)
        yield pa.table(
            {
                "id": table["id"],
                "n_words": pa.array(np.diff(words.bounds).astype(np.int64)),
                "n_removed": pa.array(removed.astype(np.int64)),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    return run


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``(<id_column>, n_words, n_removed, kept)`` for every document.

    A word is removed if it lies in ``window`` consecutive words that also occur
    in a document with a smaller id; the documents are compared as they came in.
    ``kept`` has the other words, joined by one space. Null and empty texts have no
    words. Rows with equal ids do not count as earlier than each other, a null id
    comes before all others, and an empty table gives no rows. Ids must be numbers.
    """
    if window < 2:
        raise ValueError("a passage has at least two words")
    lengths = [window]
    if window >= 8:
        lengths.insert(0, (window + 1) // 2)
    shards, n = in_shards(documents, id_column, text_column, shard_bytes)
    kind = shards.schema["id"].dataType.simpleString()
    result = solve(shards, n, len(lengths), _work(window, lengths), f"id {kind}, n_words bigint, n_removed bigint, kept string")
    return result.withColumnRenamed("id", id_column)
