"""Remove byte strings that an earlier document already has, by prefix-free parsing.

A rolling hash runs over every text. Its smallest value within reach of each string
is a trigger, and triggers cut the text into overlapping phrases: all strings
that begin in a phrase have the same trigger in them. Equal strings thus always lie in
phrases with the same trigger, wherever in the corpus they are.

Highly repetitive text has few distinct phrases. Where all phrases of a trigger
are one phrase, the phrase as a whole is new or repeated, and its strings need no look.
Only where copies diverge do phrases differ; their distinct strings then
form a dictionary that is put in suffix order, and the order is merged over the
corpus (by value, then by document) to find which document has each string first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.arrays import combine, mix, utf8, window_hashes, window_minimum
from strata.llm.firsts import EARLIER, SHARD_BYTES, VARIED, in_shards, solve
from strata.llm.passages import covered, distinct_with_owner, id_ranks

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def suffix_order(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length``-byte strings at ``starts``: order, and where a new string begins."""
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    strings = np.ascontiguousarray(strings).view(f"S{length}").ravel()
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    return order, np.append(True, ranked[1:] != ranked[:-1])[: len(order)]


def _work(length: int):
    reach = (length + 1) // 2  # bytes hashed for a trigger
    most = length - reach + 1  # strings that can hold the same trigger

    def run(table: pa.Table):
        data, offsets = utf8(table["text"])
        rank = id_ranks(table["id"])
        sizes = np.diff(offsets)
        n = max(0, len(data) - length + 1)
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        rolling = window_hashes(_BYTES[data], reach)
        trigger = window_minimum(rolling, length - reach + 1) if n else rolling[:0]
        whole = row[:n] == row[length - 1 :] if n else np.zeros(0, bool)
        # A phrase: consecutive strings with one trigger. Periodic text has longer runs, which are cut.
        head = whole.copy()
        head[1:] &= (trigger[1:] != trigger[:-1]) | (row[1:n] != row[: n - 1])
        heads = np.flatnonzero(head)
        ends = np.minimum(np.append(heads[1:], n), offsets[row[heads] + 1] - length + 1)
        extra = (ends - heads - 1) // most
        if extra.any():
            order = np.repeat(np.arange(len(heads)), extra + 1)
            step = np.arange(len(order)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
            heads, stops = heads[order] + step * most, ends[order]
            ends = np.minimum(heads + most, stops)
        last = ends - 1
        tail = length - reach
        phrase = combine(combine(rolling[heads], rolling[heads + tail]), combine(rolling[last], rolling[last + tail]) + (ends - heads).astype(np.uint64))
        owner = rank[row[heads]]
        keys, which, low, _ = distinct_with_owner(trigger[heads], owner)
        lowest, highest = np.full(len(keys), 2**64 - 1, np.uint64), np.zeros(len(keys), np.uint64)
        np.minimum.at(lowest, which, phrase)
        np.maximum.at(highest, which, phrase)
        mixed = lowest != highest
        answers = yield keys, np.where(mixed, np.uint64(0), lowest)

        mixed |= (answers & VARIED) > 0
        mixed = mixed[which]
        repeated = ~mixed & (((answers & EARLIER) > 0)[which] | (low[which] < owner))
        spans = ends - heads
        known = np.repeat(heads[repeated] - np.cumsum(spans[repeated]) + spans[repeated], spans[repeated])
        known += np.arange(len(known))
        open_ = np.repeat(heads[mixed] - np.cumsum(spans[mixed]) + spans[mixed], spans[mixed])
        open_ += np.arange(len(open_))
        order, fresh = suffix_order(data, open_, length) if len(open_) else (open_, np.zeros(0, bool))
        string = np.empty(len(open_), np.int64)
        string[order] = np.cumsum(fresh) - 1
        example = open_[order[fresh]]
        value = combine(rolling[example], rolling[example + tail])
        by_value = np.argsort(value)
        place = np.empty(len(value), np.int64)
        place[by_value] = np.arange(len(value))
        own = rank[row[open_]]
        first = np.full(len(value), np.iinfo(np.int64).max)
        np.minimum.at(first, string, own)
        answers = yield value[by_value], None

        again = ((answers & EARLIER) > 0)[place[string]] | (first[string] < own)
        gone = covered(np.concatenate([known, open_[again]]), length, len(data))
        before = np.append(False, gone[:-1])[: len(gone)]
        inner = offsets[:-1][offsets[:-1] < len(data)]
        before[inner] = False
        total = np.append(0, np.cumsum(gone))
        spans = np.append(0, np.cumsum(gone & ~before))
        kept = data[~gone].tobytes()
        bounds = (offsets - total[offsets]).tolist()
        yield pa.table(
            {
                "id": table["id"],
                "n_bytes": pa.array(sizes.astype(np.int64)),
                "n_removed": pa.array(np.diff(total[offsets]).astype(np.int64)),
                "n_spans": pa.array(np.diff(spans[offsets]).astype(np.int64)),
                "kept": pa.array([kept[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
            }
        )

    return run


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``(<id_column>, n_bytes, n_removed, n_spans, kept)`` for every document.

    A byte of the UTF-8 text is removed if it lies in a string of ``length`` bytes that
    also occurs in a document with a smaller id; the documents are compared as
    they came in and strings never cross documents. ``kept`` has the other bytes (a cut
    may fall inside a character) and ``n_spans`` counts the unbroken stretches removed.
    Null counts as empty. Rows with equal ids are not earlier than each other, a null
    id comes before all others, and an empty table gives no rows. Ids must be numbers.
    """
    if length < 8:
        raise ValueError("strings must have at least eight bytes")
    shards, n = in_shards(documents, id_column, text_column, shard_bytes)
    kind = shards.schema["id"].dataType.simpleString()
    result = solve(shards, n, 2, _work(length), f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumnRenamed("id", id_column)
