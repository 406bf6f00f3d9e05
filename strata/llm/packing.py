"""Pack tokenised documents into training sequences of fixed capacity.

A document longer than a sequence first fills whole sequences; what remains of it is
packed with the remainders of others by Karmarkar-Karp differencing over many windows at
once: the two partial partitions with the largest imbalance are merged so that
the fullest window of one meets the emptiest of the other. This leaves windows
of nearly equal size, just under capacity when their number is the least possible; when
one would overflow, the remainders are dealt over one window more.

Documents are packed in the task that reads them, a bounded number of remainders at a
time, so nothing is shuffled and a retried task packs the same way again.
"""

from __future__ import annotations

import functools
import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import find_words, slices, utf8, word_hashes

#: Remainders packed together.
GROUP = 1024
#: Word pieces whose ids a Python worker remembers.
REMEMBERED = 2_000_000

_LETTER, _MARK, _OTHER = 1, 2, 3
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[[b for b in range(0x21, 0x7F)]] = _MARK
_CLASS[[b for b in range(128) if chr(b).isalpha()]] = _LETTER
_CLASS[[b for b in range(0x30, 0x3A)]] = _OTHER
_CLASS[[ord("'"), ord("<")]] = _OTHER  # may begin a contraction or a special token


def _classes(data: np.ndarray) -> np.ndarray:
    """Class of each byte; accented Latin-1 letters count as letters."""
    kind = _CLASS[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    second = data[lead + 1]
    lead = lead[(second >= 0x80) & (second <= 0xBF) & (second != 0x97) & (second != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    return kind


class PieceIds:
    """Token ids of word pieces, each piece encoded once per Python worker.

    The tokenizer treats runs of letters and runs of punctuation on their own, so
    plain words are cut there. Words with anything else (digits, apostrophes,
    other scripts) are encoded as a whole.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole = Tokenizer.from_str(tokenizer)
        # Plain pieces come in lower case, one space apart: no need to normalise them again.
        self.plain = Tokenizer.from_str(tokenizer)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.final = np.zeros(max(vocabulary.values()) + 1, bool)
        self.final[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all rows, and where each row's ids begin (plus the end)."""
        words = find_words(data, offsets)
        if not len(words.starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        kind = _classes(data)
        odd = np.maximum.reduceat(kind, words.starts) == _OTHER
        cut = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)) + 1
        cut = cut[~odd[np.searchsorted(words.starts, cut, "right") - 1]]
        starts = np.union1d(words.starts, cut)
        word = np.searchsorted(words.starts, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), words.ends[word])
        hashes = word_hashes(data, words._replace(starts=starts, ends=ends))
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        slots = self._slots(distinct, data, starts[first], ends[first], odd[word[first]])[which]
        counts = self.starts[slots + 1] - self.starts[slots]
        stops = np.cumsum(counts)
        ids = self.ids[np.repeat(self.starts[slots] - (stops - counts), counts) + np.arange(stops[-1])]
        return ids, np.append(0, stops)[np.searchsorted(starts, offsets)]

    def _slots(self, distinct, data, starts, ends, odd) -> np.ndarray:
        if len(self.hashes) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        if len(self.hashes):
            known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == distinct
        new = np.flatnonzero(~known)
        # Plain pieces first, in the order in which their ids are appended.
        new = new[np.argsort(odd[new], kind="stable")]
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        n_plain = int((~odd[new]).sum())
        joined = [" ".join(texts[i : min(i + 1000, n_plain)]).lower() for i in range(0, n_plain, 1000)]
        plain = [np.array(e.ids, np.uint32) for e in self.plain.encode_batch_fast(joined, add_special_tokens=False)]
        whole = [np.array(e.ids, np.uint32) for e in self.whole.encode_batch_fast(texts[n_plain:], add_special_tokens=False)]
        flat = np.concatenate([*plain, np.zeros(0, np.uint32)])
        stops = np.flatnonzero(self.final[flat]) + 1
        if len(stops) != n_plain:  # a vocabulary without word ends: encode piece by piece
            each = [np.array(e.ids, np.uint32) for e in self.whole.encode_batch_fast(texts[:n_plain], add_special_tokens=False)]
            flat, stops = np.concatenate([*each, np.zeros(0, np.uint32)]), np.cumsum([len(e) for e in each], dtype=np.int64)
        stops = np.concatenate([stops, len(flat) + np.cumsum([len(w) for w in whole], dtype=np.int64)]).astype(np.int64)
        fresh = len(self.starts) - 1 + np.arange(len(new))
        self.starts = np.concatenate([self.starts, self.starts[-1] + stops])
        self.ids = np.concatenate([self.ids, flat, *whole])
        slots = np.empty(len(distinct), np.int64)
        slots[known] = self.slots[place[known]]
        slots[new] = fresh
        order = np.sort(new)
        self.slots = np.insert(self.slots, place[order], slots[order])
        self.hashes = np.insert(self.hashes, place[order], distinct[order])
        return slots


@functools.lru_cache(maxsize=2)
def _piece_ids(tokenizer: str) -> PieceIds:
    return PieceIds(tokenizer)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items over ``windows`` of nearly equal total by Karmarkar-Karp differencing."""
    nodes: list[tuple[int, int]] = []
    heap = []
    for i, size in enumerate(sizes):
        sums, held = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[0], held[0] = size, i
        heap.append((-size, i, sums, held))
    heapq.heapify(heap)
    count = len(sizes)
    while len(heap) > 1:
        _, _, a, held_a = heapq.heappop(heap)
        _, _, b, held_b = heapq.heappop(heap)
        sums, other = a + b[::-1], held_b[::-1]
        held = np.maximum(held_a, other)
        for w in np.flatnonzero((held_a >= 0) & (other >= 0)).tolist():
            nodes.append((int(held_a[w]), int(other[w])))
            held[w] = len(sizes) + len(nodes) - 1
        order = np.argsort(-sums, kind="stable")
        sums, held = sums[order] - sums[order[-1]], held[order]
        count += 1
        heapq.heappush(heap, (-int(sums[0]), count, sums, held))
    dealt = []
    for top in heap[0][3].tolist() if heap else []:
        stack, own = [top] if top >= 0 else [], []
        while stack:
            node = stack.pop()
            if node < len(sizes):
                own.append(node)
            else:
                stack += nodes[node - len(sizes)]
        dealt.append(sorted(own))
    return dealt


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows of at most ``capacity``, as few as differencing can make."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = balance(sizes, windows)
        if all(sum(sizes[i] for i in own) <= capacity for own in dealt):
            return [own for own in dealt if own]
        windows += 1


_FIELDS = ("id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")


def _pack(tokenizer: str, capacity: int, end_id: int, group: int):
    """Arrow function: ``(id, text)`` batches to packed pieces."""

    def run(batches):
        encoder = _piece_ids(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []
        kind = None

        def batch_of(rows):
            columns = list(zip(*rows, strict=True)) or [[]] * len(_FIELDS)
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=list(_FIELDS))

        def flush():
            nonlocal sequence
            rows = []
            for own in fill_windows([len(w[3]) // 4 for w in waiting], capacity):
                at = 0
                for i in own:
                    key, start, total, ids = waiting[i]
                    rows.append((key, start, len(ids) // 4, total, sequence, at, ids))
                    at += len(ids) // 4
                sequence += 1
            waiting.clear()
            return rows

        for batch in slices(batches, "text"):
            kind = batch.schema.field("id").type
            ids, bounds = encoder.encode(*utf8(batch.column("text")))
            rows = []
            for row, key in enumerate(batch.column("id").to_pylist()):
                own = np.append(ids[bounds[row] : bounds[row + 1]], np.uint32(end_id)).astype("<u4")
                full = len(own) // capacity * capacity
                for start in range(0, full, capacity):
                    rows.append((key, start, capacity, len(own), sequence, 0, own[start : start + capacity].tobytes()))
                    sequence += 1
                if full < len(own):
                    waiting.append((key, full, len(own), own[full:].tobytes()))
                if len(waiting) >= group:
                    rows += flush()
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)
        if waiting:
            yield batch_of(flush())

    return run


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    group: int = GROUP,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents with their place in a training sequence.

    Each document is tokenised, followed by ``end_id`` and cut into pieces; every id
    lies in exactly one. Columns: ``<id_column>``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence; pieces follow each other without gaps) and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text is just the end id; repeated rows
    are packed again; an empty table gives no rows; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
    return rows.mapInArrow(_pack(tokenizer, capacity, end_id, group), schema).withColumnRenamed("id", id_column)
