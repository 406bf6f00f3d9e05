"""SentencePiece encoding and decoding with a table of distinct words.

Spaces become a marker at the start of the next word, and in most vocabularies no piece
crosses from a word into the next marker. Each marked word is then segmented on its own:
a task keeps a table of the words it has met, segments each of them once, and joins the ids
back by position. The ids equal those of encoding the whole text, at a fraction
of the work, and nothing is shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARKER = "▁"
WORD = re.compile(f"{MARKER}+[^{MARKER}]*")

#: Text that common normalisations would change: a ligature, wide and combining letters, spaces.
PROBE = " ﬁ  Ａ é\t"


class WordTable(dict):
    """Packed ids of marked words, filled in as they are looked up.

    ``limit`` bounds the characters kept, whatever the vocabulary of the corpus. Once half of
    that is reached, words that are not met again before the next half is full are dropped.
    """

    def __init__(self, model: SentencePieceProcessor, limit: int):
        super().__init__()
        self.model, self.limit, self.held, self.older = model, limit, 0, {}
        self.lone_marker = np.array([model.piece_to_id(MARKER)], np.int32).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.segment(word)
        self.held += len(word)
        if self.held > self.limit // 2:
            self.older = dict(self)
            self.clear()
            self.held = len(word)
        self[word] = ids
        return ids

    def segment(self, word: str) -> bytes:
        # The model puts a marker before every text, so the word's own first one is left out.
        return self.encode_whole(word[1:]) if len(word) > 1 else self.lone_marker

    def encode_whole(self, text: str) -> bytes:
        return array("i", self.model.encode(text)).tobytes()

    def encode(self, text: str) -> bytes:
        words = WORD.findall(MARKER + text.replace(" ", MARKER)) if text else []
        return b"".join(map(self.__getitem__, words))


def words_are_independent(model: SentencePieceProcessor) -> bool:
    """Whether texts can be cut before each marker without changing their ids.

    No piece may hold a marker after another character, and the model must leave texts
    as they are but for the marker it puts first.
    """
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
    return not crossing and model.normalize(PROBE) == MARKER + PROBE.replace(" ", MARKER)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column | str, model_file: str, table_chars: int = 8_000_000) -> Column:
    """The ids of each text, an ``array<int>`` without begin or end ids.

    A null or empty text has no ids. A model whose pieces can cross a marker encodes whole texts.
    ``table_chars`` bounds the characters that a task's word table holds.
    """
    data = _read(model_file)

    @F.arrow_udf("array<int>")
    def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=data)
        table = WordTable(model, table_chars)
        pack = table.encode if words_are_independent(model) else table.encode_whole
        for column in columns:
            # One text at a time and one buffer of ids, as a batch can be tens of megabytes.
            ids, ends = bytearray(), [0]
            for text in column:
                ids += pack(text.as_py() or "")
                ends.append(len(ids) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))

    return ids_of(F.col(text) if isinstance(text, str) else text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text that each array of ids stands for; null or no ids give an empty text."""
    data = _read(model_file)

    @F.arrow_udf("string")
    def text_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=data)
        for column in columns:
            ids = column.flatten().to_numpy()
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy())[:-1]
            yield pa.array([model.decode(own.tolist()) for own in np.split(ids, ends)][: len(column)], pa.string())

    return text_of(F.col(ids) if isinstance(ids, str) else ids)
