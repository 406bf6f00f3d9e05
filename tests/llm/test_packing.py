"""Packed sequences give every document back, and waste little room."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.packing import balance, fill_windows, pack_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_windows_are_nearly_equal():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 4096) for _ in range(500)]
    dealt = balance(sizes, 300)
    assert sorted(i for own in dealt for i in own) == list(range(500))
    windows = fill_windows(sizes, 4096)
    sums = [sum(sizes[i] for i in own) for own in windows]
    assert max(sums) <= 4096 and sum(sums) == sum(sizes)
    assert len(windows) <= 1.03 * sum(sizes) / 4096 + 1
    assert fill_windows([], 10) == [] and fill_windows([10, 10, 1], 10) and fill_windows([6, 6, 6], 10)


def test_round_trip(spark, tokenizer_file):
    rng = random.Random(3)
    parts = ["Hello", "WORLD", "été", "ÉTÉ", "Straße", "it's", "don't", "2.0", "x²", "…", "<|endoftext|>", "a<b", "|", "!!", "日本語", "é",
             " ", "İ", "ΣΑΣ", "\x1c", "\x00", "co-op", " ", "ñ", "a×b", "'", "re'ally", "Ǆ", "\U0001f600", "_"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "\n", "\t "]) for _ in range(rng.choice([1, 3, 40, 700]))) for _ in range(150)]
    texts += [None, "", "  ", "word " * 30_000, texts[0], texts[0]]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, length bigint").coalesce(2)
    encoder = Tokenizer.from_file(tokenizer_file)
    want = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(frame, tokenizer_file, capacity=512, group=40).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        documents[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    got = {k: [x for start, ids in sorted(v) for x in ids] for k, v in documents.items()}
    assert {k for k in want if got.get(k) != want[k]} == set()
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    assert pack_documents(frame.limit(0), tokenizer_file).count() == 0
