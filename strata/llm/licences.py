"""Find licence notices with a trained paragraph classifier.

Sparse word n-gram features feed a multinomial logistic regression over licence
families and one class for everything else. It is trained here, on typical notices,
altered copies of them, and paragraphs drawn from the corpus as examples of everything else.
Its probabilities are calibrated on altered notices that it was not trained on. It judges
every place that can be aligned with a notice, by the words of that place alone, so
neither the text around a notice nor another notice beside it matters.

The documents are scored where they lie; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import combine, find_words, slices, utf8, word_hashes
from strata.llm.decontaminate import SCORE, alignment_scores, folded, padded
from strata.llm.licence_texts import NOTICES, OTHER

#: Words searched at a time; longer paragraphs are cut into half-overlapping stretches.
STRETCH = 64


@dataclass
class LicenceModel:
    """Weights per known n-gram, and the notices to compare with."""

    families: list[str]  # the last class, everything else, has no name here
    grams: np.ndarray  # sorted hashes of the n-grams seen in notices
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    notices: list[np.ndarray]
    notice_family: np.ndarray


def _grams(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of single words and word pairs, and the place of each one's first word."""
    place = np.flatnonzero(row[1:] == row[:-1])
    return np.concatenate([hashes, combine(hashes[place], hashes[place + 1])]), np.concatenate([np.arange(len(hashes)), place])


def _read(texts: list[str]):
    data, offsets = utf8(pa.array(texts, pa.string()))
    data = folded(data)
    words = find_words(data, offsets)
    return word_hashes(data, words), words


def _features(texts: list[str], grams: np.ndarray) -> np.ndarray:
    hashes, words = _read(texts)
    found, place = _grams(hashes, words.row)
    at = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
    known = grams[at] == found
    table = np.zeros((len(texts), len(grams)), np.float32)
    np.add.at(table, (words.row[place[known]], at[known]), 1)
    return table / np.sqrt(np.maximum(np.diff(words.bounds), 1))[:, None]


def _altered(rng, text: str, filler: list[str]) -> str:
    """A notice as it turns up in texts: a word lost or replaced, other text around it."""
    words = text.split()
    for _ in range(rng.integers(0, max(2, len(words) // 10))):
        words[rng.integers(len(words))] = filler[rng.integers(len(filler))]
    before, after = (rng.integers(0, STRETCH // 2) if rng.random() < 0.5 else 0 for _ in range(2))
    around = [filler[i] for i in rng.integers(0, len(filler), before + after)]
    return " ".join([*around[:before], *words, *around[before:]])


def train(paragraphs: list[str], seed: int = 3, copies: int = 30, steps: int = 400) -> LicenceModel:
    """Fit and calibrate the classifier; ``paragraphs`` show what ordinary text looks like."""
    rng = np.random.default_rng(seed)
    families = sorted(NOTICES)
    ordinary = [*OTHER * 10, *paragraphs]
    filler = [w for p in ordinary for w in p.split()[:STRETCH]]
    notices = [(i, n) for i, f in enumerate(families) for n in NOTICES[f]]
    hashes, words = _read([n for _, n in notices])
    grams = np.unique(_grams(hashes, words.row)[0])

    def examples(n):
        texts = [(_altered(rng, t, filler), i) for i, t in notices for _ in range(n)]
        texts += [(p, len(families)) for p in ordinary]
        return _features([t for t, _ in texts], grams), np.array([i for _, i in texts])

    x, y = examples(copies)
    weights, bias = np.zeros((len(grams), len(families) + 1)), np.zeros(len(families) + 1)
    target = np.eye(len(families) + 1)[y]
    share = 1 / np.bincount(y, minlength=len(bias))[y]
    share /= share.sum()
    momentum = [np.zeros_like(weights), np.zeros_like(bias)]
    for _ in range(steps):
        error = (_softmax(x @ weights + bias) - target) * share[:, None]
        for value, slope, moved in ((weights, x.T @ error + 1e-5 * weights, momentum[0]), (bias, error.sum(axis=0), momentum[1])):
            moved *= 0.9
            moved -= 20 * slope
            value += moved
    x, y = examples(5)
    scores = x @ weights + bias
    loss = {t: -np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)}
    cuts = words.bounds
    return LicenceModel(
        families, grams, weights, bias, min(loss, key=loss.get),
        [hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], np.array([i for i, _ in notices]),
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def learn(documents: DataFrame, text_column: str = "text", n_documents: int = 500, seed: int = 3) -> LicenceModel:
    """Train with one paragraph each of about ``n_documents`` documents as ordinary text.

    Paragraphs that mention a licence or copyright are left out of these examples.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text")).where("text is not null")
    total = max(1, texts.count())
    drawn = texts.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < 1_000_000 * n_documents / total)
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.xxhash64("text"), F.size(lines)).cast("int"))
    sample = [r[0] for r in drawn.select(F.substring(line, 1, 600)).collect()]
    return train(sorted(s for s in sample if s.strip() and "licen" not in s.lower() and "copyright" not in s.lower()), seed)


def _judge(model: LicenceModel, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Probability of each class for stretches of words."""
    size = end - begin
    owner = np.repeat(np.arange(len(size)), size)
    found, place = _grams(hashes[np.arange(len(owner)) + np.repeat(begin - np.cumsum(size) + size, size)], owner)
    at = np.minimum(np.searchsorted(model.grams, found), len(model.grams) - 1)
    known = model.grams[at] == found
    scores = np.zeros((len(size), len(model.bias)))
    np.add.at(scores, owner[place[known]], model.weights[at[known]])
    return _softmax((scores / np.sqrt(size)[:, None] + model.bias) / model.temperature)


def _places(notice: np.ndarray, hashes: np.ndarray, low: np.ndarray, high: np.ndarray, similarity: float):
    """All places of a notice in stretches of words: ``(begin, end, similarity)`` of each."""
    found = [(low[:0], low[:0], np.zeros(0))]

    def best_end(words, starts, sizes, wanted):
        ending = np.stack([*alignment_scores(np.tile(wanted, (len(starts), 1)), padded(words, starts, sizes, 2))], axis=1)
        return ending.argmax(axis=1) + 1, ending.max(axis=1) % SCORE / len(wanted)

    while len(low):
        size, share = best_end(hashes, low, high - low, notice)
        sure = share >= similarity
        low, high, share = low[sure], high[sure], share[sure]
        if not len(low):
            break
        end = low + size[sure]
        begin = end - best_end(hashes[::-1], len(hashes) - end, end - low, notice[::-1])[0]
        found.append((begin, end, share))
        # The notice can stand again on either side.
        low, high = np.append(low, end), np.append(begin, high)
        room = high - low >= similarity * len(notice)
        low, high = low[room], high[room]
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def _scan(model: LicenceModel, probability: float, similarity: float):
    """Arrow function: notices found in ``(id, text)`` batches."""
    vocabulary = np.unique(np.concatenate(model.notices))
    # How often each notice has each word.
    owned = np.stack([np.bincount(np.searchsorted(vocabulary, n), minlength=len(vocabulary)) for n in model.notices], axis=1).astype(np.float32)
    needed = similarity * np.array([len(n) for n in model.notices])
    table = np.zeros(1 << 18, bool)
    table[(vocabulary & np.uint64(len(table) - 1)).astype(np.intp)] = True
    half = STRETCH // 2

    def run(batches):
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            breaks = np.flatnonzero(data == 10)
            words = find_words(plain := folded(data), offsets)
            hashes = word_hashes(plain, words)
            # A paragraph ends at a line without words or with its document.
            line = np.searchsorted(breaks, words.starts) + words.row
            head = np.flatnonzero(np.append(True, (np.diff(line) > 1) | (np.diff(words.row) > 0))[: len(line)])
            size = np.diff(np.append(head, len(line)))
            pieces = np.maximum(1, -(-(size - half) // half))
            piece = np.cumsum(pieces) - pieces
            place = np.flatnonzero(table[(hashes & np.uint64(len(table) - 1)).astype(np.intp)])
            at = np.minimum(np.searchsorted(vocabulary, hashes[place]), len(vocabulary) - 1)
            real = vocabulary[at] == hashes[place]
            at, place = at[real], place[real]
            owner = np.searchsorted(head, place, "right") - 1
            inside = place - head[owner]
            spot = np.minimum(inside // half, pieces[owner] - 1)
            also = (spot > 0) & (inside < (spot + 1) * half)
            stretch = np.concatenate([piece[owner] + spot, (piece[owner] + spot - 1)[also]])
            at = np.concatenate([at, at[also]])
            # A stretch that lacks too many words of a notice cannot hold it.
            rich = np.bincount(stretch, minlength=pieces.sum()) >= needed.min()
            used, number = np.flatnonzero(rich), np.cumsum(rich) - 1
            present = np.zeros((len(used), len(vocabulary)), bool)
            present[number[stretch[rich[stretch]]], at[rich[stretch]]] = True
            shared = np.concatenate([present[i : i + 4096] @ owned for i in range(0, len(used) + 1, 4096)])
            owner = np.searchsorted(piece, used, "right") - 1
            low = head[owner] + (used - piece[owner]) * half
            high = np.minimum(low + STRETCH, head[owner] + size[owner])
            hits = []
            for n, notice in enumerate(model.notices):
                near = np.flatnonzero(shared[:, n] >= needed[n])
                begin, end, likeness = _places(notice, hashes, low[near], high[near], similarity)
                hits.append((begin, end, likeness, np.full(len(begin), model.notice_family[n])))
            begin, end, likeness, family = (np.concatenate(x) for x in zip(*hits, strict=True))
            chance = _judge(model, hashes, begin, end)[np.arange(len(family)), family]
            # Two stretches, or two wordings of a family, can show one notice twice; the more similar one stays.
            taken = np.zeros(len(hashes), np.int64)
            best = []
            for i in np.lexsort((begin - end, -likeness)).tolist():
                own = taken[begin[i] : end[i]]
                if chance[i] >= probability and not (own >> family[i] & 1).any():
                    own |= 1 << family[i]
                    best.append(i)
            best = np.array(best, np.int64)
            best = best[np.lexsort((family[best], begin[best]))]
            row = words.row[begin[best]]
            first = np.maximum(np.searchsorted(line, line[begin[best]]), begin[best] - half)
            last = np.minimum(np.searchsorted(line, line[end[best] - 1], "right"), np.maximum(end[best], first + STRETCH))
            text = [data[words.starts[a] : words.ends[b - 1]].tobytes().decode("utf-8", "replace") for a, b in zip(first, last, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row)),
                    pa.array([model.families[f] for f in family[best]], pa.string()),
                    pa.array(chance[best], pa.float64()),
                    pa.array(likeness[best], pa.float64()),
                    pa.array(begin[best] - words.bounds[row], pa.int64()),
                    pa.array(text, pa.string()),
                ],
                names=["id", "family", "probability", "similarity", "word", "notice"],
            )

    return run


def find_licences(
    documents: DataFrame,
    model: LicenceModel,
    probability: float = 0.5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``(<id_column>, family, probability, similarity, word, notice)`` for each notice found.

    ``similarity`` is the share of a typical notice's words found in order, ``word`` the
    place in the document where they begin, counted in words, and ``notice`` the text of
    their lines (of a long line, the words around them). A notice can run over several
    lines, but not over an empty one. Documents without a notice, null and empty ones included, give
    no row; repeated rows are each reported; other columns are ignored.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, family string, probability double, similarity double, word bigint, notice string"
    return rows.mapInArrow(_scan(model, probability, similarity), schema).withColumnRenamed("id", id_column)
