"""Language identification with a small convolutional network over bytes.

Texts are read as UTF-8 bytes (ASCII capitals lowered) in windows of fixed length.
Filters of several widths slide over a window; each filter keeps its largest
response (max pooling), and a softmax layer turns these into language probabilities. A
text's prediction averages all its windows, so the whole text counts. The network is
trained here in numpy on a bounded sample of labelled texts; scoring runs
in the executors on batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import LOWER, slices, utf8
from strata.llm.storage import free_name

#: Language given to texts that are null or hold no letter.
UNDETERMINED = "und"


@dataclass
class ByteNet:
    """Weights of the network; ``filters[i]`` maps (place, byte) to filter responses."""

    labels: list[str]
    filters: list[np.ndarray]  # one (width, 256, n_filters) array per filter width
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    window: int

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of every filter in each window, and where it was found."""
        best, places = [], []
        for table in self.filters:
            width = len(table)
            span = windows.shape[1] - width + 1
            response = table[0][windows[:, :span]]
            for i in range(1, width):
                response += table[i][windows[:, i : i + span]]
            place = response.argmax(axis=1)
            places.append(place)
            best.append(np.take_along_axis(response, place[:, None, :], axis=1)[:, 0])
        return np.concatenate(best, axis=1) + self.bias, places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled, 0) @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into ``size``-byte windows, the last of each padded with zeros.

    Returns the windows and, for each, the row its text came from.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // size)
    first = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(lengths)), counts)
    windows = np.zeros(int(counts.sum()) * size, np.uint8)
    windows[np.arange(len(data)) + np.repeat(first * size - offsets[:-1], lengths)] = LOWER[data]
    return windows.reshape(-1, size), row


def train(
    texts: list[str],
    labels: list[str],
    window: int = 256,
    widths: tuple[int, ...] = (2, 3, 4),
    n_filters: int = 16,
    steps: int = 500,
    batch: int = 128,
    rate: float = 0.02,
    seed: int = 7,
) -> ByteNet:
    """Fit a :class:`ByteNet` with Adam; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    names = sorted(set(labels))
    windows, row = cut_windows(*utf8(pa.array(texts, pa.string())), window)
    target = np.searchsorted(names, np.array(labels, object)[row].astype(str)) if len(row) else np.zeros(0, int)
    by_label = [np.flatnonzero(target == i) for i in range(len(names))]
    by_label = [x for x in by_label if len(x)]
    total = len(widths) * n_filters
    net = ByteNet(
        names,
        [rng.normal(0, 0.3, (w, 256, n_filters)).astype(np.float32) for w in widths],
        np.zeros(total, np.float32),
        rng.normal(0, 0.2, (total, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
        window,
    )
    if len(by_label) < 2:
        return net
    weights = [*net.filters, net.bias, net.output, net.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(by_label[i % len(by_label)]) for i in range(batch)])
        shown = windows[pick].copy()
        # Short texts must work too, so some windows are shown only in part.
        for i in np.flatnonzero(rng.random(batch) < 0.3):
            shown[i, rng.integers(8, window) :] = 0
        pooled, places = net.pooled(shown)
        hidden = np.maximum(pooled, 0)
        error = net.probabilities(pooled)
        error[np.arange(batch), target[pick]] -= 1
        error /= batch
        back = (error @ net.output.T) * (pooled > 0)
        slopes = []
        for i, table in enumerate(net.filters):
            slope = np.zeros_like(table)
            own = back[:, i * n_filters : (i + 1) * n_filters]
            for j in range(len(table)):
                seen = np.take_along_axis(shown, places[i] + j, axis=1)
                np.add.at(slope[j], (seen, np.arange(n_filters)[None, :]), own)
            slopes.append(slope)
        slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def learn(
    labelled: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    texts_per_label: int = 400,
    seed: int = 7,
    **options,
) -> ByteNet:
    """Train on about ``texts_per_label`` randomly chosen texts of each label.

    That number bounds what reaches the Spark driver; rows without label or text are
    not used. Texts are drawn by their hash, so the sample covers the whole table.
    """
    rows = labelled.select(F.col(label_column).alias("label"), F.col(text_column).alias("text")).where(
        F.col("label").isNotNull() & F.col("text").isNotNull()
    )
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return train([], [], seed=seed, **options)
    share = F.coalesce(*[F.when(F.col("label") == k, F.lit(min(1.0, texts_per_label / n))) for k, n in counts.items()])
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    # Excerpts from anywhere in a text keep the sample small when texts are long.
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 2000, F.lit(1))).cast("int") + 1
    sample = rows.where(drawn).select("label", F.substring("text", start, F.lit(2000)).alias("text")).collect()
    sample.sort(key=lambda r: (r["label"], r["text"]))
    return train([r["text"] for r in sample], [r["label"] for r in sample], seed=seed, **options)


def _predict(net: ByteNet, chunk: int = 8):
    """Arrow function: adds the best label and its probability to ``(id, text)`` batches."""
    # Two bytes at a time: one lookup gives the responses of all filters to a pair.
    n = net.filters[0].shape[2]
    pairs = []
    for start in range(0, max(map(len, net.filters)), 2):
        table = np.zeros((256, 256, len(net.filters) * n), np.float32)
        for i, f in enumerate(net.filters):
            own = table[:, :, i * n : (i + 1) * n]
            if start < len(f):
                own += f[start][:, None]
            if start + 1 < len(f):
                own += f[start + 1][None]
        pairs.append((start, table.reshape(65536, -1)))

    def run(batches):
        labels = np.array(net.labels, object)
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            windows, row = cut_windows(data, offsets, net.window)
            sums = np.zeros((batch.num_rows, len(labels)))
            size = np.zeros(len(windows))
            lengths = np.diff(offsets)
            if len(windows):
                size[:] = net.window
                last = np.flatnonzero(np.append(row[1:] != row[:-1], True))
                size[last] = lengths[row[last]] - (-(-lengths[row[last]] // net.window) - 1) * net.window
            span = net.window - max(map(len, net.filters)) + 1
            for at in range(0, len(windows), chunk):
                part = windows[at : at + chunk].astype(np.intp)
                code = (part[:, :-1] << 8) | part[:, 1:]
                response = np.take(pairs[0][1], code[:, :span], axis=0)
                for start, table in pairs[1:]:
                    response += np.take(table, code[:, start : start + span], axis=0)
                scores = net.probabilities(response.max(axis=1) + net.bias)
                np.add.at(sums, row[at : at + chunk], scores * size[at : at + chunk, None])
            best = sums.argmax(axis=1)
            score = sums[np.arange(len(sums)), best] / np.maximum(lengths, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(labels[best], pa.string()), pa.array(np.clip(score, 0, 1)), batch.column("lettered")],
                names=["id", "lang_pred", "score", "lettered"],
            )

    return run


def identify(documents: DataFrame, net: ByteNet, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, lang_pred, score)`` for every row, from the whole text alone.

    A text that is null or holds no letter, or a network trained on no labels, gives
    ``und`` with score 0. Repeated rows are each returned; an empty table gives none.
    """
    text = F.col(text_column).cast("string")
    rows = documents.select(
        F.col(id_column).alias("id"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    )
    kind = rows.schema["id"].dataType.simpleString()
    if net.labels:
        rows = rows.mapInArrow(_predict(net), f"id {kind}, lang_pred string, score double, lettered boolean")
    else:
        rows = rows.select("id", F.lit(None).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("lettered"))
    return rows.select(
        F.col("id").alias(id_column),
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def language_of(text: Column, net: ByteNet) -> Column:
    """``(language, score)`` of each text. Only the text itself goes to Python."""
    score = _predict(net)

    @F.arrow_udf("language string, score double")
    def predicted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            unused = pa.nulls(len(column))
            batch = pa.record_batch([unused, column, unused], ["id", "text", "lettered"])
            parts = pa.Table.from_batches(score([batch])).combine_chunks() if len(column) else None
            names = parts["lang_pred"].combine_chunks() if parts else pa.array([], pa.string())
            scores = parts["score"].combine_chunks() if parts else pa.array([], pa.float64())
            yield pa.StructArray.from_arrays([names, scores], ["language", "score"])

    return predicted(text)


def add_language(documents: DataFrame, net: ByteNet, text_column: str = "text", language: str = "language", score: str = "language_score") -> DataFrame:
    """``documents`` with the language of each text and its score, from 0 to 1.

    The whole text counts. One that is null or holds no letter gets ``und`` and 0.
    """
    text = F.col(text_column).cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = free_name(documents, "found")
    marked = documents.withColumn(found, language_of(text, net))
    named = F.when(lettered, F.col(found)["language"]).otherwise(UNDETERMINED)
    return marked.withColumns({language: named, score: F.when(lettered, F.col(found)["score"]).otherwise(0.0)}).drop(found)


def keep_languages(
    documents: DataFrame,
    net: ByteNet,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Rows of ``documents`` whose text is in one of ``languages`` (default: any that ``net`` knows).

    Texts without letters and those that score below ``min_score``, because they mix
    languages or are in none, are dropped. Columns and values stay as they are, whatever
    their names; repeated rows are each judged; an empty table gives no rows. A net that was
    trained on no labels knows no language and raises ``ValueError``.
    """
    if not net.labels:
        raise ValueError("no language is known: none of the training texts had a label")
    language, score = free_name(documents, "language"), free_name(documents, "language_score")
    judged = add_language(documents, net, text_column, language, score)
    wanted = F.col(language).isin(list(net.labels if languages is None else languages))
    return judged.where(wanted & (F.col(score) >= min_score)).drop(language, score)
