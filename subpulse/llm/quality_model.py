"""A quality classifier: a generalised additive model with pairwise interactions.

Each feature of a text falls into one of a few bins, and the model is a lookup table per feature plus
a table for each of a few pairs of features. A score is the logistic function of the entries' sum, so
one can read off what each feature adds. Tables are learned by cyclic boosting: in turn, each feature
gets a shallow tree fitted to what is still unexplained, scaled down, and added to its table. Then
the pairs that explain most of the rest are boosted alike.

The fit uses at most ``TRAINING_ROWS`` labelled documents on the driver; features are computed by
Spark over whole texts. A null text counts as an empty one and gets the score of its bins. Repeated
rows score alike. With no labels at all, every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subpulse.llm.labels import in_fold, training_labels
from subpulse.llm.line_rules import CAPITALS, NOT_NEWLINE, SMALL, SYMBOLS, Sums, byte_table, repeated_words, seen_before, sentence_ends
from subpulse.llm.texts import documents, find_words, hash_words, in_chunks, map_texts

TRAINING_ROWS = 20_000
DIGITS = byte_table(b"0123456789")
MARKS = byte_table(b"!\"'(),-./:;?[]{}")
FEATURES = ("words", "word_length", "symbols", "marks", "digits", "capitals", "not_ascii", "new_words", "stutter", "windows", "lines", "same_lines", "sentences", "bare_words", "first_capitals")


def features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; all but the first are shares or means."""
    words = find_words(texts)
    lines = find_words(texts, NOT_NEWLINE)
    data, at, to, first = words.data, words.text_at[:-1], words.text_at[1:], words.first
    hashes, text = hash_words(words), words.text
    n_words, n_lines = np.maximum(words.counts, 1), np.maximum(lines.counts, 1)
    n_bytes = np.maximum(Sums(words.end - words.start)(first[:-1], first[1:]), 1)
    of_bytes = lambda flags: Sums(flags)(at, to) / n_bytes
    of_words = lambda flags: Sums(flags)(first[:-1], first[1:]) / n_words
    letters = CAPITALS | SMALL
    letters[128:] = True
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    line_seen = seen_before(lines.text, hash_words(lines))[0]
    columns = [
        np.log1p(words.counts),
        n_bytes / n_words,
        of_bytes(SYMBOLS[data]),
        of_bytes(MARKS[data]),
        of_bytes(DIGITS[data]),
        of_bytes(CAPITALS[data]),
        of_bytes(data >= 128),
        1 - of_words(seen_before(text, hashes)[0]),
        of_words(stutter),
        of_words(repeated_words(words)),
        n_words / n_lines,
        Sums(line_seen)(lines.first[:-1], lines.first[1:]) / n_lines,
        Sums(sentence_ends(words))(at, to) / n_words,
        of_words(Sums(letters[data])(words.start, words.end) == 0),
        of_words(CAPITALS[data[words.start]]),
    ]
    return np.stack(columns, axis=1)


def leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values for ordered bins from a tree of ``depth`` splits on sums of gradients and weights."""
    total_g, total_w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g * leaf(left_g, left_w) + (total_g - left_g) * leaf(total_g - left_g, total_w - left_w)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total_g * leaf(total_g, total_w) + 1e-9:
            return np.concatenate([shallow_tree(gradient[part], weight[part], depth - 1) for part in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), leaf(total_g, total_w))


def quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values for a grid of bins from one cut along each axis, and what they explain."""
    g, w = (np.cumsum(np.cumsum(x, 0), 1) for x in (gradient, weight))
    parts = []
    for x in (g, w):
        low, left, top = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
        parts.append((low, left - low, top - low, x[-1, -1] - left - top + low))
    gain = sum(a * leaf(a, b) for a, b in zip(*parts))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = np.empty_like(gradient)
    for k, part in enumerate(((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None)))):
        values[part] = leaf(parts[0][k][i, j], parts[1][k][i, j])
    return values, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Bin edges and tables; pair tables use every ``COARSE``-th edge."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    BINS, COARSE = 32, 4

    def bins(self, rows: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        fine = [np.searchsorted(e, rows[:, f], "right") for f, e in enumerate(self.edges)]
        return fine, [np.searchsorted(e[:: self.COARSE], rows[:, f], "right") for f, e in enumerate(self.edges)]

    def score(self, rows: np.ndarray) -> np.ndarray:
        fine, coarse = self.bins(rows)
        total = self.intercept + sum(t[b] for t, b in zip(self.tables, fine))
        total = total + sum(t[coarse[a], coarse[b]] for (a, b), t in self.pairs.items())
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, n_pairs: int = 8, rate: float = 0.1, depth: int = 2) -> AdditiveModel:
    """Learn the tables from labelled rows of features."""
    if not len(labels):
        return AdditiveModel([np.zeros(0)] * len(FEATURES), tables=[np.zeros(1)] * len(FEATURES))
    quantiles = np.linspace(0, 1, AdditiveModel.BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(x, quantiles)) for x in rows.T])
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.intercept = float(np.log(share / (1 - share)))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine, coarse = model.bins(rows)
    total = np.full(len(labels), model.intercept)
    unexplained = lambda: (labels - (p := 1 / (1 + np.exp(-total))), p * (1 - p))
    for _ in range(rounds):
        for table, b in zip(model.tables, fine):
            g, w = (np.bincount(b, x, len(table)) for x in unexplained())
            step = rate * shallow_tree(g, w, depth)
            table += step
            total += step[b]
    sizes = [len(e[:: AdditiveModel.COARSE]) + 1 for e in model.edges]

    def grid(a: int, b: int) -> tuple[np.ndarray, float]:
        place, shape = coarse[a] * sizes[b] + coarse[b], (sizes[a], sizes[b])
        return quadrants(*(np.bincount(place, x, shape[0] * shape[1]).reshape(shape) for x in unexplained()))

    usable = [f for f, n in enumerate(sizes) if n > 1]
    best = sorted(combinations(usable, 2), key=lambda p: -grid(*p)[1])[:n_pairs]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in best}
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            step = rate * grid(a, b)[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def with_features(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            rows = features(batch["text"])
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "features": pa.array(list(rows), pa.list_(pa.float64()))})

    return map_texts(docs.select("label", "text"), run, "label int, features array<double>")


def train(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on the documents that ``labels`` (doc_id, label; a bounded number) names."""
    table = with_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(labels), "doc_id")).toArrow()
    rows = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    labels = table["label"].to_numpy()
    order = np.lexsort((*rows.T, labels))
    return fit(rows[order], labels[order])


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The quality score of every document's whole text (doc_id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "score": pa.array(model.score(features(batch["text"])))})

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labels of four folds of five and score all documents."""
    docs, held_out = documents(spark, data_dir), in_fold("doc_id", 5, 0)
    model = train(docs, training_labels(spark, data_dir, "quality", held_out, TRAINING_ROWS))
    scored = score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
