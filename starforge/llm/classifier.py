"""Score documents for quality with gradient-boosted trees over statistics of their text.

The trees are grown on histograms of binned statistics, and stored as flat arrays, so that a
whole batch of documents descends all trees with a few numpy operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starforge.llm import text_bytes

# Labelled documents that a model is fitted on, at most; they are drawn by a hash of their id.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 80, 4, 64
LEARNING_RATE, SMOOTHING, MIN_ROWS_PER_LEAF = 0.15, 5.0, 20
THRESHOLD = 0.3

# Classes of bytes whose shares are statistics; all others are letters a-z or parts of them.
BYTE_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!", b"?", b"|<>", b"#*$%&", b"\n", b" \t\r", b"@/\\_=+~^{}[]`")
_CLASS_OF = np.zeros(256, np.int64)
for _number, _members in enumerate(BYTE_CLASSES, 1):
    _CLASS_OF[list(_members)] = _number
_CLASS_OF[128:] = len(BYTE_CLASSES) + 1
_CLASSES = len(BYTE_CLASSES) + 2
STATISTICS = _CLASSES + 6


def _distinct(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each row has. Rows take the upper 20 bits of a sorted number."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(44)).astype(np.int64), minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; null counts as empty, and an empty text is all zeros."""
    hasher, found = text_bytes.SpanHasher(fold_case=True), []
    for first, end, data, offsets in text_bytes.groups(texts):
        n = end - first
        sizes = np.diff(offsets)
        cells = np.repeat(np.arange(n, dtype=np.int64) * _CLASSES, sizes) + _CLASS_OF[data]
        shares = np.bincount(cells, minlength=n * _CLASSES).reshape(n, _CLASSES)
        breaks = shares[:, BYTE_CLASSES.index(b"\n") + 1]
        shares = shares / np.maximum(sizes, 1)[:, None]

        prefix = hasher.prefix(data)
        starts, ends, bounds = text_bytes.word_bounds(data, offsets)
        words = np.diff(bounds)
        word_rows = np.repeat(np.arange(n), words)
        distinct_words = _distinct(word_rows, hasher.spans(prefix, starts, ends), n)
        chars = np.bincount(word_rows, ends - starts, minlength=n)

        is_break = np.flatnonzero(data == 10)
        line_starts = np.unique(np.concatenate([offsets[:-1], is_break + 1]))
        line_starts = line_starts[line_starts < len(data)]
        line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
        line_rows = np.searchsorted(offsets, line_starts, "right") - 1
        body_ends = np.maximum(line_starts, line_ends - (data[line_ends - 1] == 10))
        distinct_lines = _distinct(line_rows, hasher.spans(prefix, line_starts, body_ends), n)
        lines = np.bincount(line_rows, minlength=n)

        found.append(np.column_stack([
            shares, np.log1p(sizes), np.log1p(words), chars / np.maximum(words, 1), distinct_words / np.maximum(words, 1),
            distinct_lines / np.maximum(lines, 1), words / (breaks + 1.0)]))
    return np.concatenate(found) if found else np.zeros((0, STATISTICS))


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth as arrays: node i has the children 2i + 1 and 2i + 2."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities for rows of statistics."""
        total = np.full(len(rows), self.start)
        at = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to 0/1 labels by Newton steps on the logistic loss.

    With labels of one kind, or none, every score is their smoothed mean.
    """
    inner, width = 2**DEPTH - 1, rows.shape[1]
    mean = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    cells = binned + np.arange(width) * BINS
    margin = np.full(len(rows), start)
    trees = ([], [], [])
    for _ in range(TREES if 0 < labels.sum() < len(labels) else 0):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        feature, threshold, leaf = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1)
        node = np.zeros(len(rows), np.int64)
        for depth in range(DEPTH):
            base, nodes = 2**depth - 1, 2**depth
            where = ((node - base)[:, None] * (width * BINS) + cells).ravel()
            g, h, n = (np.bincount(where, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(axis=2)
                       for x in (gradient, weight, np.ones(len(rows))))
            gain = _value(g, h) + _value(g[:, :, -1:] - g, h[:, :, -1:] - h) - _value(g[:, :, -1:], h[:, :, -1:])
            gain[(n < MIN_ROWS_PER_LEAF) | (n[:, :, -1:] - n < MIN_ROWS_PER_LEAF)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(nodes, -1).max(axis=1) > 1e-6):
                column, cut = divmod(int(best[k]), BINS)
                feature[base + k], threshold[base + k] = column, cuts[column][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = LEARNING_RATE * np.bincount(node - inner, gradient, inner + 1) / (np.bincount(node - inner, weight, inner + 1) + SMOOTHING)
        margin += leaf[node - inner]
        for into, values in zip(trees, (feature, threshold, leaf), strict=True):
            into.append(values)
    return Trees(start, np.array(trees[0], np.int64).reshape(-1, inner), np.array(trees[1]).reshape(-1, inner),
                 np.array(trees[2]).reshape(-1, inner + 1))


def _value(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + SMOOTHING)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Trees:
    """Fit a model to documents (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``label``: 0 or 1).

    At most ``max_rows`` labels are used, drawn by a hash of ``doc_id``, so that the same tables
    give the same model. Null labels and labels without a document are left out.
    """
    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    drawn = labels.where("label IS NOT NULL").select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    found = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .select("doc_id", F.col("label").cast("double"), described("text").alias("statistics")).toPandas().sort_values(["doc_id", "label"]))
    rows = np.stack(found["statistics"]) if len(found) else np.zeros((0, STATISTICS))
    return grow(rows, found["label"].to_numpy(float))


def score(text: Column, trees: Trees) -> Column:
    """The model's probability of label 1 for a whole text; empty and null texts have one too."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(trees.scores(statistics(texts)), pa.float64())

    return scored(text)
