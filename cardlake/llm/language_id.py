"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each filter's strongest response in a window goes into a softmax over the
languages. A document's prediction is the mean over all its windows, weighted by
the bytes in them, so whole texts count. The network is trained in numpy on a
bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import stored
from cardlake.llm.words import text_blocks

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DOCS_PER_LANGUAGE = 500
WINDOWS_PER_DOC = 4
EPOCHS = 8
UNKNOWN = "und"


class Network(NamedTuple):
    """For each width a response table (place in the filter, byte, filter); then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes as rows of WINDOW_BYTES, zero-padded; each row's text and number of real bytes."""
    counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[text] + number * WINDOW_BYTES
    size = np.minimum(offsets[text + 1] - start, WINDOW_BYTES)
    place = np.arange(WINDOW_BYTES)
    rows = data[np.minimum(start[:, None] + place, max(len(data) - 1, 0))] if len(text) else \
        np.zeros((0, WINDOW_BYTES), np.uint8)
    return np.where(place < size[:, None], rows, 0).astype(np.uint8), text, size


def _responses(rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    length = rows.shape[1] - len(table) + 1
    total = np.take(table[0], rows[:, :length], axis=0)
    for k in range(1, len(table)):
        total += np.take(table[k], rows[:, k:k + length], axis=0)
    return total


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def predict(network: Network, rows: np.ndarray, at_once: int = 256) -> np.ndarray:
    """Language probabilities of each window."""
    out = [np.zeros((0, len(network.languages)), np.float32)]
    for i in range(0, len(rows), at_once):
        pooled = np.concatenate([_responses(rows[i:i + at_once], t).max(axis=1) for t in network.tables], axis=1)
        out.append(_softmax(np.maximum(pooled, 0) @ network.weights + network.bias))
    return np.concatenate(out)


def train(texts: list[str], labels: list[str], epochs: int = EPOCHS, seed: int = 5) -> Network:
    """Fit the network to labelled texts by Adam, on windows spread evenly over each text."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, truth = [], []
    for text, label in zip(texts, labels):
        data = np.frombuffer(text.encode(), np.uint8)
        windows = cut_windows(data, np.array([0, len(data)]))[0]
        windows = windows[np.unique(np.linspace(0, len(windows) - 1, WINDOWS_PER_DOC).astype(int))] if len(windows) else windows
        rows.append(windows)
        truth += [languages.index(label)] * len(windows)
    rows, truth = np.concatenate(rows), np.array(truth)
    tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    for table in tables:
        table[:, 0] = 0  # padding
    weights = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    values = [*tables, weights, bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), 64):
            batch, target = rows[order[i:i + 64]], truth[order[i:i + 64]]
            peaks, pooled = [], []
            for table in tables:
                response = _responses(batch, table)
                peaks.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, peaks[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(target)), target] -= 1
            error /= len(target)
            back = (error @ weights.T) * (hidden > 0)
            gradients = []
            for n, table in enumerate(tables):
                gradient = np.zeros_like(table)
                part = back[:, n * FILTERS:(n + 1) * FILTERS]
                for k in range(len(table)):  # only the strongest place of each filter learns
                    byte = np.take_along_axis(batch, peaks[n] + k, axis=1)
                    np.add.at(gradient[k], (byte, np.arange(FILTERS)), part)
                gradient[:, 0] = 0
                gradients.append(gradient)
            gradients += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for value, gradient, (first, second) in zip(values, gradients, moments):
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient**2 - second)
                value -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Network(languages, tables, weights, bias)


def draw_examples(docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """Up to ``per_language`` documents of each lang: columns doc_id, lang and text.

    Hashes of doc_id share a language's documents out among ``per_language`` bins, and
    each bin gives one document. So every language is drawn from, and only ids are
    compared; texts are read for the drawn ids alone. Rows without an id are not drawn.
    """
    draw = F.xxhash64("doc_id")
    ids = (docs.where("doc_id is not null and lang is not null")
           .groupBy("lang", F.pmod(draw, F.lit(per_language)).alias("bin")).agg(F.min_by("doc_id", F.struct(draw, "doc_id")).alias("doc_id"))
           .select("lang", "doc_id"))
    return (docs.select("doc_id", "lang", "text").join(stored(ids, "language_examples"), ["lang", "doc_id"], "left_semi")
            .groupBy("doc_id", "lang").agg(F.min("text").alias("text")))


def identify_language(docs: DataFrame, learn_from: Column, per_language: int = DOCS_PER_LANGUAGE) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every document.

    ``docs`` needs doc_id, text and lang. The network learns from at most
    ``per_language`` documents of each lang, among those where ``learn_from`` holds.
    lang is not used otherwise. A text that is null or has no letter gets ``und`` and
    a score of 0; so do all if there is nothing to learn from.
    """
    sample = sorted(draw_examples(docs.where(learn_from & F.col("text").rlike(r"\p{L}")), per_language).collect())
    network = train([r.text for r in sample], [r.lang for r in sample]) if sample else None
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text"):
                names, scores = [UNKNOWN] * (end - first), np.zeros(end - first)
                if model is not None:
                    rows, text, size = cut_windows(data, offsets)
                    total = np.zeros((end - first, len(model.languages)))
                    np.add.at(total, text, predict(model, rows) * size[:, None])
                    total /= np.maximum(np.diff(offsets), 1)[:, None]
                    scores = total.max(axis=1).clip(0, 1)
                    names = [model.languages[i] for i in total.argmax(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(names), pa.array(scores),
                     batch.column("lettered")[first:end]], ["doc_id", "lang_pred", "score", "lettered"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        classify, f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, lettered boolean")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
