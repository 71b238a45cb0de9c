"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the words of a
text and the probabilities of the categories before it, so it can use what they
have in common. While training, those probabilities come from models that did
not see the document (out-of-fold), as they will when new texts are scored.

A text is described by which words and word beginnings it holds, so inflected
and derived forms of a term count as well. Features are chosen and models fitted
on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import byte_values, mix, prefix_hashes, range_hashes, text_blocks, word_bounds

BEGINNINGS = (4, 5, 6)
SAMPLE_PER_CLASS = 3000
FEATURES = 400
FOLDS = 4
_RNG_SEED = 11

_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Link(NamedTuple):
    """One classifier: weights of the features, of the earlier categories, and the bias."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float


class Chain(NamedTuple):
    categories: list[str]
    features: np.ndarray  # sorted hashes
    links: list[Link]


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature hash for every word and word beginning, with repeats."""
    starts, ends, first = word_bounds(data, offsets, _SEPARATORS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    prefix = prefix_hashes(byte_values(data))
    texts, hashes = [text], [range_hashes(prefix, starts, ends)]
    for size in BEGINNINGS:
        long = ends - starts >= size
        texts.append(text[long])
        hashes.append(mix(range_hashes(prefix, starts[long], starts[long] + size) + np.uint64(size)))
    return np.concatenate(texts), np.concatenate(hashes)


def _matrix(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    encoded = [t.encode() for t in texts]
    pairs = []
    for i, t in enumerate(encoded):
        _, hashes = text_features(np.frombuffer(t, np.uint8), np.array([0, len(t)]))
        pairs.append(np.unique(hashes))
    rows = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    features, columns = np.unique(np.concatenate(pairs), return_inverse=True)
    return rows, columns, features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, steps: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = _sigmoid(x @ w)
        gradient = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), gradient)
    return w[:-1], float(w[-1])


def train_chain(texts: list[str], labels: np.ndarray, categories: list[str], features: int = FEATURES) -> Chain:
    """Fit the chain; ``labels`` has a 0/1 column per category, in chain order."""
    rows, columns, hashes = _matrix(texts)
    chosen: set[int] = set()
    for y in labels.T:
        yes = np.bincount(columns, y[rows], len(hashes))
        no = np.bincount(columns, minlength=len(hashes)) - yes
        n_yes, n_no = max(y.sum(), 1), max((1 - y).sum(), 1)
        common = (yes + no) / len(texts)
        gap = (yes / n_yes - no / n_no) / np.sqrt(common * (1 - common) * (1 / n_yes + 1 / n_no) + 1e-9)
        gap[yes + no < 5] = 0
        best = np.argsort(-np.abs(gap))[:features]
        chosen.update(best[np.abs(gap[best]) > 3].tolist())
    keep = np.array(sorted(chosen), np.int64)
    place = np.full(len(hashes), -1)
    place[keep] = np.arange(len(keep))
    x = np.zeros((len(texts), len(keep)))
    used = place[columns] >= 0
    x[rows[used], place[columns[used]]] = 1
    fold = np.random.default_rng(_RNG_SEED).integers(0, FOLDS, len(texts))
    earlier = np.zeros((len(texts), 0))
    links = []
    for y in labels.T:
        inputs = np.column_stack([x, earlier])
        weights, bias = fit_linear(inputs, y)
        links.append(Link(weights[:len(keep)], weights[len(keep):], bias))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            w, b = fit_linear(inputs[fold != k], y[fold != k])
            unseen[fold == k] = _sigmoid(inputs[fold == k] @ w + b)
        earlier = np.column_stack([earlier, unseen])
    return Chain(categories, hashes[keep], links)


def predict_chain(chain: Chain, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of each category for each text."""
    count = len(offsets) - 1
    text, hashes = text_features(data, offsets)
    at = np.searchsorted(chain.features, hashes)
    known = at < len(chain.features)
    known[known] = chain.features[at[known]] == hashes[known]
    pairs = np.unique(text[known] * len(chain.features) + at[known]) if known.any() else np.zeros(0, np.int64)
    row, column = np.divmod(pairs, max(len(chain.features), 1))
    out = np.zeros((count, 0))
    for link in chain.links:
        score = np.bincount(row, link.words[column], count) + out @ link.earlier + link.bias
        out = np.column_stack([out, _sigmoid(score)])
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], verdict: str = "toxic",
                   per_class: int = SAMPLE_PER_CLASS, threshold: float = 0.3) -> DataFrame:
    """Probability of each category for every document, and whether ``verdict`` reaches ``threshold``.

    ``docs`` needs doc_id and text, ``labels`` doc_id and a 0/1 column per
    category, listed in chain order. At most ``per_class`` documents with and as
    many without the verdict are learnt from, drawn by a hash of doc_id. Rows with
    a null label are not learnt from. Returns doc_id, one ``p_`` column per
    category, and the verdict as a boolean. A null or empty text is not toxic.
    """
    complete = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    rows = []
    for value in (0, 1):
        drawn = complete.where(F.col(verdict) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        rows += docs.select("doc_id", "text").join(drawn, "doc_id").where("text is not null").select(
            "text", *categories).collect()
    truth = np.array([[r[c] for c in categories] for r in rows], float)
    chain = train_chain([r.text for r in rows], truth, categories) if rows else None
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]
    which = categories.index(verdict)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text"):
                p = np.zeros((end - first, len(categories)))
                if shared.value is not None:
                    p = predict_chain(shared.value, data, offsets)
                toxic = (p[:, which] >= threshold) & (np.diff(offsets) > 0)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], *map(pa.array, p.T), pa.array(toxic)],
                                                 ["doc_id", *names, verdict])

    schema = ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *(f"{n} double" for n in names), f"{verdict} boolean"])
    return docs.select("doc_id", "text").mapInArrow(score, schema)
