"""Search for benchmark passages in training documents by spaced-seed hashing.

A seed is six words out of a longer run; fixed masks say which positions count,
so a word that was replaced at an ignored position does no harm. Seeds that a
document and a benchmark item share lead to a comparison of the words around
them. A match is a window of 13 words of which at least 11 agree in place. The
two masks together find every such window, wherever its two differing words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import combine, hash_filter, may_contain, text_blocks, word_hashes

MASKS = ["1111011", "111010011"]
WINDOW = 13
MIN_EQUAL = 11

_PLACES = [[i for i, c in enumerate(mask) if c == "1"] for mask in MASKS]
_CONTEXT = 2 * (WINDOW - 1) + max(map(len, MASKS))


def _seed_rows(id_column: str, outside: int, wanted=None):
    """A mapper from texts to rows (seed, id, place, around); with ``wanted`` only for seeds that pass the filter."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(_CONTEXT) - (WINDOW - 1)
        for batch in batches:
            for begin, end, data, offsets in text_blocks(batch, "text"):
                words, first = word_hashes(data, offsets)
                text_of = np.repeat(np.arange(end - begin), np.diff(first))
                for k, places in enumerate(_PLACES):
                    seeds = combine(words, places) ^ np.uint64(k)
                    start = np.flatnonzero(text_of[:len(seeds)] == text_of[places[-1]:])
                    if wanted is not None:
                        start = start[may_contain(wanted.value, seeds[start])]
                    if not len(start):
                        continue
                    text = text_of[start]
                    at = start[:, None] + around
                    inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
                    near = np.where(inside, words[at.clip(0, len(words) - 1)].astype(np.uint32) | np.uint32(2),
                                    np.uint32(outside))
                    flat = pa.py_buffer(near.tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds[start].view(np.int64)), batch.column("id").take(pa.array(text + begin)),
                         pa.array(start - first[text]),
                         pa.Array.from_buffers(pa.binary(4 * _CONTEXT), len(start), [None, flat]).cast(pa.binary())],
                        ["seed", id_column, f"{id_column}_at", f"{id_column}_words"])

    return rows


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        doc, item = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, _CONTEXT)
                     for c in ("doc_id_words", "item_id_words"))
        total = np.zeros((len(doc), _CONTEXT + 1), np.int64)
        np.cumsum(doc == item, axis=1, out=total[:, 1:])
        equal = total[:, WINDOW:] - total[:, :-WINDOW]
        best = equal.argmax(axis=1)
        most = equal[np.arange(len(doc)), best]
        found = batch.select(["doc_id", "item_id"])
        places = [pa.array(batch.column(f"{c}_at").to_numpy() + best - (WINDOW - 1)) for c in ("doc_id", "item_id")]
        yield pa.RecordBatch.from_arrays([*found.columns, *places, pa.array(most)],
                                         ["doc_id", "item_id", "doc_word", "item_word", "equal_words"]
                                         ).filter(pa.array(most >= MIN_EQUAL))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: one row per document and item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Returns doc_id, item_id, the word at which the best window starts
    in either text (from 0), and how many of its 13 words agree. Null texts and
    texts under 13 words match nothing, but for those of 11 or 12 words that agree whole.
    """
    spark = docs.sparkSession
    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = "seed long, {0} {1}, {0}_at long, {0}_words binary"
    tests = (benchmark.select(F.col("item_id").alias("id"), "text")
             .mapInArrow(_seed_rows("item_id", 0), schema.format("item_id", kinds[1])))
    wanted = spark.sparkContext.broadcast(hash_filter(tests, "seed"))
    seeds = (docs.select(F.col("doc_id").alias("id"), "text")
             .mapInArrow(_seed_rows("doc_id", 1, wanted), schema.format("doc_id", kinds[0])))
    found = seeds.join(tests, "seed").drop("seed").mapInArrow(
        _verify, f"doc_id {kinds[0]}, item_id {kinds[1]}, doc_word long, item_word long, equal_words long")
    best = F.max_by(F.struct("doc_word", "item_word", "equal_words"),
                    F.struct("equal_words", -F.col("doc_word"), -F.col("item_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark.

    Documents are told apart by their text alone, so null and repeated ids do no
    harm. A null text stays.
    """
    texts = docs.select(F.md5("text").alias("doc_id"), "text")
    leaks = benchmark_matches(texts, benchmark).select(F.col("doc_id").alias("_leaked_text")).distinct()
    return docs.join(leaks, F.md5("text") == F.col("_leaked_text"), "left_anti")
