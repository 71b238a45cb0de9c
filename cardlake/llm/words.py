"""Vectorised hashing of words and word shingles, straight from Arrow string buffers.

A word is a maximal run of bytes other than space and U+0009 to U+000D, with A-Z
lower-cased. Each function works on a block of texts at once, so no Python loop
runs over words. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5
# A hash filter has a fixed size, whatever it is built from: 2**20 numbers of 64 bits.
_FILTER_BITS = 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POSITION_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def gives_memory_back(stage: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """Make a function for ``mapInArrow`` return unused memory to the machine when its task ends.

    Worker processes are kept for later tasks, and an executor can hold several idle ones.
    """
    @wraps(stage)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from stage(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim is not None:
            trim(0)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(batch: pa.RecordBatch, column: str, max_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``max_bytes`` of text.

    Yields first row, end row, the rows' UTF-8 bytes, and where each row's text
    starts in them (with the end as last entry). A null text is empty.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer block arrives."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i values."""
    up, _ = _Powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return total


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal content wherever it stands."""
    _, down = _Powers.upto(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def gap_hashes(values: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """The hash of all values, and for each place the hash of the values without the one there."""
    prefix = prefix_hashes(mix(values))
    without = prefix[:-1] + (prefix[-1] - prefix[1:]) * np.uint64(_BASE_INVERSE)
    return mix(prefix[-1:])[0], mix(without)


def byte_values(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, the same for both cases of A-Z."""
    return _BYTE_VALUES[data]


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (total as last entry)."""
    word = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= ~word[:-1]
    after[:-1] |= ~word[1:]
    starts = np.flatnonzero(word & before)
    return starts, np.flatnonzero(word & after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of words before each text (total as last entry)."""
    starts, ends, first = word_bounds(data, offsets)
    return range_hashes(prefix_hashes(byte_values(data)), starts, ends), first


def combine(words: np.ndarray, places: list[int]) -> np.ndarray:
    """For every start i, a hash of words i + place for each place; starts stop where places run out."""
    count = max(0, len(words) - places[-1])
    total = np.full(count, len(places), np.uint64)
    for k, place in enumerate(places):
        total += words[place:place + count] * _POSITION_FACTORS[k]
    return mix(total)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    runs = combine(words, list(range(size)))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        else:
            out.append(combine(words[a:b], list(range(b - a))) if b > a else runs[:0])
    return out


def hash_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """An 8 MB bit table of the hashes in ``column``; safe to broadcast, as its size never changes."""
    words = (hashes.select(F.shiftrightunsigned(column, 64 - _FILTER_BITS).alias("word"),
                           F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, 32) & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(1 << _FILTER_BITS, np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where a hash is certainly not among those that the filter was built from."""
    word = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
    return (table[word] >> ((hashes >> np.uint64(32)) & np.uint64(63))) & np.uint64(1) == 1
