"""Near-duplicate documents by HyperMinHash signatures, confirmed on the full shingle sets.

A document is the set of its distinct five-word shingles. Two documents are
linked when 100 * |intersection| >= percent * |union|; linked documents form
groups, and the smallest id of a group stands for it.

1. Every set gets a HyperMinHash signature: its shingles are dealt to buckets,
   and a bucket keeps the number of leading zeros of its smallest hash and the
   mantissa bits that follow, 16 bits in all. Empty buckets borrow from others
   in a fixed random order, so small sets have full signatures too.
2. Documents with equal sets collapse to their smallest id. Only that one goes on,
   so thousands of copies cost one signature.
3. Signatures are cut into bands. Documents that share a band form a bucket.
   A band has 7 registers, or fewer for a threshold below 85 %, so that a pair at the
   threshold (from 31 % on) is missed with a probability below 1 in 100,000, a closer one
   far more rarely.
4. In each bucket, every member is compared with one central member instead of
   with all others: first by the Jaccard similarity that the registers estimate,
   corrected for chance collisions, then exactly. Between members that this leaves
   unconnected, rare shingles decide. A linked pair either shares one of the rarest
   shingles of both, which finds it, or none of its rare shingles at all, which
   rules it out when there are many. So no link is lost, and a large group of
   loosely similar texts does not need all its pairs compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.graph import connected_components
from cardlake.llm.words import combine, gives_memory_back, mix, shingle_sets, text_blocks, word_hashes
from cardlake.session import checkpointed

BANDS = 32
BAND_REGISTERS = 7
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
PERCENT = 85
MISSED = 1e-5  # how often a pair at the threshold may share no band
CONFIRMED_PAIRS = 32  # pairs whose shingle sets are held at a time
RARE = 10  # a shingle is rare when at most so many of the documents in question have it

_RNG = np.random.default_rng(77)
_LENDERS = _RNG.integers(0, REGISTERS, (4096, REGISTERS))
_EMPTY = np.uint64(2**64 - 1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of each set, one row per set; sets must not be empty."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    items = np.concatenate(sets)
    bucket = ((items >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    least = np.full(len(sets) * REGISTERS, _EMPTY)
    np.minimum.at(least, np.repeat(np.arange(len(sets)) * REGISTERS, sizes) + bucket.astype(np.int64), mix(items))
    own = least.reshape(len(sets), REGISTERS)
    full = own.copy()
    row, place = np.nonzero(own == _EMPTY)
    for lenders in _LENDERS:
        if not len(row):
            break
        lent = own[row, lenders[place]]
        full[row, place] = lent
        row, place = row[lent == _EMPTY], place[lent == _EMPTY]
    if len(row):  # a handful of shingles only: the smallest hash of all stands in
        full[row, place] = own.min(axis=1)[row]
    zeros = 64 - np.frexp(full.astype(np.float64))[1].astype(np.int64).clip(0, 64)
    mantissa = (full << np.minimum(zeros + 1, 63).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << MANTISSA_BITS) | mantissa.astype(np.int64)).astype(np.uint16)


def band_length(percent: int) -> int:
    """Registers per band: as many as keep the pairs missed at the threshold below ``MISSED``, up to BAND_REGISTERS."""
    if percent >= PERCENT:
        return BAND_REGISTERS
    return max(1, int(math.log(1 - MISSED ** (1 / BANDS)) / math.log(max(percent, 1) / 100)))


def band_keys(rows: np.ndarray, length: int = BAND_REGISTERS) -> np.ndarray:
    """One 64-bit key per band of ``length`` registers for each row of registers."""
    bands = rows[:, :BANDS * length].astype(np.uint64)
    keys = combine(bands.ravel(), list(range(length)))[::length].reshape(len(rows), BANDS)
    return mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def estimated_jaccard(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers.

    Different smallest hashes agree in leading zeros with probability 1/3 and then
    in the mantissa with 2**-MANTISSA_BITS; these chance collisions are taken off.
    """
    chance = 2.0**-MANTISSA_BITS / 3
    return (equal / REGISTERS - chance) / (1 - chance)


def _signatures(length: int):
    @gives_memory_back
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text"):
                sets = shingle_sets(*word_hashes(data, offsets))
                some = [i for i, s in enumerate(sets) if len(s)]
                signature: list = [None] * len(sets)
                keys: list = [None] * len(sets)
                if some:
                    found = registers([sets[i] for i in some])
                    for i, row, bands in zip(some, found, band_keys(found, length)):
                        signature[i], keys[i] = row.tobytes(), bands
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(list(map(len, sets)), pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]),
                     pa.array(signature, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "registers", "bands"])

    return rows


def signatures(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: size and digest of its shingle set, its registers and its band keys for a threshold."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures(band_length(percent)), "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>")


@gives_memory_back
def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(estimated_jaccard((a == b).sum(axis=1)))],
                ["a", "b", "estimate"])


def _confirm(percent: int):
    @gives_memory_back
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first in range(0, batch.num_rows, CONFIRMED_PAIRS):
                pairs = batch.slice(first, CONFIRMED_PAIRS)
                sides = [[s for _, _, data, offsets in text_blocks(pairs, c) for s in shingle_sets(*word_hashes(data, offsets))]
                         for c in ("text_a", "text_b")]
                for x, y in zip(*sides):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


@gives_memory_back
def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_blocks(batch, "text"):
            sets = shingle_sets(*word_hashes(data, offsets))
            ids = np.repeat(batch.column("doc_id")[first:end].to_numpy(), list(map(len, sets)))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))],
                                             ["doc_id", "shingle"])


class _Checker:
    """Confirms candidate pairs: sizes first, then registers, then the full sets."""

    def __init__(self, docs: DataFrame, marked: DataFrame, members: DataFrame, percent: int):
        near = members.select("doc_id").distinct()
        self.percent = percent
        self.marked = checkpointed(marked.join(near, "doc_id", "left_semi").select("doc_id", "n_shingles", "registers", "bands"))
        self.texts = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").join(near, "doc_id", "left_semi"))

    def _shingles_of(self, members: DataFrame) -> DataFrame:
        return (self.texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                .mapInArrow(_shingles, "doc_id long, shingle long"))

    def linkable(self, members: DataFrame) -> DataFrame:
        """``members`` without those that have too many shingles of their own to be linked with any other."""
        own = (self._shingles_of(members).groupBy("shingle")
               .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
               .groupBy("doc_id").agg(F.count("*").alias("own")))
        alone = own.join(self.marked, "doc_id").where(100 * (F.col("n_shingles") - F.col("own")) < self.percent * F.col("n_shingles"))
        return checkpointed(members.join(alone, "doc_id", "left_anti"))

    def rare_shingles(self, members: DataFrame) -> DataFrame:
        """Per member: size ``n`` of its set, how many of its shingles are ``rare``, and the ``rarest`` that others have.

        In order of frequency, the first shingle that a linked pair shares is among
        the first (100 - percent) % and one of either set; ``rarest`` ends there.
        """
        few = self._shingles_of(members).groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
        held = self._shingles_of(members).join(few, "shingle").groupBy("doc_id").agg(
            F.count("*").alias("rare"), F.count_if(F.col("n") == 1).alias("own"),
            F.sort_array(F.collect_list(F.when(F.col("n") > 1, F.struct("n", "shingle")))).alias("shared"))
        reach = F.floor(F.col("n_shingles") * (100 - self.percent) / 100) + 1 - F.col("own")
        return checkpointed(
            self.marked.join(members.select("doc_id", "component").distinct(), "doc_id").join(held, "doc_id", "left").select(
                "doc_id", "component", "bands", F.col("n_shingles").alias("n"), F.coalesce("rare", F.lit(0)).alias("rare"),
                F.slice("shared", F.lit(1), F.greatest(reach, F.lit(0)).cast("int"))["shingle"].alias("rarest")))

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (doc_id, other) that are linked, as columns a < b."""
        pairs = pairs.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct()
        sides = [self.marked.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                                    F.col("registers").alias(f"registers_{s}")) for s in "ab"]
        # Five standard deviations below the threshold: a true link is not lost to the estimate.
        share = self.percent / 100
        floor = share - 5 * (share * (1 - share) / REGISTERS) ** 0.5
        likely = (pairs.join(sides[0], "a").join(sides[1], "b")
                  .where(100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b"))
                  .select("a", "b", "registers_a", "registers_b")
                  .mapInArrow(_estimate, "a long, b long, estimate double").where(F.col("estimate") >= floor))
        texts = [self.texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
        return checkpointed(likely.select("a", "b").join(texts[0], "a").join(texts[1], "b")
                            .mapInArrow(_confirm(self.percent), "a long, b long"))


def _star_pairs(members: DataFrame) -> DataFrame:
    """Each band's members paired with its leader, the one that meets the most documents over all its bands."""
    crowd = members.groupBy("band").agg(F.count("*").alias("n"))
    meets = members.join(crowd, "band").groupBy("doc_id").agg(F.sum("n").alias("meets"))
    leaders = checkpointed(members.join(meets, "doc_id").groupBy("band").agg(
        F.max_by("doc_id", F.struct("meets", "doc_id")).alias("other")))
    return members.join(leaders, "band").where("doc_id <> other")


def _open_pairs(members: DataFrame, groups: DataFrame, checker: _Checker) -> DataFrame:
    """Pairs in one band that earlier links leave unconnected and that may still be linked."""
    labelled = checkpointed(members.join(groups, members.doc_id == groups.node, "left")
                            .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mains = checkpointed(labelled.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
                         .agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts"))
                         .where("parts > 1").drop("parts"))
    # Without the documents that cannot be linked with any, more shingles of the others turn out to be rare.
    around = checker.linkable(labelled.join(mains, "band"))
    sets = checker.rare_shingles(around)

    def others(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, *(F.col(c).alias(f"other_{c}") for c in df.columns if c != key))

    placed = sets.select("doc_id", "component", "n", "rare", F.explode("rarest").alias("shingle"))
    sharing = (placed.join(others(placed, "shingle"), "shingle")
               .where((F.col("doc_id") < F.col("other_doc_id")) & (F.col("component") != F.col("other_component"))
                      & (100 * F.least("n", "other_n") >= checker.percent * F.greatest("n", "other_n"))))

    sized = around.join(sets.drop("component", "rarest"), "doc_id")
    common = F.least(F.col("n") - F.col("rare"), F.col("other_n") - F.col("other_rare"))
    # Loosely similar texts meet in several bands. Only the first one that they share pairs them.
    first_band = F.array_intersect("bands", "other_bands")[0]
    apart = (sized.join(others(sized.where("component <> main"), "band"), "band")
             .where((F.col("component") != F.col("other_component"))
                    & ((F.col("component") == F.col("main")) | (F.col("doc_id") < F.col("other_doc_id")))
                    & (100 * common >= checker.percent * (F.col("n") + F.col("other_n") - common))
                    & (F.col("band") == first_band)))
    pair = "doc_id", F.col("other_doc_id").alias("other")
    return sharing.select(*pair).unionByName(apart.select(*pair))


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. Returns doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to, itself included) and kept (doc_id = component_id). A text with
    one to four words is one shingle. Null, empty and blank texts have no shingles
    and stay alone.
    """
    marked = checkpointed(signatures(docs, percent))
    first = checkpointed(marked.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id")))
    distinct = marked.join(first.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    keyed = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = checkpointed(keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"))
    members = checkpointed(keyed.join(shared, "band"))
    checker = _Checker(docs, distinct, members, percent)

    links = checker.links(_star_pairs(members))
    links = links.unionByName(checker.links(_open_pairs(members, connected_components(links), checker)))
    groups = connected_components(links)
    classes = (first.join(groups, first.first_id == groups.node, "left")
               .select("set_key", F.coalesce("component", "first_id").alias("component_id")))
    return (marked.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
