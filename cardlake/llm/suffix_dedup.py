"""Removal of long byte strings that occur more than once in a corpus.

Texts are taken as UTF-8 bytes. Every byte that lies in a 200-byte string which
also starts anywhere else, in the same text or another, is removed.

Sorting a suffix for every byte would multiply the corpus. Instead, each 200-byte
string names one of its positions, its anchor: the one whose next 48 bytes have
the smallest hash. Equal strings have their anchor at the same place, so only
suffixes at anchors (about one in 77 bytes) need comparing, together with the
bytes before them that belong to the same strings.

1. The leading 48 bytes of all anchor suffixes are counted by hash. Anchors whose
   lead is unique belong to no repeated string.
2. The other suffixes are range-partitioned by their leading bytes with sampled
   splitters and sorted within each bucket. Suffixes with one lead never fall on
   both sides of a boundary. Equal neighbours are repeated as a whole; for the
   others, the strings around the anchors are compared one by one.
3. Leads with very many suffixes would make one large bucket. Their strings are
   counted across the cluster instead.

Digests name the texts, so null and repeated ids do no harm. Of a text that occurs
whole more than once, the copies with the smallest id go through steps 2 and 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import stored
from cardlake.llm.words import mix, prefix_hashes, range_hashes, text_blocks

MIN_BYTES = 200
LEAD_BYTES = 48
HOT_LEAD = 20_000

_BYTE_VALUES = np.random.default_rng(4).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_BITS = np.uint64(24)
_PLACES = np.uint64((1 << 24) - 1)


def find_anchors(data: np.ndarray, offsets: np.ndarray, size: int = MIN_BYTES, lead: int = LEAD_BYTES
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``size``-byte strings of each text.

    Returns per anchor its text, its position, the first and last start of a
    string that it stands for, and the hash of its lead.
    """
    none = np.zeros(0, np.int64)
    if len(data) < size:
        return none, none, none, none, none.view(np.uint64)
    prefix = prefix_hashes(_BYTE_VALUES[data])
    at = np.arange(len(data) - lead + 1)
    hashes = range_hashes(prefix, at, at + lead)
    # Smallest hash in each run of size - lead + 1 places; the place breaks ties from the left.
    least = (hashes & ~_PLACES) | (at.astype(np.uint64) & _PLACES)
    span, width = 1, size - lead + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    start = np.flatnonzero(at[:len(least)] + size <= offsets[text + 1])
    if not len(start):
        return none, none, none, none, none.view(np.uint64)
    place = start + ((least[start] - start.astype(np.uint64)) & _PLACES).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(start) != 1)])
    last = np.r_[new[1:], len(start)] - 1
    return text[start[new]], place[new], start[new], start[last], hashes[place[new]]


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in text_blocks(batch, "text"):
            text, place, _, _, lead = find_anchors(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lead.view(np.int64)), batch.column("digest").take(pa.array(text + begin)),
                 pa.array((place - offsets[text]).astype(np.int32))], ["lead", "digest", "place"])


def _marked_anchors(batch: pa.RecordBatch, column: str) -> Iterator[tuple]:
    """The anchors of each text at the places that ``column`` lists, with the text's bytes."""
    for i in range(batch.num_rows):
        places = batch.column(column)[i].values
        if places is None or not len(places):
            continue
        _, _, data, offsets = next(text_blocks(batch.slice(i, 1), "text"))
        _, place, first, last, _ = find_anchors(data, offsets)
        yield batch.column("digest")[i].as_py(), data, *(
            x[np.isin(place, places.to_numpy())] for x in (place, first, last))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per marked anchor the bytes from it on, and those before it, of all strings that it stands for."""
    for batch in batches:
        rows: list[tuple] = []
        for digest, data, place, first, last in _marked_anchors(batch, "places"):
            whole = data.tobytes()
            rows += [(whole[p:b + MIN_BYTES], whole[a:p], digest, a)
                     for p, a, b in zip(place.tolist(), first.tolist(), last.tolist())]
        if rows:
            suffix, before, digest, start = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(suffix, pa.binary()), pa.array(before, pa.binary()), pa.array(digest, pa.binary()),
                 pa.array(start, pa.int32())], ["suffix", "before", "digest", "start"])


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _compare(table: pa.Table) -> pa.RecordBatch:
    """Repeated stretches among sorted suffixes; all suffixes with the same lead must be there."""
    suffix, before = (table.column(c).combine_chunks() for c in ("suffix", "before"))
    count = len(table)
    same = np.zeros(count + 1, bool)
    same[1:-1] = pc.and_(pc.equal(suffix[1:], suffix[:-1]), pc.equal(before[1:], before[:-1])).to_numpy(False)
    copied = same[1:] | same[:-1]
    # One of each set of equal entries goes into the comparison of single strings.
    only = np.flatnonzero(~same[:-1])
    texts = pc.binary_join_element_wise(before.take(pa.array(only)), suffix.take(pa.array(only)), b"")
    sizes = pc.binary_length(texts).to_numpy(False).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    windows = sizes - MIN_BYTES + 1
    entry = np.repeat(np.arange(len(only)), windows)
    start = np.arange(len(entry)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = offsets[entry] + start
    hashes = range_hashes(prefix_hashes(_BYTE_VALUES[data]), at, at + MIN_BYTES)
    order = np.argsort(hashes)
    equal = np.diff(hashes[order]) == 0
    again = np.zeros(len(hashes), bool)
    again[order] = np.r_[False, equal] | np.r_[equal, False]
    again &= ~copied[only][entry]
    # Runs of repeated strings, cut where one entry ends; equal entries are repeated from end to end.
    marks = np.flatnonzero(again)
    breaks = np.r_[True, (np.diff(marks) != 1) | (np.diff(entry[marks]) != 0)] if len(marks) else np.zeros(0, bool)
    heads = np.flatnonzero(breaks)
    tails = np.r_[heads[1:], len(marks)][:len(heads)] - 1
    rows = only[entry[marks[heads]]]
    whole = np.flatnonzero(copied)
    length = (pc.binary_length(suffix).to_numpy(False) + pc.binary_length(before).to_numpy(False)).astype(np.int64)
    begin = table.column("start").to_numpy().astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [table.column("digest").combine_chunks().take(pa.array(np.r_[rows, whole])),
         pa.array(np.r_[begin[rows] + start[marks[heads]], begin[whole]]),
         pa.array(np.r_[begin[rows] + start[marks[tails]] + MIN_BYTES, (begin + length)[whole]])],
        ["digest", "start", "end"])


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted stream between different leads, and compare what lies between the cuts."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        leads = pc.binary_slice(held.column("suffix"), 0, LEAD_BYTES).combine_chunks()
        ends = np.flatnonzero(pc.not_equal(leads[1:], leads[:-1]).to_numpy(False))
        if len(ends):
            yield _compare(held[:ends[-1] + 1])
            held = held[ends[-1] + 1:]
    if held is not None and len(held):
        yield _compare(held)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and start of every string at anchors with a hot lead."""
    for batch in batches:
        for digest, data, _, first, last in _marked_anchors(batch, "hot_places"):
            start = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
            hashes = mix(range_hashes(prefix_hashes(_BYTE_VALUES[data]), start, start + MIN_BYTES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.repeat(pa.scalar(digest, pa.binary()), len(start)), pa.array(start)],
                ["string", "digest", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, found.values.field("start").to_numpy(), 1)
            np.add.at(change, found.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(data[~gone].tobytes())
            spans.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in _runs(gone)))])
        yield pa.RecordBatch.from_arrays(
            [batch.column("digest"), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["digest", "spans", "kept"])


def remove_repeats(docs: DataFrame, hot_lead: int = HOT_LEAD) -> DataFrame:
    """What repeats in each document: doc_id, n_bytes, sha256, spans and kept, one row for each row of ``docs``.

    ``docs`` needs doc_id and text; ids may be null or repeat. ``sha256`` is the whole
    text's. ``spans`` lists the removed stretches as byte ranges [start, end); ``kept``
    holds the remaining bytes, or null where nothing was removed. A null text counts
    as empty, and a text under 200 bytes keeps everything.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.unhex(F.md5(text)).alias("digest"))
    whole = docs.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    copies = stored(whole.where(F.col("n_bytes") >= MIN_BYTES).groupBy("digest")
                    .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "text_copies")

    anchors = stored(docs.select("digest", "text").mapInArrow(_leads, "lead long, digest binary, place int"), "suffix_anchors")
    where = F.xxhash64("digest", "place")
    leads = stored(anchors.groupBy("lead").agg(F.min(where).alias("a"), F.max(where).alias("b"), F.count("*").alias("n"))
                   .where("a <> b").select("lead", (F.col("n") > hot_lead).alias("hot")), "repeated_leads")
    places = (anchors.join(leads, "lead").groupBy("digest")
              .agg(F.collect_set(F.when(~F.col("hot"), F.col("place"))).alias("places"),
                   F.collect_set(F.when(F.col("hot"), F.col("place"))).alias("hot_places"))
              .join(copies, "digest"))
    first = (docs["digest"] == places["digest"]) & docs["doc_id"].eqNullSafe(places["first_id"])
    held = stored(docs.join(places, first).select(docs["digest"], "text", "places", "hot_places", "copies"), "texts_with_repeats")

    suffixes = held.select("digest", "text", "places").mapInArrow(
        _suffixes, "suffix binary, before binary, digest binary, start int")
    near = (suffixes.repartitionByRange(F.substring("suffix", 1, LEAD_BYTES)).sortWithinPartitions("suffix", "before")
            .mapInArrow(_compare_buckets, "digest binary, start long, end long"))
    strings = held.where(F.size("hot_places") > 0).select("digest", "text", "hot_places").mapInArrow(
        _single_strings, "string long, digest binary, start long")
    again = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    hot = strings.join(again, "string").select("digest", "start", (F.col("start") + MIN_BYTES).alias("end"))
    found = near.unionByName(hot).groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    removed = held.where("copies = 1").select("digest", "text").join(found, "digest").mapInArrow(
        _remove, "digest binary, spans array<struct<start: long, end: long>>, kept binary")

    alone = whole.join(copies, "digest", "left").join(removed, "digest", "left")
    all_of_it = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    return alone.select(
        "doc_id", "n_bytes", "sha256",
        F.when(F.col("copies") > 1, all_of_it).otherwise(F.coalesce("spans", F.array().cast(
            "array<struct<start: long, end: long>>"))).alias("spans"),
        F.when(F.col("copies") > 1, F.lit(b"")).otherwise(F.col("kept")).alias("kept"))
