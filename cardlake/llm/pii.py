"""Personal data: fixed formats, and identifiers that the contexts of those reveal.

Email addresses, IP addresses, payment cards and phone numbers are found by their
format. They are the seeds of a bootstrap: the two words before a seed are a
lexical pattern, and patterns and the words that follow them form a graph. A
pattern scores by the share of its occurrences that known identifiers follow; an
identifier-like word (one with a digit) becomes known with the score of the best
pattern before it, and then supports the other patterns that it follows. After a few
rounds, words after high-scoring patterns count as identifiers too, whatever their format. Common phrases score low, as ordinary
words follow them most of the time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import stored
from cardlake.llm.words import (byte_values, combine, hash_filter, may_contain, prefix_hashes, range_hashes,
                                text_blocks, word_bounds)

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "identifier"
MIN_SCORE = 0.5
MIN_SEEDS = 3

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only; later ones cannot match if that fails.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_IS_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_IS_PUNCTUATION = np.array([chr(b) in ".,;:!?)]}\"'" for b in range(256)])

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")  # an address starts after the one before it, and after any other @
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def format_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters) of all data in a fixed format, by start and then in the order of KINDS."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _word_table(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Running hash of the bytes and, per word but the first two of a text: text, hash of the two words before, start and end."""
    starts, ends, first = word_bounds(data, offsets)
    prefix = prefix_hashes(byte_values(data))
    hashes = range_hashes(prefix, starts, ends) if len(data) else np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pattern = combine(hashes, [0, 1])[:max(len(hashes) - 2, 0)]
    at = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.zeros(0, np.int64)
    return prefix, (text[at + 2], pattern[at], starts[at + 2], ends[at + 2])


def _without_punctuation(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Where words end without up to two punctuation marks after them."""
    for _ in range(2):
        stop = stop - (_IS_PUNCTUATION[data[stop - 1]] & (stop - start > 1))
    return stop


def _seed_contexts(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Per seed with two words before it: the hashes of those and of the word that it starts in, and its value."""
    data = np.frombuffer(text.encode(), np.uint8)
    prefix, (_, pattern, begin, stop) = _word_table(data, np.array([0, len(data)]))
    if not len(begin):
        return []
    byte_of = np.flatnonzero((data & 0xC0) != 0x80)
    at = np.searchsorted(begin, byte_of[[start for _, start, _ in found]], "right") - 1
    word = range_hashes(prefix, begin, _without_punctuation(data, begin, stop))
    return [{"pattern": p, "word": w, "value": text[start:end]} for i, p, w, (_, start, end) in zip(
        at.tolist(), pattern[at].view(np.int64).tolist(), word[at].view(np.int64).tolist(), found) if i >= 0]


def _find_formats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, seeds = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = format_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            seeds.append(_seed_contexts(text, found) if found else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, _SPANS),
             pa.array(seeds, pa.list_(pa.struct([("pattern", pa.int64()), ("word", pa.int64()), ("value", pa.string())])))],
            ["doc_id", "spans", "seeds"])


def _identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every identifier-like word with the pattern before it and its place in the document."""
    for batch in batches:
        for begin, _, data, offsets in text_blocks(batch, "text"):
            prefix, table = _word_table(data, offsets)
            digits = np.r_[0, np.cumsum(_IS_DIGIT[data])]
            text, pattern, start, stop = (x[digits[table[3]] > digits[table[2]]] for x in table)
            if not len(text):
                continue
            stop = _without_punctuation(data, start, stop)
            characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            base = characters[offsets[text]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(pattern.view(np.int64)), pa.array(range_hashes(prefix, start, stop).view(np.int64)),
                 batch.column("doc_id").take(pa.array(text + begin)), pa.array(characters[start] - base),
                 pa.array(characters[stop] - base)], ["pattern", "word", "doc_id", "start", "end"])


def _ordinary_words(wanted):
    """Rows with the number of words without a digit that follow a wanted pattern."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch, "text"):
                _, table = _word_table(data, offsets)
                _, pattern, start, stop = (x[may_contain(wanted.value, table[1])] for x in table)
                digits = np.r_[0, np.cumsum(_IS_DIGIT[data])]
                found, count = np.unique(pattern[digits[stop] == digits[start]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count.astype(np.int64))],
                                                 ["pattern", "ordinary"])

    return rows


def _pattern_graph(docs: DataFrame, identifiers: DataFrame, seeds: DataFrame, min_seeds: int) -> DataFrame:
    """Patterns and the identifier-like words after them: pattern, word, n, seeds and ordinary.

    ``n`` counts the pair, ``seeds`` the pattern's different seed values, and
    ``ordinary`` the other words after it. It has every pattern that enough
    identifiers can support, with or without a seed, so each round of scoring
    reaches the contexts of the identifiers that the one before it found.
    """
    edges = stored(identifiers.groupBy("pattern", "word").agg(F.count("*").alias("n")), "pattern_words")
    values = seeds.select("pattern", "value").distinct().groupBy("pattern").agg(F.count("*").alias("seeds"))
    patterns = stored(edges.groupBy("pattern").agg(F.count("*").alias("words")).join(values, "pattern", "left")
                      .where(F.greatest("words", "seeds") >= min_seeds).select("pattern", "seeds"), "patterns")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(patterns, "pattern"))
    ordinary = (docs.mapInArrow(_ordinary_words(wanted), "pattern long, ordinary long")
                .groupBy("pattern").agg(F.sum("ordinary").alias("ordinary")))
    counted = patterns.join(ordinary, "pattern", "left").select(
        "pattern", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("seeds", "ordinary")))
    return stored(edges.join(counted, "pattern"), "pattern_graph")


def _score_patterns(graph: DataFrame, seeds: DataFrame, min_score: float, min_seeds: int) -> DataFrame:
    """Patterns that reach ``min_score`` and stand before ``min_seeds`` different identifiers, with their scores.

    Scores only rise from round to round, so patterns stay once they are in; the
    rounds end with the first one that adds none.
    """
    certain = stored(seeds.select("word", F.lit(1.0).alias("trust")).distinct(), "seed_words")
    known, before, found = certain, -1, 0
    while found > before:
        scores = stored(graph.join(known, "word", "left").groupBy("pattern").agg(
            (F.sum(F.col("n") * F.coalesce("trust", F.lit(0.0))) / (F.sum("n") + F.max("ordinary"))).alias("score"),
            F.greatest(F.count("trust"), F.max("seeds")).alias("support"))
            .where((F.col("score") >= min_score) & (F.col("support") >= min_seeds)), "pattern_scores")
        before, found = found, scores.count()
        learnt = graph.join(scores, "pattern").select("word", F.col("score").alias("trust"))
        known = learnt.unionByName(certain).groupBy("word").agg(F.max("trust").alias("trust"))
    return scores


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE,
                       min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Spans of personal data in every document: doc_id, spans and discovered.

    ``docs`` needs doc_id and text. ``spans`` has the data in a fixed format,
    ``discovered`` the identifiers found by context that do not overlap any of
    it; both hold kind, start and end in characters. A null text has none.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text")
    base = stored(docs.mapInArrow(_find_formats, f"doc_id {kind}, spans {SPANS_TYPE}, "
                                                 "seeds array<struct<pattern: long, word: long, value: string>>"), "format_spans")
    seeds = base.select(F.explode("seeds").alias("seed")).select("seed.*")
    identifiers = stored(docs.mapInArrow(_identifiers, f"pattern long, word long, doc_id {kind}, start long, end long"),
                         "identifiers")
    trusted = _score_patterns(_pattern_graph(docs, identifiers, seeds, min_seeds), seeds, min_score, min_seeds)
    new = (identifiers.join(trusted, "pattern")
           .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
               F.col("start"), F.col("end")))).alias("new")))
    free = F.filter("new", lambda n: ~F.exists("spans", lambda s: (s["start"] < n["end"]) & (n["start"] < s["end"])))
    found = F.transform(free, lambda n: F.struct(F.lit(DISCOVERED).alias("kind"), n["start"].alias("start"),
                                                 n["end"].alias("end")))
    return base.join(new, "doc_id", "left").select(
        "doc_id", "spans", F.coalesce(found, F.array().cast(SPANS_TYPE)).alias("discovered"))
