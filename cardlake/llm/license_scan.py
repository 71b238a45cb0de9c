"""License notices in documents, found in spite of misspellings and odd punctuation.

A notice is a short phrase that may differ in a few characters, inserted, deleted
or replaced. Cut into one piece more than that number, at least one piece stands
unchanged wherever the notice occurs. An Aho-Corasick automaton finds the pieces
of all notices in one pass over the text. Around each hit, a regular expression
with bounded errors confirms the notice and gives its place and its edits.

Texts are compared word by word. A word is a run of a-z, 0-9 and non-ASCII
characters after A-Z are lower-cased, so "CC BY-NC" reads "cc by nc", and a notice
begins and ends at word boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame


class Notice(NamedTuple):
    label: str
    phrase: str  # words joined by single spaces
    edits: int = 0  # characters that may differ


# Names of licenses, taken literally.
LICENSE_NAMES = [
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
]

# Sentences and names that identify a license even when misspelt, with at most one edit for ten characters.
SHORT_NOTICES = [
    Notice("gpl", "gnu general public license", 2),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("apache", "you may not use this file except in compliance with the license", 4),
    Notice("mit", "mit licence"),
    Notice("mit", "released under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 5),
    Notice("bsd", "bsd 3 clause license", 1),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice("public-domain", "released into the public domain", 3),
]

_FOUND = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()), ("start", pa.int64()),
                             ("end", pa.int64()), ("edits", pa.int32())]))
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def pieces(notice: Notice) -> Iterator[tuple[int, str]]:
    """The notice cut into one piece more than its edits, each with its offset."""
    cuts = [len(notice.phrase) * i // (notice.edits + 1) for i in range(notice.edits + 2)]
    return ((a, notice.phrase[a:b]) for a, b in zip(cuts, cuts[1:]))


class NoticeFinder:
    """Finds the places of all notices in one text."""

    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.patterns = [regex.compile(rf"(?b) ({regex.escape(n.phrase, literal_spaces=True)}){{e<={n.edits}}} ")
                         for n in notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, notice in enumerate(notices):
            for offset, piece in pieces(notice):
                seeds.setdefault(piece, []).append((i, offset + len(piece) - 1))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in seeds.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def _windows(self, words: str) -> Iterator[tuple[int, int, int]]:
        """Notice, start and end of the stretches that may hold it; hits that agree on its place share one."""
        starts: dict[int, list[int]] = {}
        for last, owners in self.automaton.iter(words):
            for i, reach in owners:
                starts.setdefault(i, []).append(last - reach)
        for i, places in starts.items():
            length, edits = len(self.notices[i].phrase), self.notices[i].edits
            places.sort()
            first = before = places[0]
            for place in (*places[1:], None):
                if place is None or place - before > 2 * edits:
                    yield i, max(0, first - edits - 1), before + length + edits + 1
                    first = place
                before = place

    def find(self, text: str) -> tuple[int, list[dict]]:
        """Number of words, and the notices by place: word number, and start and end in characters of the text."""
        flat = text.encode().translate(_SPACED)
        split = flat.split()
        words = f" {b' '.join(split).decode()} "
        spans = set()
        for i, a, b in self._windows(words):
            if match := self.patterns[i].search(words, a, b):
                spans.add((*match.span(1), i, sum(match.fuzzy_counts)))
        if not spans:
            return len(split), []
        data = np.frombuffer(b" " + flat + b" ", np.uint8)
        edges = np.flatnonzero(np.diff(data != 32))  # where words start and end, in turn
        chars = np.concatenate([[0], np.cumsum((data[1:-1] & 0xC0) != 0x80)])
        gaps = np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == 32)
        found = []
        for a, b, i, edits in sorted(spans):
            first, last = (int(np.searchsorted(gaps, x)) - 1 for x in (a, b))
            found.append({"label": self.notices[i].label, "phrase": self.notices[i].phrase, "word": first,
                          "start": int(chars[edges[2 * first]]), "end": int(chars[edges[2 * last + 1]]), "edits": edits})
        return len(split), found


def find_notices(docs: DataFrame, notices: Sequence[Notice] = (*LICENSE_NAMES, *SHORT_NOTICES)) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and the license notices in its text.

    ``docs`` needs doc_id and text; other columns are ignored, and null or repeated
    ids are kept as they are. A null or empty text has no words and no notices.
    Texts are searched whole, however long. Each entry of ``notices`` has label,
    phrase, word (number of its first word, from 0), start and end (characters of
    the text, end exclusive) and edits. A place that fits two notices is listed for both.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            results = [finder.find(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()), pa.array([f for _, f in results], _FOUND)],
                ["doc_id", "n_words", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, notices array<struct<label:string,phrase:string,"
              "word:long,start:long,end:long,edits:int>>")
