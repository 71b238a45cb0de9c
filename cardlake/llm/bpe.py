"""Byte-pair encoding and decoding with a tokenization automaton.

The merge rules are compiled into an automaton whose paths are exactly the
token sequences that the rules produce. It starts with one arc per byte. Each
merge (u, v) in turn adds a gadget: wherever an arc u can be followed by v, a new
arc for the merged token leads past both, and v may no longer follow u. All arcs
with the same label lead to the same state, so a state is named by the token read
last, and an arc by a pair of tokens. An arc is worked out from the gadgets when it is
first needed, and kept.

A pre-split word has one accepted path. It is found by taking the longest arc
first and stepping back from dead ends, which are remembered. Decoding emits the
bytes that label the arcs.

Texts are split, and known words replaced by their tokens, for a block of texts
at a time with array operations; only words that are new to a worker walk the
automaton.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cardlake.llm.words import gives_memory_back, mix, prefix_hashes, range_hashes, text_blocks

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CACHED_WORDS = 300_000
CACHED_ARCS = 300_000
BLOCK_BYTES = 1 << 18  # text encoded at a time; small, as worker processes keep the memory of their largest block

OUTPUTS = {"token_ids": "array<int>", "decoded": "string", "n_tokens": "long", "ids_sha256": "string",
           "decoded_sha256": "string"}


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write a byte as one printable character: itself, or the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """The compiled merge rules of one vocabulary file (the text of a tokenizers JSON file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        byte_of = _byte_of_character()
        ids = spec["model"]["vocab"]
        self.label = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(ids.values(), -1)
        self.merge: dict[tuple[int, int], int] = {}
        for rank, rule in enumerate(spec["model"]["merges"]):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            self._add_gadget(rank, ids[left], ids[right], ids[left + right])
        self.arcs: dict[int, bool] = {}
        self.id_of = {label: i for i, label in self.label.items()
                      if self.made[i] < 0 or self._has_arc(*self.parts[i], self.made[i])}
        self.longest: dict[bytes, int] = {}  # longest token by its first three bytes
        for label in self.id_of:
            for head in {label[:1], label[:2], label[:3]}:
                self.longest[head] = max(self.longest.get(head, 0), len(label))

    def _add_gadget(self, rank: int, left: int, right: int, merged: int) -> None:
        self.merge[left, right] = rank
        self.parts.setdefault(merged, (left, right))
        if self.made[merged] < 0:
            self.made[merged] = rank

    def _has_arc(self, last: int, token: int, before: int) -> bool:
        """Whether the arc is there just before gadget number ``before`` is added."""
        while True:
            if self.merge.get((last, token), before) < before:
                return False  # a gadget had taken this arc away by then
            if self.made[last] < 0 and self.made[token] < 0:
                return True  # bytes follow each other from the start
            if self.made[last] > self.made[token]:
                # The state was copied from the one after its right part, as that was then.
                before, last = self.made[last], self.parts[last][1]
            else:
                # The arc was added beside that of its left part; a rule applies from the left, so it counts too.
                before, token = self.made[token] + 1, self.parts[token][0]

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one pre-split word."""
        if len(self.arcs) >= CACHED_ARCS:
            self.arcs.clear()
        id_of, arcs, longest, size = self.id_of, self.arcs, self.longest, len(word)
        tokens: list[int] = []
        dead: set[int] = set()
        last, start = -1, 0
        end = None
        while start < size:
            if end is None:
                end = start + (longest.get(word[start:start + 3]) or longest.get(word[start:start + 2]) or 1)
                end = min(end, size)
            while end > start:
                token = id_of.get(word[start:end])
                if token is not None and end not in dead:
                    if last < 0:
                        break
                    arc = last << 32 | token
                    open_arc = arcs.get(arc)
                    if open_arc is None:
                        open_arc = arcs[arc] = self._has_arc(last, token, len(self.merge))
                    if open_arc:
                        break
                end -= 1
            if end > start:
                tokens.append(token)
                last, start, end = token, end, None
            else:
                dead.add(start)
                end = start - 1
                start -= len(self.label[tokens.pop()])
                last = tokens[-1] if tokens else -1
        return tokens


def _character_classes() -> np.ndarray:
    """For every code point 0 for white space, 1 for letters, 2 for numbers and 3 for others."""
    characters = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "?" for c in range(0x110000))
    classes = np.full(len(characters), 3, np.uint8)
    for value, pattern in enumerate((r"\s", r"\p{L}", r"\p{N}")):
        for found in regex.finditer(pattern + "+", characters):
            classes[found.start():found.end()] = value
    return classes


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Strings:
    """Byte strings by number, joined by array lookups."""

    def __init__(self, strings: list[bytes]):
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        return self.data[_ragged(self.starts[numbers], self.sizes[numbers])].tobytes()


class Codec:
    """Encodes and decodes texts, and remembers the tokens of the words it has seen."""

    def __init__(self, vocabulary: str):
        self.automaton = Automaton(vocabulary)
        self.classes = _character_classes()
        special = self.automaton.special
        count = 1 + max([*self.automaton.label, *special.values()])
        labels = self.automaton.label | {i: text.encode() for text, i in special.items()}
        self.labels = _Strings([labels.get(i, b"") for i in range(count)])
        self.decimals = _Strings([b"%d," % i for i in range(count)])
        self.specials = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot_of = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # word hashes in order, and their slots
        self.starts, self.sizes = np.zeros(CACHED_WORDS, np.int64), np.zeros(CACHED_WORDS, np.int64)
        self.tokens, self.used = np.zeros(4 * CACHED_WORDS, np.int32), 0

    def split(self, text: str, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code points of joined texts, and where words start; a text starts at each of ``cuts``.

        A word is a run of letters, of numbers or of other characters, with the one
        space before it. White space left over is a word of its own, less the last
        character if more text follows. The endings 's 't 're 've 'm 'll 'd stand alone.
        """
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.classes[points]
        begins = np.zeros(len(points) + 1, bool)
        begins[cuts] = True
        ends_text = begins[1:]
        space = kind == 0
        start = begins[:-1].copy()
        start[1:] |= kind[1:] != kind[:-1]
        last_space = space & ~ends_text
        last_space[:-1] &= ~space[1:]
        last_space[-1:] = False
        joined = np.flatnonzero(last_space & (points == 32)) + 1
        start |= last_space
        start[joined] = False
        for at in np.flatnonzero((points == 39) & start).tolist():
            ending = regex.match("'(?:[stmd]|re|ve|ll)", text[at:at + 3])
            if ending and not begins[at + 1:at + ending.end()].any():
                start[at + 1] = False
                start[at + ending.end():at + ending.end() + 1] = True
        return points, np.flatnonzero(start)

    def _slots_of(self, text: str, points: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of each word in the store of known words; new ones are encoded first."""
        ends = np.append(starts[1:], len(points))
        hashes = range_hashes(prefix_hashes(mix(points.astype(np.uint64) + np.uint64(1))), starts, ends)
        different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(different) > len(self.starts):
            self._forget()
            if len(different) > len(self.starts):
                self.starts, self.sizes = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64)
        places = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool)
        inside = places < len(self.known)
        new[inside] = self.known[places[inside]] != different[inside]
        made = np.arange(len(self.known), len(self.known) + np.count_nonzero(new), dtype=np.int32)
        for slot, at in zip(made.tolist(), first[new].tolist()):
            ids = self.automaton.encode_word(text[starts[at]:ends[at]].encode())
            if self.used + len(ids) > len(self.tokens):
                self.tokens = np.concatenate([self.tokens, np.zeros(len(self.tokens) + len(ids), np.int32)])
            self.starts[slot], self.sizes[slot] = self.used, len(ids)
            self.tokens[self.used:self.used + len(ids)] = ids
            self.used += len(ids)
        if len(made):
            self.known = np.insert(self.known, places[new], different[new])
            self.slot_of = np.insert(self.slot_of, places[new], made)
        return self.slot_of[np.searchsorted(self.known, different)][which]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if self.specials is not None and any(map(self.specials.search, texts)):
            return [self._encode_special(text) if self.specials.search(text) else self.encode([text])[0]
                    for text in texts]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        text = "".join(texts)
        if not text:
            return [self.tokens[:0]] * len(texts)
        points, starts = self.split(text, cuts)
        slots = self._slots_of(text, points, starts)
        counts = self.sizes[slots]
        ids = self.tokens[_ragged(self.starts[slots], counts)]
        before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, cuts)]
        return np.split(ids, before[1:-1])

    def _encode_special(self, text: str) -> np.ndarray:
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += [*self.encode([text[at:found.start()]]), np.array([self.automaton.special[found[0]]], np.int32)]
            at = found.end()
        return np.concatenate([*out, *self.encode([text[at:]])])

    def decode(self, ids: np.ndarray) -> str:
        return self.labels.join(ids).decode("utf-8", "replace")

    def written(self, ids: np.ndarray) -> bytes:
        """The decimal ids, joined by commas."""
        return self.decimals.join(ids)[:-1]


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), encoding="utf-8") as file:
        return file.read()


_CODECS: dict[str, Codec] = {}


def _codec(vocabulary: str) -> Codec:
    """One codec per worker process and vocabulary, so that later tasks find its words and arcs."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = Codec(vocabulary)
    return _CODECS[key]


def tokenize(docs: DataFrame, outputs: list[str] = ("token_ids",), vocabulary_path: str | None = None) -> DataFrame:
    """doc_id and the chosen ``outputs`` for every document; a null text counts as empty.

    token_ids: the encoded text. decoded: those ids turned back into text.
    n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded text in UTF-8), in lowercase hex, describe them. Special
    tokens that stand in a text are encoded as such. The vocabulary file is read
    by the caller and sent to the tasks, which need no copy of it.
    """
    outputs = list(outputs)
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    decodes = any(name.startswith("decoded") for name in outputs)
    kinds = {"token_ids": pa.list_(pa.int32()), "n_tokens": pa.int64()}

    @gives_memory_back
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for first, end, _, _ in text_blocks(batch, "text", BLOCK_BYTES):
                texts = pc.fill_null(batch.column("text")[first:end], "").to_pylist()
                made: dict[str, list] = {name: [] for name in outputs}
                for ids in codec.encode(texts):
                    back = codec.decode(ids) if decodes else ""
                    for name, column in made.items():
                        column.append(ids if name == "token_ids" else back if name == "decoded"
                                      else len(ids) if name == "n_tokens"
                                      else hashlib.sha256(codec.written(ids) if name == "ids_sha256" else back.encode()
                                                          ).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], *(pa.array(c, kinds.get(n, pa.string())) for n, c in made.items())],
                    ["doc_id", *outputs])

    schema = ", ".join([f"doc_id {dict(docs.dtypes)['doc_id']}", *(f"{name} {OUTPUTS[name]}" for name in outputs)])
    return docs.select("doc_id", "text").mapInArrow(run, schema)
