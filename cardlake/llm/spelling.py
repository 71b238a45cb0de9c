"""Spelling variants: words one edit apart, grouped under the form that most texts use.

Two words are near when one inserted, deleted or replaced character turns one into
the other. All near pairs are found with a trie that is kept as a distributed edge
table. A frontier of states (word, position, node, edits) is joined with the edges
of one level after the other: a state without an edit may leave its own path once,
and from then on has to match letter for letter.

If the edit lies in the second half of a word, the first half is shared, and
otherwise the second half is. So the trie holds every word twice, forwards and
backwards, and a word starts at the node of its first half: no state ever visits the crowded
nodes near the root. An edge keeps a few bits for each ending that follows it, so most
wrong turns are not taken. Where only one word is left, its whole ending is compared by
its hash and the path ends; the words themselves are compared last.

Very long words would need as many levels as they have letters. They are joined on
hashes of the word without one letter instead, one for each letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import stored
from cardlake.llm.words import gap_hashes

LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
FORM_RATIO = 10  # a form is at least so many times as frequent as its variant
LONG = 40  # words from this length on are joined on hashes
_FORWARDS, _BACKWARDS, _END = "<", ">", "."
_FILTERS = 3  # numbers of 64 bits that an edge keeps of the endings that follow it


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n: how often each word of enough letters occurs in all texts, with A-Z lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("run"))
    # Runs are counted as they are written first, so that only different ones need lower-casing.
    written = runs.groupBy("run").agg(F.count("*").alias("n"))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return written.groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _edges(spelled: DataFrame) -> DataFrame:
    """The trie's edges below nodes that several words share.

    Columns: depth, node (the letters up to there), letter, child, ahead_i (bits for what follows the
    child in each word), and, if just one word passes the child, its id and the hash of what follows.

    Nodes from the letter before a word's start on know the word. Near words are at most one letter
    longer and start at most one letter later, so all of them are known where a search starts.
    """
    steps = spelled.select("s", "id", F.explode(F.sequence(F.col("start") - 1, F.length("s"))).alias("to"))
    rest = _rest(F.col("s"), F.col("to") + 1)
    children = steps.select(F.substring("s", F.lit(1), F.col("to")).alias("child"), "id", rest.alias("rest")).groupBy("child").agg(
        F.count("*").alias("words"), F.min("id").alias("id"), F.min("rest").alias("rest"),
        *(F.bit_or(_bit(F.col("rest"), i)).alias(f"ahead_{i}") for i in range(_FILTERS)))
    shared = children.where("words > 1").select(F.col("child").alias("node"))
    depth, one = F.length("child") - 1, F.col("words") == 1
    return children.withColumn("node", F.substring("child", F.lit(1), depth)).join(shared, "node", "left_semi").select(
        depth.alias("depth"), "node", _letter(F.col("child"), depth + 1).alias("letter"), "child",
        *(f"ahead_{i}" for i in range(_FILTERS)), F.when(one, F.col("id")).alias("id"), F.when(one, F.col("rest")).alias("rest"))


def _letter(word: Column, place: Column) -> Column:
    return F.substring(word, place, F.lit(1))


def _rest(word: Column, place: Column) -> Column:
    return F.xxhash64(F.substring(word, place, F.length(word)))


def _bit(rest: Column, i: int) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(rest, 6 * i).bitwiseAND(63).cast("int"))


def _advance(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """All states that one edge leads to, as (s, place, node, edits, near); near is the id of the word where a search ends."""
    place, free = F.col("place"), F.col("edits") == 0
    states = frontier.withColumns({f"rest_{i}": _rest(F.col("s"), place + i) for i in range(3)}).withColumns(
        {"here": _letter(F.col("s"), place), "then": _letter(F.col("s"), place + 1)})

    def follows(skipped: int) -> Column:
        """What is left of the word may follow the child."""
        rest = F.col(f"rest_{skipped}")
        fits = F.col("rest").isNull() | (F.col("rest") == rest)
        for i in range(_FILTERS):
            fits = (F.col(f"ahead_{i}").bitwiseAND(_bit(rest, i)) != 0) & fits
        return fits

    # An edit is made where the two words first differ, so each near word is reached on one path.
    same = F.col("letter") == F.col("here")
    apart = free & ~same
    moves = [(same & free & F.col("id").isNull(), 1, 0), (same & ~free & follows(1), 1, 1), (apart & follows(1), 1, 1),
             (apart & follows(0), 0, 1), (apart & (F.col("letter") == F.col("then")) & follows(2), 2, 1)]
    possible = moves[0][0]
    for condition, _, _ in moves[1:]:
        possible |= condition
    states, edges = states.alias("states"), edges.withColumnRenamed("node", "parent")
    moved = states.join(edges, (F.col("node") == F.col("parent")) & possible).select(
        "s", "place", "child", "id", F.explode(F.array(*(
            F.when(condition, F.struct(F.lit(skip).alias("skip"), F.lit(edits).alias("edits"))) for condition, skip, edits in moves
        ))).alias("move"))
    return moved.where("move is not null").select("s", (place + F.col("move.skip")).alias("place"), F.col("child").alias("node"),
                                                  "move.edits", F.col("id").alias("near"))


def _near_by_trie(words: DataFrame) -> DataFrame:
    half = F.floor(F.length("word") / 2).cast("int")
    both = [(F.concat(F.lit(_FORWARDS), "word", F.lit(_END)), half + 1),
            (F.concat(F.lit(_BACKWARDS), F.reverse("word"), F.lit(_END)), F.length("word") - half + 1)]
    forwards, backwards = (words.select("word", s.alias("s"), start.alias("start"), F.xxhash64(s).alias("id")) for s, start in both)
    spelled = stored(forwards.unionByName(backwards), "spelled_words")
    edges = stored(_edges(spelled), "trie_edges")
    first, last = edges.agg(F.min("depth"), F.max("depth")).first()
    frontier, found = None, spelled.select("s", F.col("id").alias("near")).limit(0)
    for depth in range(first or 0, (last or -1) + 1):
        starting = spelled.where(F.col("start") == depth).select(
            "s", (F.col("start") + 1).alias("place"), F.substring("s", F.lit(1), F.col("start")).alias("node"), F.lit(0).alias("edits"))
        reached = starting if frontier is None else frontier.unionByName(starting)
        level = stored(_advance(reached, edges.where(F.col("depth") == depth)), "trie_frontier")
        frontier = level.where("near is null").drop("near")
        found = found.unionByName(level.where("near is not null").select("s", "near"))
    return (found.join(spelled.select("s", "word"), "s").join(
        spelled.select(F.col("id").alias("near"), F.col("word").alias("near_word")), "near")
        .where(F.levenshtein("word", "near_word", 1) == 1).select("word", F.col("near_word").alias("near")))


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word in batch.column("word").to_pylist():
            whole, without = gap_hashes(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
            hashes = np.append(without, whole).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(hashes), hashes[-1])), pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes),
                 pa.array([None] * len(without) + [word], pa.string())], ["id", "gap", "hash", "word"])


def _near_by_hash(words: DataFrame) -> DataFrame:
    """Near pairs of long words. The row of a whole word comes after those without one letter, and names the word."""
    rows = stored(words.select("word").mapInArrow(_gaps, "id long, gap int, hash long, word string"), "word_gaps")
    whole, gaps = rows.where("word is not null"), rows.where("word is null")
    shorter = gaps.select(F.col("id").alias("a"), "hash").join(whole.select("hash", F.col("id").alias("b")), "hash").select("a", "b")
    replaced = gaps.select(F.col("id").alias("a"), "gap", "hash").join(
        gaps.select(F.col("id").alias("b"), "gap", "hash"), ["gap", "hash"]).where("a <> b").select("a", "b")
    pairs = shorter.unionByName(shorter.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(replaced).distinct()
    return (pairs.join(whole.select(F.col("id").alias("a"), "word"), "a")
            .join(whole.select(F.col("id").alias("b"), F.col("word").alias("near")), "b")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))


def near_words(words: DataFrame, long: int = LONG) -> DataFrame:
    """All pairs (word, near), in both directions, of different words that are one edit apart."""
    by_trie = _near_by_trie(words.where(F.length("word") <= long))
    return by_trie.unionByName(_near_by_hash(words.where(F.length("word") >= long))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms lead. Counts grow tenfold with each form, and each round doubles the steps made."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(onward, "root", "left").select("word", "root", "next"), "spelling_roots")
        if longer.where("next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, long: int = LONG) -> DataFrame:
    """The words of all texts, each with the more frequent spelling that it is a variant of.

    ``docs`` needs text; other columns are ignored. A word is a run of the letters
    A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased; null and empty texts have none. Words with fewer letters
    or occurrences than the limits are left out. Returns word, n (occurrences), n_near
    (words one edit apart), form (the most frequent of those, the first in code-point
    order among equals, if it is ten times as frequent; else null), form_n, and root
    (where the forms lead in the end; the word itself without one).
    """
    counts = stored(word_counts(docs, min_length, min_count), "word_counts")
    near = near_words(counts, long).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    fits = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    known = stored(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.minus_n")).alias("form_n")), "spelling_forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
