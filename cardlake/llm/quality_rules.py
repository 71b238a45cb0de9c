"""Heuristic quality rules for documents, run as a short-circuit cascade.

Each rule looks at one trait of junk text. On a sample, the rules' run time and
the share of documents that each rejects are measured; the cascade then tries
the rules in order of rejections per cost, and a document that one rule rejects
is not looked at by the next. The order changes the cost only, never the verdict.

Everything here is built from SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WINDOW_WORDS = 5
SAMPLE_ROWS = 2000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Rule(NamedTuple):
    name: str
    rejects: Column


def _letters(text: Column, kind: str) -> Column:
    return F.length(F.regexp_replace(text, rf"[^{kind}]+", ""))


def default_rules(text: str = "text") -> list[Rule]:
    """Rules over the text and the measures of ``with_measures``."""
    body = F.col(text)
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("n_words")),
        Rule("long_words", F.col("word_chars") > 12 * F.col("n_words")),
        Rule("repeated_lines", (F.col("n_dup_lines") >= 4) & (F.col("n_dup_lines") > 0.3 * F.size(F.split(body, "\n")))),
        Rule("shouting", _letters(body, r"\p{Lu}") > 0.3 * _letters(body, r"\p{L}")),
        Rule("exclamations", _letters(body, "!") > 0.1 * F.col("n_words")),
        Rule("few_letters", _letters(body, r"\p{L}") < 0.4 * F.col("word_chars")),
    ]


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Number of words in windows of five words that occur at least twice."""
    return _let(words, _repeat_words_of)


def _repeat_words_of(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.coalesce(
            F.least(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _let(ordered, lambda s: _let(F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: x["at"])), covered))

    some = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), repeated(h)).otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW_WORDS, some).otherwise(F.lit(0)).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the base measures of each text; a null text has no words.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in five-word windows that occur more than once in the text), and
    base_failed: under 10 words, or more than 20 % of the words repeat. Columns
    of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, f"[{SPACES}]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    split = docs.withColumns({"_words": words, "_lines": lines})
    return split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words")),
    }).drop("_words", "_lines").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def cascade_order(measured: DataFrame, rules: list[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected documents per second, measured on at most ``sample_rows`` rows.

    Collecting the sample reads as few partitions as hold that many rows; a
    persisted limit would measure rows of every partition.
    """
    seen = measured.select(text, *MEASURES)
    sample = measured.sparkSession.createDataFrame(seen.limit(sample_rows).collect(), seen.schema).persist()
    sample.count()
    worth = []
    for rule in rules:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
        worth.append((rejected + 1) / (time.perf_counter() - start))
    sample.unpersist()
    return [rule for _, rule in sorted(zip(worth, rules), key=lambda x: -x[0])]


def judge_quality(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with the base measures, ``rejected_by`` (the first rule of the cascade that applies) and ``kept``.

    Documents that fail the base are rejected before the cascade starts. Rules
    see the text and the measures.
    """
    measured = with_measures(docs, text)
    rules = cascade_order(measured, default_rules(text) if rules is None else rules, text)
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    # Never true, but not known beforehand: this keeps a later filter on the verdict above the measures.
    # Spark would otherwise move it below and compute each measure anew for each rule.
    never = F.rand(0) < 0
    return (measured.withColumn("rejected_by", F.when(F.col("base_failed") | never, F.lit("base")).otherwise(verdict))
            .withColumn("kept", F.col("rejected_by").isNull()))
