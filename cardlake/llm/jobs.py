"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)`` reads them whole and runs one operator.

``documents`` has doc_id, text, lang and source, ``pages`` page_id and url,
``benchmark`` item_id and text, ``labels`` doc_id, quality and toxic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (bpe, decontamination, language_id, license_scan, line_dedup, near_dedup, pii, quality_rules,
                          suffix_dedup, toxicity, url_filter)
from cardlake.tables import read_table


def _sha256(data: Column) -> Column:
    return F.sha2(data, 256)


def site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return line_dedup.drop_boilerplate(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "text")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when all bytes in repeated 200-byte strings go, with a digest of the rest."""
    found = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.coalesce(_sha256(F.col("kept")), "sha256").alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a third of them, by a hash of doc_id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return (language_id.identify_language(read_table(spark, tables_dir, "documents"), ~held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures of each document, and whether it passes all rules."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its token ids and of the text that they decode to."""
    return bpe.tokenize(read_table(spark, tables_dir, "documents"), ["n_tokens", "ids_sha256", "decoded_sha256"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is junk and toxic, learnt from the labelled ones in that order."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels, ["junk", "toxic"])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, as kind:start:end in characters."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    order = {kind: i for i, kind in enumerate((*pii.KINDS, pii.DISCOVERED))}
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))

    def written(spans: Column) -> Column:
        placed = F.sort_array(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.get(F.array(rank), F.lit(0))[s["kind"]].alias("rank"), s["kind"].alias("kind"),
            s["end"].alias("end"))))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), _sha256(written(F.col("spans"))).alias("base_sha256"),
                        written(F.concat("spans", "discovered")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with that item."""
    return decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"),
                                             read_table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule or terms that decide it."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes; base_labels and the places are those of literal license names."""
    found = license_scan.find_notices(read_table(spark, tables_dir, "documents"))
    names = [n.phrase for n in license_scan.LICENSE_NAMES]
    base = F.filter("notices", lambda n: n["phrase"].isin(names) & (n["edits"] == 0))
    # A literal name also fits the misspelt form of the same phrase; its place counts once.
    placed = found.withColumn("base", F.array_distinct(F.transform(base, lambda n: F.struct(n["label"], n["word"]))))

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    likeness = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    return placed.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.col("base")["word"]).alias("first_word"),
        F.array_max(F.col("base")["word"]).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
