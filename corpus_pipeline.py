"""Turns raw documents into token sequences for language-model training.

Each stage takes the documents that the one before it kept. Its result is written
as Parquet in the shared folder and read again, so a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.bpe import tokenize
from cardlake.llm.decontamination import without_benchmark
from cardlake.llm.line_dedup import drop_boilerplate
from cardlake.llm.near_dedup import near_duplicate_groups
from cardlake.llm.quality_rules import judge_quality
from cardlake.llm.storage import stored
from cardlake.tables import read_table

# Documents that share this much of their five-word shingles, in percent of all that either has, are near-duplicates.
SIMILAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return judge_quality(docs.select(F.struct("*").alias("document"), "text")).where("kept").select("document.*")


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that a source repeats on many pages."""
    return drop_boilerplate(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of rows that repeat an id with its text.

    Documents without an id all stay, as no group can name them.
    """
    named = docs.where("doc_id is not null")
    repeated = stored(named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated_ids")
    once = named.join(repeated, "doc_id", "left_anti").unionByName(
        named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    kept = near_duplicate_groups(once, SIMILAR_PERCENT).where("kept").select("doc_id")
    return once.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return tokenize(docs, ["token_ids", "n_tokens", "decoded"])


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_site_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
