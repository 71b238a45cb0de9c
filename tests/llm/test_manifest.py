"""The Merkle manifest against trees that are folded level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cardlake.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, path string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root, and per leaf its siblings from the lowest level up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 8
            siblings[i] += nodes[run:place] + nodes[place + 1:run + 8]
            at[i] = place // 8
        nodes = [sha(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], siblings


def expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        ordered = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[lang] = [leaf_of(r) for r in ordered], ordered, *tree([leaf_of(r) for r in ordered])
    root, upper = tree([trees[lang][2] for lang in langs])
    return sorted(((r[0], leaf, trees[lang][2], root, sha(*own, *upper[i])) for i, lang in enumerate(langs)
                   for leaf, r, own in zip(*trees[lang][:2], trees[lang][3])), key=str)


def found(docs):
    rows = manifest.build_manifest(docs).withColumns({
        "siblings": manifest.path_digest(F.col("path")), "folded": manifest.folded_root(F.col("leaf"), F.col("path"))}).collect()
    assert all(r.folded == r.root for r in rows)
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in rows), key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {None: 1, "en": 1100, "é": 65, "z": 64, "": 2}])
def test_manifest_equals_plain_folding(spark, sizes):
    rows = [(i * 7 % 5003, f"site {i % 3}", lang, i if i % 5 else None, "ü" * i if i % 4 else None, "x", "y")
            for lang, n in sizes.items() for i in range(n)]
    assert found(spark.createDataFrame(rows, DOCS).repartition(3)) == expected(rows)


def test_odd_rows(spark):
    row = (1, "s", "en", 3, "same", None, None)
    rows = [row, row, (None, None, None, None, None, None, None), (1, "s", "en", 3, "other", None, None),
            (2, "", "en", 0, "", None, None), (3, "s", "en", 1, "word " * 400_000, None, None)]
    assert found(spark.createDataFrame(rows, DOCS)) == expected(rows)
    assert found(spark.createDataFrame([], DOCS)) == []


def test_more_languages_than_a_block_holds(spark):
    rows = [(i, "s", f"l{i}", 1, "t", None, None) for i in range(600)]
    assert found(spark.createDataFrame(rows, DOCS)) == expected(rows)


def test_a_changed_document_is_not_verified(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"Text {i}", None, None) for i in range(20)], DOCS)
    copy = manifest.record_digest([F.lower(c) if c == "text" else F.col(c) for c in manifest.FIELDS])
    kept = manifest.build_manifest(docs.withColumn("copy", F.when(F.col("doc_id") < 5, copy)), ["copy"])
    same = kept.select("doc_id", (manifest.folded_root(F.coalesce("copy", "leaf"), F.col("path")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in same.collect() if not r.same} == set(range(5))
