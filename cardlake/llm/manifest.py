"""A Merkle manifest of a document table: one root digest, and a proof for each document.

Each document has a digest, its leaf. Within a language the leaves stand in order
of doc_id, and every eight neighbours are hashed into one parent until one digest
is left, the language's subroot. The subroots, in order of language, give the root
in the same way. A document's path holds, level by level, the digests that stand
left and right of its own under the same parent. With it, anyone who holds the
root can check one document without the others.

Levels are kept as text: an aligned block of 512 leaves is one string of
hexadecimal digests. Fixed-width substrings of it are hashed into the next level's
string, and the substrings that flank a digest are its siblings. A block's own top
digest is a leaf of the next round, so a tree of any size takes a few rounds, and
no task holds more than one block of it at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import stored
from cardlake.operators.ordering import number_rows

FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS
DIGEST = 64  # characters of a hexadecimal SHA-256
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record. Each field counts with its length in bytes, and null differs from empty text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it equals the manifest's root only for an unchanged document."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    return F.substring(level, first * DIGEST + 1, count * DIGEST if isinstance(count, Column) else F.lit(count * DIGEST))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / (FAN_OUT * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_digests(level, i * FAN_OUT, FAN_OUT), 256)), "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    before = place % FAN_OUT
    return F.struct(_digests(level, place - before, before).cast("string").alias("left"),
                    _digests(level, place + 1, FAN_OUT - 1 - before).cast("string").alias("right"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Root and path of every node.

    ``nodes`` has tree, place (from 0 without gaps in each tree), total (nodes of
    the tree), digest and item (anything to carry along). Returns tree, place, item,
    digest, root and path.
    """
    blocks = (nodes.groupBy("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
              .withColumn("level_0", F.array_join(F.col("nodes")["digest"], "").cast("binary")))
    for i in range(BLOCK_LEVELS):  # a level has parents as long as the tree has several nodes on it
        blocks = blocks.withColumn(f"level_{i + 1}", F.when(F.col("total") > FAN_OUT**i, _parents(F.col(f"level_{i}"))))
    top = F.coalesce(*(f"level_{i}" for i in range(BLOCK_LEVELS, -1, -1))).cast("string")
    blocks = stored(blocks.withColumn("top", top), "manifest_blocks")

    if blocks.where(F.col("total") > BLOCK).isEmpty():
        blocks = blocks.withColumns({"root": F.col("top"), "upper": F.array().cast("array<struct<left:string,right:string>>")})
    else:
        tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"),
                             F.col("top").alias("digest"), F.lit(0).alias("item"))
        blocks = blocks.join(_climb(tops).select("tree", F.col("place").alias("block"), "root", F.col("path").alias("upper")),
                             ["tree", "block"])

    def placed(node: Column, i: Column) -> Column:
        levels = [F.when(F.col("total") > FAN_OUT**k, _siblings(F.col(f"level_{k}"), F.floor(i / FAN_OUT**k).cast("int")))
                  for k in range(BLOCK_LEVELS)]
        return F.struct(node["place"].alias("place"), node["item"].alias("item"), node["digest"].alias("digest"),
                        F.filter(F.array(*levels), lambda s: s.isNotNull()).alias("path"))

    return (blocks.select("tree", "root", "upper", F.explode(F.transform("nodes", placed)).alias("node"))
            .select("tree", "node.place", "node.item", "node.digest", "root", F.concat("node.path", "upper").alias("path")))


def build_manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per row of ``docs``: doc_id, the columns in ``keep``, leaf, subroot, root and path.

    ``docs`` needs doc_id, source, lang, n_chars and text, which the leaf covers,
    nulls included. Languages are ordered as UTF-8 bytes with null first, documents
    by doc_id with null first. Rows that repeat an id stand in order of their leaves, so
    the root does not depend on the order of the input. Other columns are ignored
    unless kept. An empty table has an empty manifest. ``path`` is an array of
    (left, right), from the leaf's level up.
    """
    item = F.struct("doc_id", *keep)
    leaves = stored(docs.select("lang", "doc_id", record_digest([F.col(c) for c in FIELDS]).alias("digest"), item.alias("item")),
                    "manifest_leaves")
    numbered = number_rows(leaves, ["lang", "doc_id", "digest"], "place")
    langs = stored(numbered.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("total")), "manifest_langs")
    named = langs.withColumnRenamed("lang", "of_lang")
    nodes = (numbered.join(named, F.col("lang").eqNullSafe(F.col("of_lang")))
             .select("tree", (F.col("place") - F.col("tree")).alias("place"), "total", "digest", "item"))
    found = _climb(nodes)

    subroots = stored(found.where("place = 0").select("tree", F.col("root").alias("digest")), "manifest_subroots")
    ordered = number_rows(subroots, ["tree"], "place").select(
        F.lit(0).alias("tree"), (F.col("place") - 1).alias("place"), F.lit(subroots.count()).alias("total"), "digest",
        F.col("tree").alias("item"))
    whole = stored(_climb(ordered).select(F.col("item").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("last")),
                   "manifest_root")
    return found.join(whole, "tree").select("item.*", F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                                            F.col("whole").alias("root"), F.concat("path", "last").alias("path"))
