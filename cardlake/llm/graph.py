"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import checkpointed


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has an edge: columns ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats and loops do not
    matter. Alternates large-star and small-star steps: each hangs neighbours on
    the smallest one known, until every component is a star. A node's neighbours
    are never gathered in one place, so a hub with any number of edges is only a
    hot join key, which adaptive execution splits.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_least_neighbour(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = (large.join(_least_neighbour(large), "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
        edges = checkpointed(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
