"""Sorts, limits, top-k, gap-free row numbering and neighbours in an order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardlake.session import checkpointed

# A sorted range of a large table holds about this many rows.
ROWS_PER_RANGE = 1_000_000


def _sort_exprs(order_by: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def sort_desc(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).desc() for c in cols])


def with_position(df: DataFrame, order_by: Sequence, name: str = "position") -> DataFrame:
    """Number an already small result (a top-k or a head) from 1 in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_sort_exprs(order_by))).cast("int"))


def top_k(df: DataFrame, order_by: Sequence, k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in the given order (``TakeOrderedAndProject``, no global sort), ranked 1..k.

    ``order_by`` should end with a unique tiebreak so ties cannot reorder between runs.
    """
    exprs = _sort_exprs(order_by)
    best = df.orderBy(*exprs).limit(k)
    return with_position(best, exprs, rank) if rank else best


def head(df: DataFrame, order_by: Sequence, n: int = 5, position: str | None = "position") -> DataFrame:
    """First ``n`` rows by an explicit order."""
    return top_k(df, order_by, n, position)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5, position: str | None = "position") -> DataFrame:
    """Last ``n`` rows by an explicit ascending order, returned (and numbered) in that ascending order."""
    last = df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)
    return with_position(last, order_by, position) if position else last.orderBy(*order_by)


def sorted_ranges(df: DataFrame, order_by: Sequence, partitions: int | None = None) -> DataFrame:
    """``df`` cut into sorted ranges, one a partition, with the columns _range and _pos (place in the range, from 0).

    The number of ranges follows from the number of rows, with one for each core at
    least. The rows are checkpointed, so that the ranges stay fixed.
    """
    exprs = _sort_exprs(order_by)
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_RANGE))
    ranged = checkpointed(df.repartitionByRange(n, *exprs).sortWithinPartitions(*exprs))
    return ranged.withColumns({
        "_range": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * F.lit(1 << 33),
    })


def number_rows(df: DataFrame, order_by: Sequence, name: str = "row_number", skip: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in a total order, without gaps, in parallel.

    ``order_by`` should end with a unique tiebreak, which makes the numbering
    deterministic and lets a hot leading value be split over several ranges. Each
    row's place in its sorted range plus the row counts of the earlier ranges (one
    small row per range, broadcast) gives the global number. With ``skip = s`` the
    first s rows are dropped and the rest numbered from 1.
    """
    located = sorted_ranges(df, order_by, partitions)
    sizes = located.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = (located.join(F.broadcast(offsets), "_range")
                .withColumn(name, F.col("_offset") + F.col("_pos") + F.lit(1 - skip))
                .drop("_range", "_pos", "_offset"))
    return numbered.where(F.col(name) >= 1) if skip else numbered


def _beside_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([*rows[:-1].columns, rows.column("row")[1:]], ["_range", "row", "next"])
            held = [rows[-1:]]
    for last in held:
        yield pa.RecordBatch.from_arrays([*last.columns, pa.nulls(1, last.column("row").type)], ["_range", "row", "next"])


def with_next(df: DataFrame, order_by: Sequence, partitions: int | None = None) -> DataFrame:
    """Each row (struct ``row``) beside the one that follows it in a total order (struct ``next``, null for the last).

    Neighbours meet inside their sorted range; only the first row of each range is
    sent to the range before it.
    """
    located = sorted_ranges(df, order_by, partitions)
    rows = located.select("_range", F.struct(*df.columns).alias("row"), "_pos")
    pairs = rows.drop("_pos").mapInArrow(_beside_next, StructType([
        StructField("_range", IntegerType()), StructField("row", df.schema), StructField("next", df.schema)]))
    firsts = rows.where("_pos = 0").select(
        (F.lag("_range").over(Window.orderBy("_range"))).alias("_range"), F.col("row").alias("_first"))
    return (pairs.join(F.broadcast(firsts), "_range", "left")
            .select("row", F.coalesce("next", "_first").alias("next")))
