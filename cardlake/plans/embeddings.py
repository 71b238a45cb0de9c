"""Array reports over the embeddings table: shape, pairwise arithmetic and 8 x 8 matrix views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.arrays import (array_at, array_diagonal, array_dot, array_elementwise, array_length,
                                       array_rank, array_reshape, array_scalar, array_slice, array_total,
                                       as_double, element_type, null_elements)
from cardlake.operators.ordering import with_next


def embedding_shape(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Length, rank, element type and null elements of each array (rank and type from the schema)."""
    dtype = embeddings.schema[column].dataType
    return embeddings.select(
        "vec_id", array_length(column).alias("length"), F.lit(array_rank(dtype)).alias("rank"),
        F.lit(element_type(dtype)).alias("element_type"), null_elements(column).alias("null_elements"))


def consecutive_pairs(embeddings: DataFrame) -> DataFrame:
    """Each vec_id and its vector v with the next larger vec_id and its vector w."""
    pairs = with_next(embeddings.select("vec_id", as_double("embedding").alias("v")), ["vec_id"])
    return pairs.where("next is not null").select(
        "row.vec_id", "row.v", F.col("next.vec_id").alias("next_vec_id"), F.col("next.v").alias("w"))


def embedding_pair_arithmetic(embeddings: DataFrame) -> DataFrame:
    """Element-wise sum, difference, product, quotient and the dot product of consecutive pairs."""
    pairs = consecutive_pairs(embeddings)
    ok = F.col("v").isNotNull() & F.col("w").isNotNull() & (F.size("v") == F.size("w"))
    return pairs.select(
        "vec_id", "next_vec_id",
        *[F.when(ok, array_elementwise("v", "w", op)).alias(name)
          for name, op in [("vec_sum", "add"), ("vec_diff", "sub"), ("vec_prod", "mul"), ("vec_quot", "div")]],
        F.when(ok, array_dot("v", "w")).alias("dot"))


def embedding_matrix_views(embeddings: DataFrame, side: int = 8) -> DataFrame:
    """Index, slice, gather, scale and total the ``side`` x ``side`` view of each embedding of side**2 elements."""
    v = as_double("embedding")
    m = array_reshape(v, side, side)
    ok = F.size(v) == side * side
    views = {
        "first": array_at(m, 0, 0),
        "last": array_at(m, -1, -1),
        "row2": array_at(m, 2),
        "step2": array_slice(array_at(m, 0), (0, None, 2)),
        "diagonal": array_diagonal(m, side),
        "total": array_total(m, depth=2),
        "doubled_total": array_total(array_scalar(m, "mul", 2.0, depth=2), depth=2),
    }
    return embeddings.select("vec_id", *[F.when(ok, expr).alias(name) for name, expr in views.items()])


# Reference SQL (DuckDB).
EMBEDDING_SHAPE_SQL = """
SELECT vec_id, CAST(coalesce(len(embedding), 0) AS INTEGER) AS length, 1 AS rank, 'float' AS element_type,
       CAST(coalesce(len(list_filter(embedding, lambda x: x IS NULL)), 0) AS INTEGER) AS null_elements
FROM embeddings"""
_PAIRS = """WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings),
p AS (SELECT vec_id, lead(vec_id) OVER (ORDER BY vec_id) AS next_vec_id, v, lead(v) OVER (ORDER BY vec_id) AS w FROM e),
q AS (SELECT *, v IS NOT NULL AND w IS NOT NULL AND len(v) = len(w) AS ok,
             list_transform(range(1, coalesce(len(v), 0) + 1), lambda i: v[i] * w[i]) AS prod FROM p)"""
EMBEDDING_PAIR_ARITHMETIC_SQL = f"""{_PAIRS}
SELECT vec_id, next_vec_id,
       CASE WHEN ok THEN list_transform(range(1, len(v) + 1), lambda i: v[i] + w[i]) END AS vec_sum,
       CASE WHEN ok THEN list_transform(range(1, len(v) + 1), lambda i: v[i] - w[i]) END AS vec_diff,
       CASE WHEN ok THEN prod END AS vec_prod,
       CASE WHEN ok THEN list_transform(range(1, len(v) + 1), lambda i: CASE WHEN w[i] <> 0 THEN v[i] / w[i] END) END
           AS vec_quot,
       CASE WHEN ok AND len(list_filter(prod, lambda x: x IS NULL)) = 0 THEN coalesce(list_sum(prod), 0) END AS dot
FROM q WHERE next_vec_id IS NOT NULL"""
EMBEDDING_MATRIX_VIEWS_SQL = """WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, coalesce(len(embedding), 0) = 64 AS ok
           FROM embeddings)
SELECT vec_id, CASE WHEN ok THEN v[1] END AS first, CASE WHEN ok THEN v[64] END AS last,
       CASE WHEN ok THEN v[17:24] END AS row2, CASE WHEN ok THEN [v[1], v[3], v[5], v[7]] END AS step2,
       CASE WHEN ok THEN list_transform(range(0, 8), lambda i: v[9 * i + 1]) END AS diagonal,
       CASE WHEN ok AND len(list_filter(v, lambda x: x IS NULL)) = 0 THEN list_sum(v) END AS total,
       CASE WHEN ok AND len(list_filter(v, lambda x: x IS NULL)) = 0 THEN list_sum(list_transform(v, lambda x: x * 2)) END
           AS doubled_total
FROM e"""
