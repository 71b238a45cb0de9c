"""Jobs over the embeddings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import embeddings
from cardlake.tables import Tables


def embedding_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embeddings.embedding_shape(Tables(spark, tables_dir).embeddings)


def embedding_pair_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embeddings.embedding_pair_arithmetic(Tables(spark, tables_dir).embeddings)


def embedding_matrix_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embeddings.embedding_matrix_views(Tables(spark, tables_dir).embeddings)
