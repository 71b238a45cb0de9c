"""Tables kept as numbered versions, each written whole before it becomes the current one.

A version's rows lie in ``data/version=N`` below the table's folder. A one-row
commit record in ``commits/version=N`` is written last and makes it visible. A run
that dies in between leaves the earlier version current, and the next run writes
the same number anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` with a declared schema; no rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def current_version(spark: SparkSession, table: str) -> int | None:
    """The number of the latest committed version, or None before the first one."""
    return read_if_written(spark, os.path.join(table, "commits"), "rows bigint, version int").agg(F.max("version")).first()[0]


def version_path(table: str, version: int) -> str:
    return os.path.join(table, "data", f"version={version}")


def commit_version(spark: SparkSession, table: str, version: int) -> None:
    """Make a written version the current one."""
    rows = spark.read.parquet(version_path(table, version)).agg(F.count("*").alias("rows"))
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(table, "commits", f"version={version}"))


def write_version(df: DataFrame, table: str, version: int) -> DataFrame:
    """Write ``df`` as one version, commit it and return it as written."""
    df.write.mode("overwrite").parquet(version_path(table, version))
    commit_version(df.sparkSession, table, version)
    return read_version(df.sparkSession, table, version)


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """One version's rows; by default the current one's."""
    if version is None:
        version = current_version(spark, table)
        if version is None:
            raise FileNotFoundError(f"no version of {table} has been committed")
    return spark.read.parquet(version_path(table, version))
