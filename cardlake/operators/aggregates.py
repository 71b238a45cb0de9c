"""Grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate_by(df: DataFrame, keys: Sequence, condition: Column, matched: str = "matched", total: str = "total",
            rate: str = "rate") -> DataFrame:
    """Per group: rows meeting ``condition``, all rows, and the percentage 100 * matched / total."""
    return (df.groupBy(*keys)
            .agg(F.count_if(F.coalesce(condition, F.lit(False))).alias(matched), F.count(F.lit(1)).alias(total))
            .withColumn(rate, F.lit(100.0) * F.col(matched) / F.col(total)))
