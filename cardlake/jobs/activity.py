"""Jobs that watch when branches, cards and customers are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import activity
from cardlake.tables import Tables


def branch_dormancy(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """Branches that fell silent, for a check of their terminals."""
    t = Tables(spark, tables_dir)
    return activity.branch_dormancy(t.terminal_log, t.branch_raw, max_days)


def copied_card_alerts(spark: SparkSession, tables_dir: str, within_seconds: int = 3600) -> DataFrame:
    """Cards used in two states within an hour, a sign that the card was copied."""
    t = Tables(spark, tables_dir)
    return activity.copied_card_alerts(t.terminal_log, t.branch_raw, within_seconds)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first month stay active in later months."""
    return activity.customer_retention(Tables(spark, tables_dir).card_txn_raw)
