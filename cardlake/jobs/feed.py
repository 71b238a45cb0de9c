"""Jobs over the landed card feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from cardlake.plans import cleaning
from cardlake.plans import feed as feed_plans
from cardlake.session import run_dir, spread
from cardlake.sources import files
from cardlake.sources.feed import feed_records, parse_feed_lines, quarantine
from cardlake.tables import Tables


def ingest_card_feed(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the quarantine of bad lines and the typed records; return the records as written."""
    out = out or run_dir(spark, "card_feed")
    parsed = parse_feed_lines(spread(Tables(spark, tables_dir).card_feed_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    files.write_table(quarantine(parsed), os.path.join(out, "quarantine"))
    files.write_table(feed_records(parsed), os.path.join(out, "records"))
    parsed.unpersist()
    return files.read_table(spark, os.path.join(out, "records"))


def assign_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    records, _ = feed_plans.ingest_card_feed(t.card_feed_lines)
    return feed_plans.assign_transaction_ids(t.card_txn_raw, records)


def late_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = feed_plans.ingest_card_feed(Tables(spark, tables_dir).card_feed_lines)
    return feed_plans.late_feed_records(records)


def append_mapped_transactions(spark: SparkSession, tables_dir: str, out: str | None = None,
                               batch_rows: int = 1_000_000) -> DataFrame:
    """Write clean transactions as the target table, append every mapped feed record, return the target.

    Appended rows are written in files of at most ``batch_rows`` rows each.
    """
    target = out or run_dir(spark, "transaction_table")
    t = Tables(spark, tables_dir)
    files.write_table(cleaning.clean_transactions(t.card_txn_raw), target)
    records, _ = feed_plans.ingest_card_feed(t.card_feed_lines)
    files.append_mapped(records.where(F.col("TRANSACTION_ID").isNotNull()), target, feed_plans.feed_to_transaction(),
                        batch_rows)
    return files.read_table(spark, target)
