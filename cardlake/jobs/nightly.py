"""The nightly run over all feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import cleaning, nightly, warehouse
from cardlake.plans.loans import loans_table
from cardlake.session import run_dir
from cardlake.sources.versions import commit_version, current_version, read_version, version_path, write_version
from cardlake.tables import Tables


def refresh_tables(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the next version of the customers, transactions and loans tables below ``out``; each feed is cleaned once.

    The transactions are the cleaned card feed and those of the landed files that it lacks.
    """
    t = Tables(spark, tables_dir)
    customers, transactions, loans = (os.path.join(out, name) for name in ("customers", "transactions", "loans"))
    edited = warehouse.apply_customer_edits(cleaning.clean_customers(t.cust_raw), t.cust_edits)
    write_version(edited.select(*cleaning.CUSTOMER_COLUMNS), customers, (current_version(spark, customers) or 0) + 1)

    version = (current_version(spark, transactions) or 0) + 1
    path = version_path(transactions, version)
    cleaning.clean_transactions(t.card_txn_raw).write.mode("overwrite").parquet(os.path.join(path, "feed=card"))
    known = spark.read.parquet(os.path.join(path, "feed=card"))
    nightly.new_feed_transactions(t.card_feed_lines, known).write.mode("overwrite").parquet(os.path.join(path, "feed=files"))
    commit_version(spark, transactions, version)

    write_version(loans_table(t.loan_apps), loans, (current_version(spark, loans) or 0) + 1)


def nightly_report_run(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bring the stored tables up to date from all feeds, then compute the six chart reports from them alone."""
    out = out or run_dir(spark, "nightly")
    refresh_tables(spark, tables_dir, out)
    return nightly.chart_reports(*(read_version(spark, os.path.join(out, name)) for name in ("customers", "transactions", "loans")))
