"""The nightly refresh: customers, transactions and loans as stored tables, and the chart reports that read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.plans import banking, loans
from cardlake.plans.feed import feed_transactions, ingest_card_feed
from cardlake.sources.feed import first_delivery


def new_feed_transactions(feed_lines: DataFrame, known: DataFrame) -> DataFrame:
    """Landed feed records as transactions, each from its first delivery, without the ids in ``known``."""
    records, _ = ingest_card_feed(feed_lines)
    return feed_transactions(first_delivery(records)).join(known.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_anti")


def chart_reports(customers: DataFrame, transactions: DataFrame, loans_table: DataFrame) -> DataFrame:
    """Six reports in one layout: report, label (the group), rank (in top-ten reports) and value."""
    def rows(name: str, report: DataFrame, label: str, value: str, rank: Column = F.lit(None)) -> DataFrame:
        return report.select(F.lit(name).alias("report"), F.col(label).alias("label"), rank.cast("int").alias("rank"),
                             F.col(value).cast("double").alias("value"))

    return reduce(DataFrame.unionByName, [
        rows("transaction_counts_by_type", banking.transaction_counts_by_type(transactions), "TRANSACTION_TYPE", "transactions"),
        rows("top_states_by_customers", banking.top_states_by_customers(customers), "CUST_STATE", "customers", F.col("rank")),
        rows("top_customers_by_spend", banking.top_customers_by_spend(transactions, customers), "full_name", "total_spend",
             F.col("rank")),
        rows("approval_rate_by_self_employment", loans.approval_rate_by_self_employment(loans_table), "Self_Employed",
             "approval_rate"),
        rows("applications_by_property_area", loans.applications_by_property_area(loans_table), "Property_Area", "applications"),
        rows("average_income_by_education", loans.average_income_by_education(loans_table), "Education", "avg_income")])
