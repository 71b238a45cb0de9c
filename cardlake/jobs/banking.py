"""Jobs for the card and customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.validate import MONTH2, SSN9, YEAR4, check_param
from cardlake.plans import banking, forecast
from cardlake.plans.cleaning import clean_customers, clean_transactions, month_prefilter, transaction_layout
from cardlake.tables import Tables


def _month_transactions(t: Tables, year, month, keep: list[str] | None = None) -> DataFrame:
    year = int(check_param(year, YEAR4, "year"))
    month = int(check_param(month, MONTH2, "month"))
    return clean_transactions(t.card_txn_raw.where(month_prefilter(year, month)), keep)


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["CUST_SSN", "TRANSACTION_VALUE"])
    return banking.top_customers_by_spend(txn, clean_customers(t.cust_raw), k)


def transactions_by_zip_month(spark: SparkSession, tables_dir: str, zip_code: str = "10001", year="2018",
                              month="03") -> DataFrame:
    t = Tables(spark, tables_dir)
    return banking.transactions_by_zip_month(_month_transactions(t, year, month), clean_customers(t.cust_raw),
                                             zip_code, year, month)


def customer_spend_forecast(spark: SparkSession, tables_dir: str, month: str = "201812") -> DataFrame:
    """What each customer is likely to spend in ``month``, beside what they did spend by now."""
    year = check_param(month[:4], YEAR4, "year")
    txn = clean_transactions(Tables(spark, tables_dir).card_txn_raw, ["CUST_SSN", "TIMEID", "TRANSACTION_VALUE"])
    return forecast.customer_spend_forecast(txn, f"{year}{check_param(month[4:], MONTH2, 'month')}")


def customer_details(spark: SparkSession, tables_dir: str, ssn="100000007") -> DataFrame:
    t = Tables(spark, tables_dir)
    ssn_value = int(check_param(ssn, SSN9, "SSN"))
    # The SSN is the dedupe key, so filtering the raw feed first keeps exactly that customer's versions.
    return banking.customer_details(clean_customers(t.cust_raw.where(F.col("SSN") == ssn_value)), ssn)


def monthly_bills(spark: SparkSession, tables_dir: str, year="2018", month="03") -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = _month_transactions(t, year, month, ["CUST_SSN", "TIMEID", "TRANSACTION_VALUE"])
    return banking.monthly_bills(txn, clean_customers(t.cust_raw), year, month)


def transactions_between(spark: SparkSession, tables_dir: str, ssn="100000007", start="20180301",
                         end="20180331") -> DataFrame:
    t = Tables(spark, tables_dir)
    ssn_value = int(check_param(ssn, SSN9, "SSN"))
    txn = clean_transactions(t.card_txn_raw.where(F.col("CUST_SSN") == ssn_value))
    return banking.transactions_between(txn, ssn, start, end)


def transaction_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.transaction_counts_by_type(clean_transactions(Tables(spark, tables_dir).card_txn_raw,
                                                                 ["TRANSACTION_TYPE"]))


def top_states_by_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return banking.top_states_by_customers(clean_customers(Tables(spark, tables_dir).cust_raw), k)


def branch_transaction_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["BRANCH_CODE", "TRANSACTION_VALUE"])
    return banking.branch_transaction_totals(txn, t.branch_raw)


def transactions_with_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["BRANCH_CODE", "TIMEID", "TRANSACTION_VALUE"])
    return banking.transactions_with_branch(txn, t.branch_raw)


def reindex_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return banking.reindex_branches(t.card_txn_raw, t.branch_raw)


def find_transaction_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return banking.find_transaction_orphans(transaction_layout(t.card_txn_raw), clean_customers(t.cust_raw), t.branch_raw)


def customers_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return banking.customers_without_transactions(t.card_txn_raw, clean_customers(t.cust_raw))


def cards_not_on_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["CUST_SSN", "CUST_CC_NO"])
    return banking.cards_not_on_file(txn, clean_customers(t.cust_raw))


def branch_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["BRANCH_CODE", "TIMEID", "TRANSACTION_VALUE"])
    return banking.branch_monthly_revenue(txn, t.branch_raw)


def spend_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["CUST_SSN", "TIMEID", "TRANSACTION_VALUE"])
    return banking.spend_by_state_month(txn, clean_customers(t.cust_raw))


def customer_monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["CUST_SSN", "TIMEID", "TRANSACTION_VALUE"])
    return banking.customer_monthly_statements(txn, clean_customers(t.cust_raw))


def customer_spend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.customer_spend_profile(clean_transactions(
        Tables(spark, tables_dir).card_txn_raw, ["CUST_SSN", "TIMEID", "TRANSACTION_TYPE", "CUST_CC_NO", "TRANSACTION_VALUE"]))


def type_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["CUST_SSN", "TRANSACTION_TYPE"])
    return banking.type_share_by_state(txn, clean_customers(t.cust_raw))


def approx_distinct_cards_by_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.approx_distinct_cards_by_branch(clean_transactions(Tables(spark, tables_dir).card_txn_raw,
                                                                      ["BRANCH_CODE", "CUST_CC_NO"]))


def approx_value_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.approx_value_quantiles_by_type(clean_transactions(Tables(spark, tables_dir).card_txn_raw,
                                                                     ["TRANSACTION_TYPE", "TRANSACTION_VALUE"]))


def number_transactions(spark: SparkSession, tables_dir: str, skip: int = 0) -> DataFrame:
    return banking.number_transactions(clean_transactions(Tables(spark, tables_dir).card_txn_raw, ["TIMEID"]), skip)


def branch_zip_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.branch_zip_defaults(Tables(spark, tables_dir).branch_raw)



def monthly_spend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    txn = clean_transactions(t.card_txn_raw, ["CUST_SSN", "TIMEID", "TRANSACTION_VALUE"])
    return banking.monthly_spend_change(txn, clean_customers(t.cust_raw))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.refund_summary(clean_transactions(Tables(spark, tables_dir).card_txn_raw,
                                                     ["CUST_SSN", "TIMEID", "TRANSACTION_VALUE"]))


def large_transactions(spark: SparkSession, tables_dir: str, threshold: float = 1000.0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return banking.large_transactions(clean_transactions(t.card_txn_raw.where(F.col("TRANSACTION_VALUE") > threshold)),
                                      clean_customers(t.cust_raw), threshold)


def card_velocity_alerts(spark: SparkSession, tables_dir: str, min_transactions: int = 5) -> DataFrame:
    txn = clean_transactions(Tables(spark, tables_dir).card_txn_raw, ["CUST_CC_NO", "TIMEID", "TRANSACTION_VALUE"])
    return banking.card_velocity_alerts(txn, min_transactions)
