"""Jobs for the loan, user and profiling reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import loans, profiles, users, validation
from cardlake.tables import Tables


def _loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loans.loans_table(Tables(spark, tables_dir).loan_apps)


def loan_application_list(spark: SparkSession, tables_dir: str, application_id: str | None = None) -> DataFrame:
    return loans.loan_application_list(_loans(spark, tables_dir), application_id)


def approval_rate_by_self_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loans.approval_rate_by_self_employment(_loans(spark, tables_dir))


def applications_by_property_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loans.applications_by_property_area(_loans(spark, tables_dir))


def average_income_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loans.average_income_by_education(_loans(spark, tables_dir))


def income_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loans.income_diagnostics(_loans(spark, tables_dir))


def loan_head_tail(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return loans.loan_head_tail(_loans(spark, tables_dir), n)


def loan_approval_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _ = loans.loan_approval_model(_loans(spark, tables_dir))
    return scored


def insert_users_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.insert_users_ignore(Tables(spark, tables_dir).app_users)


def update_user_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.update_user_rows(Tables(spark, tables_dir).app_users)


def flag_existing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users.flag_existing_users(Tables(spark, tables_dir).app_users)


def user_directory(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    return users.user_directory(Tables(spark, tables_dir).app_users, name)


def profile_customer_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_customer_columns(Tables(spark, tables_dir).cust_raw)


def describe_ticket_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.describe_ticket_volumes(Tables(spark, tables_dir).ticket_volumes)


def describe_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.describe_product_sales(Tables(spark, tables_dir).product_sales)


def volume_histogram(spark: SparkSession, tables_dir: str, bins: int = 6) -> DataFrame:
    return profiles.volume_histogram(Tables(spark, tables_dir).ticket_volumes, bins)


def volume_cumulative_histogram(spark: SparkSession, tables_dir: str, bins: int = 6) -> DataFrame:
    return profiles.volume_cumulative_histogram(Tables(spark, tables_dir).ticket_volumes, bins)


def monthly_sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.monthly_sales_series(Tables(spark, tables_dir).product_sales)


def validate_customer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_customer_fields(Tables(spark, tables_dir).cust_raw)


def validate_transaction_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_transaction_fields(Tables(spark, tables_dir).card_txn_raw)
