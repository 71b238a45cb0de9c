"""Raw input tables and their declared layouts.

Every raw feed is stored as Parquet, one folder or file per table, named
``<tables_dir>/<name>.parquet``. The layouts below are what the jobs rely on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_LAYOUTS = {
    "cust_raw": "SSN bigint, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, CREDIT_CARD_NO string, "
                "APT_NO string, STREET_NAME string, CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, "
                "CUST_ZIP string, CUST_PHONE bigint, CUST_EMAIL string, LAST_UPDATED string",
    "branch_raw": "BRANCH_CODE bigint, BRANCH_NAME string, BRANCH_STREET string, BRANCH_CITY string, "
                  "BRANCH_STATE string, BRANCH_ZIP bigint, BRANCH_PHONE string, LAST_UPDATED string",
    "card_txn_raw": "TRANSACTION_ID bigint, CREDIT_CARD_NO string, YEAR int, MONTH int, DAY int, CUST_SSN bigint, "
                    "BRANCH_CODE bigint, TRANSACTION_TYPE string, TRANSACTION_VALUE double",
    "card_feed_lines": "file_name string, line_no bigint, line string",
    "loan_apps": "Application_ID string, Gender string, Married string, Dependents string, Education string, "
                 "Self_Employed string, Credit_History bigint, Property_Area string, Income string, "
                 "Application_Status string",
    "cust_edits": "EDIT_ID bigint, SSN bigint, FIELD string, NEW_VALUE string, REQUESTED_AT timestamp_ntz",
    "app_users": "email string, name string, password string, batch bigint, seq bigint",
    "char_pages": "crawl_id bigint, page bigint, status bigint, body string",
    "vitals_pages": "source_id bigint, page bigint, status bigint, body string",
    "movie_docs": "doc_id bigint, xml string",
    "ticket_volumes": "row_index bigint, TicketID string, Volumes bigint",
    "product_sales": "store_id bigint, month_number bigint, facecream bigint, facewash bigint, toothpaste bigint, "
                     "bathingsoap bigint, shampoo bigint, moisturizer bigint, total_profit bigint",
    "terminal_log": "LOG_ID bigint, CREDIT_CARD_NO string, BRANCH_CODE bigint, USED_AT timestamp_ntz, "
                    "TRANSACTION_VALUE double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one raw table; filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).card_txn_raw`` scans that table."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
