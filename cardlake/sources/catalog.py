"""Warehouse tables in the session catalog: create the database and tables unless they exist.

Tables are Parquet tables at a caller-given location. Spark enforces the
declared text lengths (``VARCHAR(n)``) and fills ``DEFAULT`` values for omitted
columns on insert; keys and ``NOT NULL`` are checked by ``check_constraints``
before a load, since Parquet tables do not enforce them.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# The warehouse layout: column definitions per table.
WAREHOUSE_TABLES = {
    "customer": "SSN BIGINT, FIRST_NAME VARCHAR(50), MIDDLE_NAME VARCHAR(50), LAST_NAME VARCHAR(50), "
                "Credit_card_no VARCHAR(16), FULL_STREET_ADDRESS VARCHAR(100), CUST_CITY VARCHAR(50), "
                "CUST_STATE VARCHAR(2), CUST_COUNTRY VARCHAR(50), CUST_ZIP VARCHAR(10), CUST_PHONE VARCHAR(15), "
                "CUST_EMAIL VARCHAR(100), LAST_UPDATED VARCHAR(50)",
    "branch": "BRANCH_CODE BIGINT, BRANCH_NAME VARCHAR(100), BRANCH_STREET VARCHAR(100), BRANCH_CITY VARCHAR(50), "
              "BRANCH_STATE VARCHAR(2), BRANCH_ZIP VARCHAR(10) DEFAULT '999999', BRANCH_PHONE VARCHAR(15), "
              "LAST_UPDATED VARCHAR(50)",
    "transaction": "TRANSACTION_ID BIGINT, CUST_CC_NO VARCHAR(16), TIMEID VARCHAR(8), CUST_SSN BIGINT, "
                   "BRANCH_CODE BIGINT, TRANSACTION_TYPE VARCHAR(50), TRANSACTION_VALUE DOUBLE",
}


def ensure_tables(spark: SparkSession, database: str, location: str, specs: dict[str, str] | None = None
                  ) -> list[str]:
    """Create ``database`` at ``location`` and each table of ``specs`` (name to column list) unless it exists.

    Returns the qualified table names. Running it again changes nothing.
    """
    specs = specs or WAREHOUSE_TABLES
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for table, columns in specs.items():
        path = os.path.join(location, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet LOCATION '{path}'")
        names.append(f"{database}.{table}")
    return names
