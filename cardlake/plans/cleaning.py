"""Cleaning pipelines: raw customer, branch and transaction feeds to the warehouse layouts.

Each cleaner is one projection over the raw scan plus, where the feed repeats
keys, one shuffle to keep a single row per key. Filters that callers apply to
the raw feed before cleaning reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.text import (day_key, format_phone, lower_text, parse_instant, street_address,
                                     title_case)
from cardlake.session import dealt_by

CUSTOMER_COLUMNS = ["SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "Credit_card_no", "FULL_STREET_ADDRESS",
                    "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL",
                    "LAST_UPDATED"]
CUSTOMER_SCHEMA = ("SSN bigint, FIRST_NAME string, MIDDLE_NAME string, LAST_NAME string, Credit_card_no string, "
                   "FULL_STREET_ADDRESS string, CUST_CITY string, CUST_STATE string, CUST_COUNTRY string, "
                   "CUST_ZIP string, CUST_PHONE string, CUST_EMAIL string, LAST_UPDATED string")
BRANCH_COLUMNS = ["BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE", "BRANCH_ZIP",
                  "BRANCH_PHONE", "LAST_UPDATED"]
BRANCH_SCHEMA = ("BRANCH_CODE bigint, BRANCH_NAME string, BRANCH_STREET string, BRANCH_CITY string, "
                 "BRANCH_STATE string, BRANCH_ZIP bigint, BRANCH_PHONE string, LAST_UPDATED timestamp")
TRANSACTION_COLUMNS = ["TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
                       "TRANSACTION_VALUE"]
TRANSACTION_SCHEMA = ("TRANSACTION_ID bigint, CUST_CC_NO string, TIMEID string, CUST_SSN bigint, "
                      "BRANCH_CODE bigint, TRANSACTION_TYPE string, TRANSACTION_VALUE double")


def customer_layout(raw: DataFrame) -> DataFrame:
    """Map every raw customer row to the 13 cleaned columns, repeats kept."""
    return raw.select(
        F.col("SSN"),
        title_case("FIRST_NAME").alias("FIRST_NAME"),
        lower_text("MIDDLE_NAME").alias("MIDDLE_NAME"),
        title_case("LAST_NAME").alias("LAST_NAME"),
        F.col("CREDIT_CARD_NO").alias("Credit_card_no"),
        street_address("APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"),
        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP",
        format_phone("CUST_PHONE").alias("CUST_PHONE"),
        "CUST_EMAIL", "LAST_UPDATED",
    )


def latest_per_key(df: DataFrame, key: str, instant: str) -> DataFrame:
    """One row per key: the one with the latest instant, a null instant counting as oldest.

    Ties go to the smallest row, columns compared in order and nulls last, so every evaluation picks the same one.
    """
    order = Window.partitionBy(key).orderBy(F.col(instant).desc_nulls_last(),
                                            *(F.col(c).asc_nulls_last() for c in df.columns))
    return df.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def clean_customers(raw: DataFrame) -> DataFrame:
    """The cleaned customer table, one row per SSN (latest ``LAST_UPDATED`` wins)."""
    cleaned = customer_layout(raw).withColumn("_instant", parse_instant("LAST_UPDATED"))
    return latest_per_key(cleaned, "SSN", "_instant").drop("_instant")


def clean_branches(raw: DataFrame) -> DataFrame:
    """Branches with ``LAST_UPDATED`` parsed to the instant it denotes; all else unchanged."""
    return raw.select(*[parse_instant(c).alias(c) if c == "LAST_UPDATED" else F.col(c) for c in BRANCH_COLUMNS])


def transaction_layout(raw: DataFrame) -> DataFrame:
    """Map every raw transaction row to the seven cleaned columns, repeats kept."""
    return raw.select(
        "TRANSACTION_ID",
        F.col("CREDIT_CARD_NO").alias("CUST_CC_NO"),
        day_key("YEAR", "MONTH", "DAY").alias("TIMEID"),
        "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE",
    )


def clean_transactions(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven-column transaction table, one row per ``TRANSACTION_ID``.

    Re-sent rows are exact copies, so a keyless ``distinct`` removes them with a
    hash aggregate instead of a sort. Few rows are re-sent, so that aggregate
    holds nearly every row: a large feed is dealt out by id first. With ``keep``, only TRANSACTION_ID and those columns are kept before the
    ``distinct``: copies agree on every column, so the rows are the same, and
    Parquet reads and the shuffle carries only what a report uses.
    """
    rows = transaction_layout(raw)
    if keep is not None:
        rows = rows.select("TRANSACTION_ID", *[c for c in keep if c != "TRANSACTION_ID"])
    return dealt_by(rows, "TRANSACTION_ID").distinct()


def month_prefilter(year: int, month: int):
    """A condition on the raw date parts that every row of the month satisfies.

    ``TIMEID`` starts with ``YYYYMM`` only when YEAR and MONTH are those numbers
    or YEAR has five or more digits, so this is a safe superset that Parquet can
    use to skip row groups.
    """
    return ((F.col("YEAR") == year) & (F.col("MONTH") == month)) | (F.col("YEAR") >= 10000)


# Reference SQL (DuckDB) for the cleaners, used by the tests as an independent statement of the rules.
PAD_SQL = "(CASE WHEN length(CAST({c} AS VARCHAR)) >= {w} THEN CAST({c} AS VARCHAR) ELSE lpad(CAST({c} AS VARCHAR), {w}, '0') END)"
TITLE_SQL = ("array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
             "lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")
CLEAN_TRANSACTIONS_SQL = f"""
SELECT DISTINCT TRANSACTION_ID, CREDIT_CARD_NO AS CUST_CC_NO,
       {PAD_SQL.format(c="YEAR", w=4)} || {PAD_SQL.format(c="MONTH", w=2)} || {PAD_SQL.format(c="DAY", w=2)} AS TIMEID,
       CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE
FROM card_txn_raw"""
CUSTOMER_LAYOUT_SQL = f"""
SELECT SSN, {TITLE_SQL.format(c="FIRST_NAME")} AS FIRST_NAME, lower(MIDDLE_NAME) AS MIDDLE_NAME,
       {TITLE_SQL.format(c="LAST_NAME")} AS LAST_NAME, CREDIT_CARD_NO AS Credit_card_no,
       CASE WHEN APT_NO IS NULL AND STREET_NAME IS NULL THEN NULL ELSE concat_ws(', ', APT_NO, STREET_NAME) END
           AS FULL_STREET_ADDRESS,
       CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP,
       '(' || {PAD_SQL.format(c="CUST_PHONE", w=10)}[1:3] || ')' || {PAD_SQL.format(c="CUST_PHONE", w=10)}[4:6]
           || '-' || {PAD_SQL.format(c="CUST_PHONE", w=10)}[7:] AS CUST_PHONE,
       CUST_EMAIL, LAST_UPDATED
FROM $source"""
CLEAN_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_LAYOUT_SQL.replace("$source", "cust_raw")})
QUALIFY row_number() OVER (PARTITION BY SSN ORDER BY try_cast(LAST_UPDATED AS TIMESTAMPTZ) DESC NULLS LAST,
                           {", ".join(f"{c} NULLS LAST" for c in CUSTOMER_COLUMNS)}) = 1"""
CLEAN_BRANCHES_SQL = """
SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE, BRANCH_ZIP, BRANCH_PHONE,
       timezone('UTC', try_cast(LAST_UPDATED AS TIMESTAMPTZ)) AS LAST_UPDATED
FROM branch_raw"""
