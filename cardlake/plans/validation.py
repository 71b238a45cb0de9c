"""Per-row field-format checks of the raw feeds: which rules each row breaks, in rule order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import day_key, strip_ws, zero_pad
from cardlake.functions.validate import DAY_KEY8, MONTH2, SSN9, YEAR4, ZIP5, failed_rules, full_match


def validate_customer_fields(cust_raw: DataFrame) -> DataFrame:
    """``ssn`` when the SSN is not nine digits; ``zip`` when the stripped ZIP is not five ASCII digits."""
    ssn_bad = ~full_match(F.col("SSN").cast("string"), SSN9)
    zip_bad = F.col("CUST_ZIP").isNull() | ~full_match(strip_ws("CUST_ZIP"), ZIP5)
    return cust_raw.select("SSN", "CUST_ZIP", failed_rules(("ssn", ssn_bad), ("zip", zip_bad)).alias("failed"))


def validate_transaction_fields(txn_raw: DataFrame) -> DataFrame:
    """``year``, ``month`` and ``timeid`` shape checks (no calendar check: 20180431 passes)."""
    year_bad = ~full_match(F.col("YEAR").cast("string"), YEAR4)
    month_bad = ~full_match(zero_pad("MONTH", 2), MONTH2)
    timeid_bad = ~full_match(day_key("YEAR", "MONTH", "DAY"), DAY_KEY8)
    return txn_raw.select("TRANSACTION_ID", "YEAR", "MONTH", "DAY", failed_rules(
        ("year", F.coalesce(year_bad, F.lit(True))), ("month", F.coalesce(month_bad, F.lit(True))),
        ("timeid", F.coalesce(timeid_bad, F.lit(True)))).alias("failed"))


# Reference SQL (DuckDB).
VALIDATE_CUSTOMER_FIELDS_SQL = """
SELECT SSN, CUST_ZIP, list_filter([
    CASE WHEN NOT regexp_full_match(CAST(SSN AS VARCHAR), '[0-9]{9}') THEN 'ssn' END,
    CASE WHEN CUST_ZIP IS NULL OR NOT regexp_full_match(trim(CUST_ZIP, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '[0-9]{5}')
         THEN 'zip' END], lambda x: x IS NOT NULL) AS failed
FROM cust_raw"""
VALIDATE_TRANSACTION_FIELDS_SQL = """
SELECT TRANSACTION_ID, YEAR, MONTH, DAY, list_filter([
    CASE WHEN NOT regexp_full_match(CAST(YEAR AS VARCHAR), '[0-9]{4}') THEN 'year' END,
    CASE WHEN NOT regexp_full_match(CASE WHEN length(CAST(MONTH AS VARCHAR)) >= 2 THEN CAST(MONTH AS VARCHAR)
                                       ELSE lpad(CAST(MONTH AS VARCHAR), 2, '0') END, '0[1-9]|1[0-2]') THEN 'month' END,
    CASE WHEN NOT regexp_full_match(
        (CASE WHEN length(CAST(YEAR AS VARCHAR)) >= 4 THEN CAST(YEAR AS VARCHAR) ELSE lpad(CAST(YEAR AS VARCHAR), 4, '0') END) ||
        (CASE WHEN length(CAST(MONTH AS VARCHAR)) >= 2 THEN CAST(MONTH AS VARCHAR) ELSE lpad(CAST(MONTH AS VARCHAR), 2, '0') END) ||
        (CASE WHEN length(CAST(DAY AS VARCHAR)) >= 2 THEN CAST(DAY AS VARCHAR) ELSE lpad(CAST(DAY AS VARCHAR), 2, '0') END),
        '[0-9]{8}') THEN 'timeid' END], lambda x: x IS NOT NULL) AS failed
FROM card_txn_raw"""
