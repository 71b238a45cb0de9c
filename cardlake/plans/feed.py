"""Card-feed ingestion: typed records from landed lines, id assignment, lateness, and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import day_key, real_date
from cardlake.operators.maintenance import assign_ids
from cardlake.plans.cleaning import CLEAN_TRANSACTIONS_SQL, PAD_SQL, TRANSACTION_COLUMNS
from cardlake.session import spread
from cardlake.sources.feed import FEED_FIELDS, delivery_day, feed_records, parse_feed_lines, quarantine


def ingest_card_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, bad_lines)`` from landed feed lines; identical good lines count once."""
    parsed = parse_feed_lines(spread(lines))
    return feed_records(parsed), quarantine(parsed)


def assign_transaction_ids(known_ids: DataFrame, records: DataFrame) -> DataFrame:
    """Ids M+1, M+2, ... for records without one, in (source_file, source_line) order.

    M is the largest id among ``known_ids`` (a TRANSACTION_ID column) and the
    records, taken as a scalar subquery.
    """
    current = (known_ids.select("TRANSACTION_ID")
               .unionByName(records.select("TRANSACTION_ID"))
               .agg(F.coalesce(F.max("TRANSACTION_ID"), F.lit(0)).alias("m")))
    missing = records.where(F.col("TRANSACTION_ID").isNull()).select("source_file", "source_line")
    return assign_ids(missing, current.scalar(), ["source_file", "source_line"], "TRANSACTION_ID")


def late_feed_records(records: DataFrame, min_days: int = 2) -> DataFrame:
    """Records delivered ``min_days`` or more after their (real calendar) transaction day."""
    out = records.select(
        "source_file", "source_line", "TRANSACTION_ID",
        real_date("YEAR", "MONTH", "DAY").alias("record_day"), delivery_day("source_file").alias("delivery_day"))
    out = out.withColumn("days_late", F.datediff("delivery_day", "record_day"))
    return out.where(F.col("record_day").isNotNull() & (F.col("days_late") >= min_days))


def feed_to_transaction() -> dict:
    """How a typed feed record maps onto the seven transaction columns."""
    return {
        "TRANSACTION_ID": "TRANSACTION_ID", "CUST_CC_NO": "CREDIT_CARD_NO", "TIMEID": day_key("YEAR", "MONTH", "DAY"),
        "CUST_SSN": "CUST_SSN", "BRANCH_CODE": "BRANCH_CODE", "TRANSACTION_TYPE": "TRANSACTION_TYPE",
        "TRANSACTION_VALUE": "TRANSACTION_VALUE",
    }


def feed_transactions(records: DataFrame) -> DataFrame:
    """Feed records with an id mapped onto the seven transaction columns."""
    return records.where(F.col("TRANSACTION_ID").isNotNull()).select(
        *[(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in feed_to_transaction().items()]
    ).select(*TRANSACTION_COLUMNS)


# Reference SQL (DuckDB): the same line rules stated with DuckDB's JSON type checks.
_INT_FIELDS = {"TRANSACTION_ID": "BIGINT", "YEAR": "INTEGER", "MONTH": "INTEGER", "DAY": "INTEGER",
               "CUST_SSN": "BIGINT", "BRANCH_CODE": "BIGINT"}
_TEXT_FIELDS = ["CREDIT_CARD_NO", "TRANSACTION_TYPE"]
_ABSENT = "(json_type(line, '$.{f}') IS NULL OR json_type(line, '$.{f}') = 'NULL')"
_GOOD_INT = "(" + _ABSENT + " OR (json_type(line, '$.{f}') IN ('BIGINT', 'UBIGINT') AND try_cast(json_extract(line, '$.{f}') AS {t}) IS NOT NULL))"
_GOOD_TEXT = "(" + _ABSENT + " OR json_type(line, '$.{f}') = 'VARCHAR')"
_VALUE_KIND = "json_type(line, '$.TRANSACTION_VALUE')"
_GOOD_VALUE = (f"({_ABSENT.format(f='TRANSACTION_VALUE')} OR {_VALUE_KIND} IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR "
               f"({_VALUE_KIND} = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.TRANSACTION_VALUE'), "
               "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')))")
_LINE_CHECKS = " AND ".join([_GOOD_INT.format(f=f, t=t) for f, t in _INT_FIELDS.items()]
                            + [_GOOD_TEXT.format(f=f) for f in _TEXT_FIELDS] + [_GOOD_VALUE])
_TYPED_FIELDS = ", ".join(
    f"CAST(json_extract(line, '$.{f}') AS {_INT_FIELDS[f]}) AS {f}" if f in _INT_FIELDS
    else f"json_extract_string(line, '$.{f}') AS {f}" if f in _TEXT_FIELDS
    else f"CAST(json_extract_string(line, '$.{f}') AS DOUBLE) AS {f}" for f, _, _ in FEED_FIELDS)
INGEST_CARD_FEED_SQL = f"""
WITH lines AS (SELECT * FROM card_feed_lines
               WHERE trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''),
good AS (SELECT * FROM lines WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND {_LINE_CHECKS}
         QUALIFY row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) = 1)
SELECT {_TYPED_FIELDS}, file_name AS source_file, line_no AS source_line FROM good"""
LATE_FEED_RECORDS_SQL = f"""WITH r AS ({INGEST_CARD_FEED_SQL}),
d AS (SELECT *, try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) AS record_day,
             CAST(regexp_extract(source_file, '(^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 2) AS DATE) AS delivery_day FROM r)
SELECT source_file, source_line, TRANSACTION_ID, record_day, delivery_day,
       CAST(delivery_day - record_day AS INTEGER) AS days_late
FROM d WHERE record_day IS NOT NULL AND year(record_day) = YEAR AND month(record_day) = MONTH
         AND day(record_day) = DAY AND delivery_day - record_day >= 2"""
ASSIGN_TRANSACTION_IDS_SQL = f"""WITH r AS ({INGEST_CARD_FEED_SQL}),
m AS (SELECT coalesce(max(id), 0) AS m FROM (SELECT TRANSACTION_ID AS id FROM card_txn_raw
                                          UNION ALL SELECT TRANSACTION_ID FROM r))
SELECT source_file, source_line, CAST(m.m + row_number() OVER (ORDER BY source_file, source_line) AS BIGINT) AS TRANSACTION_ID
FROM r, m WHERE r.TRANSACTION_ID IS NULL"""
APPEND_MAPPED_TRANSACTIONS_SQL = f"""WITH r AS ({INGEST_CARD_FEED_SQL})
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL})
UNION ALL
SELECT TRANSACTION_ID, CREDIT_CARD_NO AS CUST_CC_NO,
       {PAD_SQL.format(c="YEAR", w=4)} || {PAD_SQL.format(c="MONTH", w=2)} || {PAD_SQL.format(c="DAY", w=2)} AS TIMEID,
       CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE
FROM r WHERE TRANSACTION_ID IS NOT NULL"""
