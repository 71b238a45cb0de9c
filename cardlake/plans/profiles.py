"""Profiling reports over the raw customer feed, ticket volumes and monthly store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.profiling import (DESCRIBE_COLUMNS, cumulative_histogram, describe_numeric, histogram,
                                          profile_columns, unpivot_series)

# Series of the monthly sales report, in report order.
SALES_SERIES = ["total_profit", "facecream", "facewash", "toothpaste", "bathingsoap", "shampoo", "moisturizer"]


def profile_customer_columns(cust_raw: DataFrame) -> DataFrame:
    return profile_columns(cust_raw)


def describe_ticket_volumes(tickets: DataFrame) -> DataFrame:
    """One row of summary statistics over non-null Volumes (every row counted, repeated ids too)."""
    return describe_numeric(tickets, ["Volumes"]).select(*DESCRIBE_COLUMNS)


def describe_product_sales(sales: DataFrame) -> DataFrame:
    """Summary statistics of every column of the sales table, repeated store-months counted once."""
    return describe_numeric(sales.distinct())


def volume_histogram(tickets: DataFrame, bins: int = 6) -> DataFrame:
    return histogram(tickets, "Volumes", bins)


def volume_cumulative_histogram(tickets: DataFrame, bins: int = 6) -> DataFrame:
    return cumulative_histogram(tickets, "Volumes", bins)


def monthly_sales_series(sales: DataFrame) -> DataFrame:
    """Total profit and each product's units by month, as ``(month_number, series, value)`` rows."""
    monthly = sales.distinct().groupBy("month_number").agg(*[F.sum(c).alias(c) for c in SALES_SERIES])
    return unpivot_series(monthly, ["month_number"], SALES_SERIES)


# Reference SQL (DuckDB).
_STATS = """count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max"""
DESCRIBE_TICKET_VOLUMES_SQL = f"SELECT {_STATS} FROM (SELECT CAST(Volumes AS DOUBLE) AS v FROM ticket_volumes)"
DESCRIBE_PRODUCT_SALES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_STATS} FROM (SELECT CAST({c} AS DOUBLE) AS v FROM (SELECT DISTINCT * FROM product_sales))"
    for c in ["store_id", "month_number", "facecream", "facewash", "toothpaste", "bathingsoap", "shampoo",
              "moisturizer", "total_profit"])
_BINS = """WITH v AS (SELECT CAST(Volumes AS DOUBLE) AS v FROM ticket_volumes WHERE Volumes IS NOT NULL),
s AS (SELECT count(*) AS n,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT least(6, CAST(floor((v - lo) / ((hi - lo) / 6)) AS INTEGER) + 1) AS bin FROM v, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
h AS (SELECT CAST(k.bin AS INTEGER) AS bin, s.lo + (k.bin - 1) * (s.hi - s.lo) / 6 AS low,
             CASE WHEN k.bin = 6 THEN s.hi ELSE s.lo + k.bin * (s.hi - s.lo) / 6 END AS high,
             coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (s.n * (s.hi - s.lo) / 6) AS density
      FROM (SELECT unnest(range(1, 7)) AS bin) k CROSS JOIN s LEFT JOIN c ON c.bin = k.bin WHERE s.n > 0)"""
VOLUME_HISTOGRAM_SQL = f"{_BINS} SELECT bin, low, high, count, density FROM h"
VOLUME_CUMULATIVE_HISTOGRAM_SQL = f"""{_BINS}
SELECT bin, high, sum(count) OVER (ORDER BY bin) / sum(count) OVER () AS cumulative_share FROM h"""
MONTHLY_SALES_SERIES_SQL = "WITH m AS (SELECT month_number, " + ", ".join(
    f"CAST(sum({c}) AS BIGINT) AS {c}" for c in SALES_SERIES) + """ FROM (SELECT DISTINCT * FROM product_sales)
GROUP BY month_number)
SELECT month_number, series, value FROM m UNPIVOT INCLUDE NULLS (value FOR series IN (""" + ", ".join(
    SALES_SERIES) + "))"
PROFILE_CUSTOMER_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null, "
    f"count(*) AS total_rows, 14 AS total_columns FROM cust_raw"
    for i, (c, t) in enumerate([
        ("SSN", "bigint"), ("FIRST_NAME", "string"), ("MIDDLE_NAME", "string"), ("LAST_NAME", "string"),
        ("CREDIT_CARD_NO", "string"), ("APT_NO", "string"), ("STREET_NAME", "string"), ("CUST_CITY", "string"),
        ("CUST_STATE", "string"), ("CUST_COUNTRY", "string"), ("CUST_ZIP", "string"), ("CUST_PHONE", "bigint"),
        ("CUST_EMAIL", "string"), ("LAST_UPDATED", "string")])) + ")"
