"""When branches, cards and customers are active: silent branches, copied cards, customer retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def branch_dormancy(uses: DataFrame, branches: DataFrame, max_days: int = 30) -> DataFrame:
    """Branches whose last card use is more than ``max_days`` days older than the latest use anywhere.

    A branch that never had a use has no last one and gets no row.
    """
    last = uses.groupBy("BRANCH_CODE").agg(F.to_date(F.max("USED_AT")).alias("last_day"))
    latest = last.agg(F.max("last_day").alias("latest_day"))  # one row
    return (branches.select("BRANCH_CODE", "BRANCH_NAME").join(last, "BRANCH_CODE").join(F.broadcast(latest))
            .select("BRANCH_CODE", "BRANCH_NAME", "last_day", F.date_diff("latest_day", "last_day").alias("days_silent"))
            .where(F.col("days_silent") > max_days))


def _seconds(time: str) -> Column:
    """Seconds of a time stamp without zone since 1970, with fractions."""
    return (F.unix_date(F.to_date(time)) * F.lit(86400).cast("long") + F.hour(time) * 3600 + F.minute(time) * 60
            + F.date_part(F.lit("SECOND"), time)).cast("decimal(20,6)")


def copied_card_alerts(uses: DataFrame, branches: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Pairs of uses of one card in two states at most ``within_seconds`` apart.

    Time is cut into slots of that length. A use meets only those of the same card
    in its own slot and the next, so a card with many uses is spread over its slots.
    """
    placed = (uses.where(F.col("CREDIT_CARD_NO").isNotNull() & F.col("USED_AT").isNotNull())
              .select("LOG_ID", "CREDIT_CARD_NO", "BRANCH_CODE", _seconds("USED_AT").alias("at")).distinct()
              .join(branches.select("BRANCH_CODE", "BRANCH_STATE"), "BRANCH_CODE")
              .withColumn("slot", F.floor(F.col("at") / within_seconds)))
    first = placed.select("CREDIT_CARD_NO", "slot", F.col("LOG_ID").alias("first_log_id"),
                          F.col("BRANCH_STATE").alias("first_state"), F.col("at").alias("first_at"))
    second = placed.select("CREDIT_CARD_NO", F.explode(F.array("slot", F.col("slot") - 1)).alias("slot"),
                           F.col("LOG_ID").alias("second_log_id"), F.col("BRANCH_STATE").alias("second_state"),
                           F.col("at").alias("second_at"))
    apart = F.col("second_at") - F.col("first_at")
    in_order = (apart > 0) | ((apart == 0) & (F.col("first_log_id") < F.col("second_log_id")))
    return (first.join(second, ["CREDIT_CARD_NO", "slot"])
            .where((F.col("first_state") != F.col("second_state")) & in_order & (apart <= within_seconds))
            .select("first_log_id", "second_log_id", "CREDIT_CARD_NO", "first_state", "second_state",
                    F.floor(apart).cast("long").alias("seconds_apart")))


def customer_retention(txn: DataFrame) -> DataFrame:
    """Of the customers first active in a month, the number and share active in each later month.

    ``txn`` is the raw transaction feed: repeated rows and impossible days do not matter here.
    """
    month = F.col("YEAR") * 12 + F.col("MONTH") - 1
    months = (txn.where(F.col("CUST_SSN").isNotNull() & F.col("MONTH").between(1, 12))
              .groupBy("CUST_SSN").agg(F.collect_set(month).alias("months")))
    counts = (months.select(F.array_min("months").alias("start"), F.explode("months").alias("month"))
              .groupBy("start", (F.col("month") - F.col("start")).alias("months_later"))
              .agg(F.count("*").alias("customers")))
    # Everyone of a cohort is active in its first month, so that count is the cohort's size.
    size = F.max("customers").over(Window.partitionBy("start"))
    cohort = F.format_string("%04d%02d", F.floor(F.col("start") / 12), F.col("start") % 12 + 1)
    return counts.select(cohort.alias("cohort"), "months_later", "customers", (F.col("customers") / size).alias("share"))


# Reference SQL (DuckDB).
BRANCH_DORMANCY_SQL = """WITH l AS (SELECT BRANCH_CODE, max(USED_AT)::DATE AS last_day FROM terminal_log GROUP BY 1)
SELECT BRANCH_CODE, BRANCH_NAME, last_day, CAST((SELECT max(last_day) FROM l) - last_day AS INTEGER) AS days_silent
FROM branch_raw JOIN l USING (BRANCH_CODE) WHERE (SELECT max(last_day) FROM l) - last_day > 30"""
COPIED_CARD_ALERTS_SQL = """WITH u AS (
  SELECT DISTINCT LOG_ID, CREDIT_CARD_NO, USED_AT, BRANCH_STATE FROM terminal_log JOIN branch_raw USING (BRANCH_CODE)
  WHERE CREDIT_CARD_NO IS NOT NULL AND USED_AT IS NOT NULL)
SELECT a.LOG_ID AS first_log_id, b.LOG_ID AS second_log_id, a.CREDIT_CARD_NO, a.BRANCH_STATE AS first_state,
       b.BRANCH_STATE AS second_state, (epoch_us(b.USED_AT) - epoch_us(a.USED_AT)) // 1000000 AS seconds_apart
FROM u a JOIN u b ON a.CREDIT_CARD_NO = b.CREDIT_CARD_NO AND a.BRANCH_STATE <> b.BRANCH_STATE
  AND (a.USED_AT, a.LOG_ID) < (b.USED_AT, b.LOG_ID) AND b.USED_AT <= a.USED_AT + INTERVAL 1 HOUR"""
CUSTOMER_RETENTION_SQL = """WITH a AS (
  SELECT DISTINCT CUST_SSN, make_date(YEAR, MONTH, 1) AS m FROM card_txn_raw
  WHERE CUST_SSN IS NOT NULL AND MONTH BETWEEN 1 AND 12),
c AS (SELECT CUST_SSN, min(m) AS start FROM a GROUP BY 1),
s AS (SELECT start, count(*) AS size FROM c GROUP BY 1)
SELECT strftime(start, '%Y%m') AS cohort, CAST(date_diff('month', start, m) AS INTEGER) AS months_later,
       count(*) AS customers, count(*) / any_value(size) AS share
FROM a JOIN c USING (CUST_SSN) JOIN s USING (start) GROUP BY start, m"""
