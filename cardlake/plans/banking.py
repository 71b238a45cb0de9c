"""Card and customer reports over the cleaned tables.

Inputs are the cleaned customer table (one row per SSN) and the cleaned
transaction table (one row per TRANSACTION_ID). Where a report joins
transactions to customers, transactions are aggregated by SSN first: the
partial aggregate collapses a hot card holder map-side, and the join then
meets one row per SSN on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.text import CENTS, format_money, full_name, month_key, sum_cents, zero_pad
from cardlake.functions.validate import DAY_KEY8, MONTH2, SSN9, YEAR4, ZIP5, check_param
from cardlake.operators.maintenance import find_orphans
from cardlake.operators.ordering import number_rows, top_k
from cardlake.plans import cleaning
from cardlake.session import broadcast_if_bounded

TXN6 = ["TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE"]


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("TIMEID").desc_nulls_last(), F.col("TRANSACTION_ID").asc_nulls_last())


def zip5(c) -> F.Column:
    """A stored ZIP compared as five characters: a four-digit ZIP gets its lost leading zero back."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(text) == 4, F.concat(F.lit("0"), text)).otherwise(text)


def transactions_by_zip_month(txn: DataFrame, customers: DataFrame, zip_code: str, year, month) -> DataFrame:
    """One month's transactions of customers living in a ZIP, newest first."""
    zip_code = check_param(zip_code, ZIP5, "ZIP")
    month = check_param(month, MONTH2, "month")
    year = check_param(year, YEAR4, "year")
    residents = customers.where(zip5("CUST_ZIP") == zip_code).select(F.col("SSN").alias("CUST_SSN"))
    rows = txn.where(F.col("TIMEID").startswith(year + month)).join(residents, "CUST_SSN", "left_semi")
    return _newest_first(rows.select("TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE",
                                     "TRANSACTION_TYPE", "TRANSACTION_VALUE"))


def customer_details(customers: DataFrame, ssn) -> DataFrame:
    """All cleaned columns of one customer; no row when the SSN is unknown."""
    ssn = int(check_param(ssn, SSN9, "SSN"))
    return customers.where(F.col("SSN") == ssn)


def monthly_bills(txn: DataFrame, customers: DataFrame, year, month) -> DataFrame:
    """Every customer's spend in one month over all their cards, 0.00 when none, with a formatted bill."""
    month = check_param(month, MONTH2, "month")
    year = check_param(year, YEAR4, "year")
    spend = (txn.where(F.col("TIMEID").startswith(year + month) & F.col("CUST_SSN").isNotNull())
             .groupBy(F.col("CUST_SSN").alias("SSN")).agg(sum_cents("TRANSACTION_VALUE").alias("_total")))
    billed = customers.select("SSN").join(spend, "SSN", "left")
    total = F.coalesce(F.col("_total"), F.lit(0).cast(CENTS))
    return billed.select("SSN", total.alias("total"), format_money(total).alias("bill"))


def transactions_between(txn: DataFrame, ssn, start, end) -> DataFrame:
    """One customer's transactions between two day keys (inclusive, as text), newest first."""
    ssn = int(check_param(ssn, SSN9, "SSN"))
    start = check_param(start, DAY_KEY8, "start day")
    end = check_param(end, DAY_KEY8, "end day")
    rows = txn.where((F.col("CUST_SSN") == ssn) & F.col("TIMEID").between(start, end))
    return _newest_first(rows.select(*TXN6))


def transaction_counts_by_type(txn: DataFrame) -> DataFrame:
    """Transactions per type, types compared exactly."""
    return txn.groupBy("TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("transactions"))


def top_states_by_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    """The k states with the most customers; ties by state name, null last."""
    counts = customers.groupBy("CUST_STATE").agg(F.count(F.lit(1)).alias("customers"))
    best = top_k(counts, [F.col("customers").desc(), F.col("CUST_STATE").asc_nulls_last()], k)
    return best.select("rank", "CUST_STATE", "customers")


def top_customers_by_spend(txn: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k full names with the largest total spend; namesakes merge into one name."""
    per_ssn = (txn.where(F.col("CUST_SSN").isNotNull())
               .groupBy(F.col("CUST_SSN").alias("SSN")).agg(sum_cents("TRANSACTION_VALUE").alias("_spend")))
    names = customers.select("SSN", full_name("FIRST_NAME", "LAST_NAME").alias("full_name"))
    per_name = (per_ssn.join(names, "SSN")
                .groupBy("full_name").agg(F.sum("_spend").cast(CENTS).alias("total_spend")))
    best = top_k(per_name, [F.col("total_spend").desc_nulls_last(), F.col("full_name").asc_nulls_last()], k)
    return best.select("rank", "full_name", "total_spend")


def branch_transaction_totals(txn: DataFrame, branches: DataFrame) -> DataFrame:
    """Every branch with its transaction count and value, zero when it has none."""
    per_code = (txn.where(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE")
                .agg(F.count(F.lit(1)).alias("_n"), sum_cents("TRANSACTION_VALUE").alias("_v")))
    joined = branches.select("BRANCH_CODE", "BRANCH_NAME", "BRANCH_STATE").join(per_code, "BRANCH_CODE", "left")
    return joined.select("BRANCH_CODE", "BRANCH_NAME", "BRANCH_STATE",
                         F.coalesce("_n", F.lit(0)).cast("bigint").alias("transactions"),
                         F.coalesce("_v", F.lit(0).cast(CENTS)).alias("total_value"))


def transactions_with_branch(txn: DataFrame, branches: DataFrame) -> DataFrame:
    """Each transaction with its branch name and state (null when the branch is unknown)."""
    dim = broadcast_if_bounded(branches.select("BRANCH_CODE", "BRANCH_NAME", "BRANCH_STATE"))
    return txn.join(dim, "BRANCH_CODE", "left").select(
        "TRANSACTION_ID", "BRANCH_CODE", "TIMEID", "TRANSACTION_VALUE", "BRANCH_NAME", "BRANCH_STATE")


def reindex_branches(txn_codes: DataFrame, branches: DataFrame) -> DataFrame:
    """Branch details for exactly the codes transactions name; nulls where no branch has the code."""
    labels = txn_codes.select("BRANCH_CODE").where(F.col("BRANCH_CODE").isNotNull()).distinct()
    dim = broadcast_if_bounded(branches.select("BRANCH_CODE", "BRANCH_NAME", "BRANCH_CITY", "BRANCH_STATE"))
    return labels.join(dim, "BRANCH_CODE", "left")


def find_transaction_orphans(txn: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions whose customer or branch key has no parent row, one row per broken key.

    ``txn`` may hold re-sent rows: only the few transactions picked out are freed of copies.
    """
    txn = txn.select("TRANSACTION_ID", "CUST_SSN", "BRANCH_CODE")

    def orphans(key: str, parent: DataFrame, parent_key: str, fk: str) -> DataFrame:
        return (find_orphans(txn, parent, key, parent_key).distinct()
                .select("TRANSACTION_ID", F.lit(fk).alias("fk"), F.col(key).alias("missing_key")))

    return (orphans("CUST_SSN", customers, "SSN", "customer")
            .unionByName(orphans("BRANCH_CODE", branches, "BRANCH_CODE", "branch")))


def customers_without_transactions(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose SSN appears on no transaction."""
    active = txn.select(F.col("CUST_SSN").alias("SSN")).where(F.col("SSN").isNotNull()).distinct()
    return customers.join(active, "SSN", "left_anti").select("SSN", "FIRST_NAME", "LAST_NAME", "CUST_STATE")


def cards_not_on_file(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose card is not the customer's card on file, with the card's owner if known.

    The check runs on distinct (SSN, card) pairs, so a heavy card holder costs
    one pair, not one row per transaction; only flagged pairs meet the
    transactions again.
    """
    pairs = txn.where(F.col("CUST_CC_NO").isNotNull()).select("CUST_SSN", "CUST_CC_NO").distinct()
    on_file = customers.select(F.col("SSN").alias("CUST_SSN"), F.col("Credit_card_no").alias("_on_file"),
                               F.lit(True).alias("_known"))
    checked = pairs.join(on_file, "CUST_SSN", "left")
    flagged = checked.where(F.col("_known").isNull() | ~F.coalesce(F.col("_on_file") == F.col("CUST_CC_NO"),
                                                                  F.lit(False)))
    flagged = flagged.select("CUST_SSN", "CUST_CC_NO",
                             F.when(F.col("_known").isNull(), "no_customer").otherwise("other_card").alias("reason"))
    owners = (customers.where(F.col("Credit_card_no").isNotNull())
              .groupBy(F.col("Credit_card_no").alias("CUST_CC_NO")).agg(F.min("SSN").alias("owner_ssn")))
    flagged = flagged.join(owners, "CUST_CC_NO", "left")
    rows = txn.where(F.col("CUST_CC_NO").isNotNull()).alias("t").join(
        flagged.alias("f"),
        F.col("t.CUST_SSN").eqNullSafe(F.col("f.CUST_SSN")) & (F.col("t.CUST_CC_NO") == F.col("f.CUST_CC_NO")))
    return rows.select("t.TRANSACTION_ID", "t.CUST_SSN", "t.CUST_CC_NO", "f.reason", "f.owner_ssn")


def branch_monthly_revenue(txn: DataFrame, branches: DataFrame) -> DataFrame:
    """Transactions and value per branch state and month (unmatched branch codes drop out)."""
    per_code = (txn.where(F.col("BRANCH_CODE").isNotNull())
                .groupBy("BRANCH_CODE", month_key("TIMEID").alias("month"))
                .agg(F.count(F.lit(1)).alias("_n"), sum_cents("TRANSACTION_VALUE").alias("_v")))
    dim = broadcast_if_bounded(branches.select("BRANCH_CODE", "BRANCH_STATE"))
    return (per_code.join(dim, "BRANCH_CODE").groupBy("BRANCH_STATE", "month")
            .agg(F.sum("_n").alias("transactions"), F.sum("_v").cast(CENTS).alias("total_value")))


def _per_customer_month(txn: DataFrame) -> DataFrame:
    return (txn.where(F.col("CUST_SSN").isNotNull())
            .groupBy(F.col("CUST_SSN").alias("SSN"), month_key("TIMEID").alias("month"))
            .agg(F.count(F.lit(1)).alias("_n"), sum_cents("TRANSACTION_VALUE").alias("_v")))


def spend_by_state_month(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend per customer home state and month, with the number of active customers."""
    joined = _per_customer_month(txn).join(customers.select("SSN", "CUST_STATE"), "SSN")
    return joined.groupBy("CUST_STATE", "month").agg(
        F.sum("_n").alias("transactions"), F.count(F.lit(1)).alias("customers"),
        F.sum("_v").cast(CENTS).alias("total_value"))


def customer_monthly_statements(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Statement lines per customer and active month, agreeing with ``monthly_bills`` for that month."""
    joined = _per_customer_month(txn).join(customers.select("SSN"), "SSN")
    total = F.coalesce(F.col("_v"), F.lit(0).cast(CENTS))
    return joined.select("SSN", "month", F.col("_n").alias("transactions"), total.alias("total"),
                         format_money(total).alias("bill"))


def customer_spend_profile(txn: DataFrame) -> DataFrame:
    """Per transacting SSN: counts, activity span, distinct types and cards, and total spend.

    Two distinct counts copy every row they read three times, so they run over one row per type and card.
    """
    used = (txn.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN", "TRANSACTION_TYPE", "CUST_CC_NO").agg(
        F.count(F.lit(1)).alias("n"), F.min("TIMEID").alias("first"), F.max("TIMEID").alias("last"),
        sum_cents("TRANSACTION_VALUE").alias("value")))
    return used.groupBy("CUST_SSN").agg(
        F.sum("n").alias("transactions"), F.min("first").alias("first_day"), F.max("last").alias("last_day"),
        F.count_distinct("TRANSACTION_TYPE").alias("types"), F.count_distinct("CUST_CC_NO").alias("cards"),
        sum_cents("value").alias("total_value"))


def type_share_by_state(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each transaction type among the transactions of each state's customers."""
    per_ssn = (txn.where(F.col("CUST_SSN").isNotNull())
               .groupBy(F.col("CUST_SSN").alias("SSN"), "TRANSACTION_TYPE").agg(F.count(F.lit(1)).alias("_n")))
    counts = (per_ssn.join(customers.select("SSN", "CUST_STATE"), "SSN")
              .groupBy("CUST_STATE", "TRANSACTION_TYPE").agg(F.sum("_n").alias("transactions")))
    state_total = F.sum("transactions").over(Window.partitionBy("CUST_STATE"))
    return counts.withColumn("share", F.col("transactions") / state_total)


def approx_distinct_cards_by_branch(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per branch (relative standard deviation ``rsd``)."""
    return (txn.where(F.col("BRANCH_CODE").isNotNull()).groupBy("BRANCH_CODE")
            .agg(F.approx_count_distinct("CUST_CC_NO", rsd).cast("double").alias("approx_cards")))


def approx_value_quantiles_by_type(txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of transaction value per type (rank error about 1/accuracy)."""
    q = F.percentile_approx("TRANSACTION_VALUE", [0.5, 0.9, 0.99], accuracy)
    return (txn.where(F.col("TRANSACTION_VALUE").isNotNull()).groupBy("TRANSACTION_TYPE").agg(q.alias("_q"))
            .select("TRANSACTION_TYPE", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def number_transactions(txn: DataFrame, skip: int = 0) -> DataFrame:
    """Transactions numbered 1, 2, 3, ... by day key then id, without gaps."""
    return number_rows(txn.select("TRANSACTION_ID", "TIMEID"), ["TIMEID", "TRANSACTION_ID"], skip=skip)


def branch_zip_defaults(branches: DataFrame, default: str = "999999") -> DataFrame:
    """Branch ZIPs as five-character text; a missing ZIP takes the table default."""
    return branches.select("BRANCH_CODE", F.coalesce(zero_pad("BRANCH_ZIP", 5), F.lit(default)).alias("BRANCH_ZIP"))



def monthly_spend_change(txn: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer and active month: the month's spend, the previous active month's, and the change.

    Transactions are summed per (SSN, month) first, so the window per SSN only
    sees one row per active month, however many transactions a card holder has.
    """
    monthly = _per_customer_month(txn).join(customers.select("SSN"), "SSN")
    total = F.coalesce(F.col("_v"), F.lit(0).cast(CENTS))
    w = Window.partitionBy("SSN").orderBy("month")
    out = monthly.select("SSN", "month", total.alias("total"))
    return out.select("SSN", "month", "total", F.lag("month").over(w).alias("previous_month"),
                      F.lag("total").over(w).alias("previous_total")).withColumn(
        "change", (F.col("total") - F.col("previous_total")).cast(CENTS))


def refund_summary(txn: DataFrame) -> DataFrame:
    """Per SSN with at least one refund (negative value): refund count, refunded amount, share of spend."""
    refund = F.col("TRANSACTION_VALUE") < 0
    spend = F.col("TRANSACTION_VALUE") > 0
    per_ssn = txn.where(F.col("CUST_SSN").isNotNull()).groupBy("CUST_SSN").agg(
        F.count_if(refund).alias("refunds"),
        (-sum_cents(F.when(refund, F.col("TRANSACTION_VALUE")))).cast(CENTS).alias("refund_total"),
        sum_cents(F.when(spend, F.col("TRANSACTION_VALUE"))).alias("_spend"),
        F.max(F.when(refund, F.col("TIMEID"))).alias("last_refund_day"))
    return per_ssn.where(F.col("refunds") > 0).select(
        "CUST_SSN", "refunds", "refund_total", "last_refund_day",
        (F.col("refund_total") / F.col("_spend")).cast("double").alias("share_of_spend"))


def large_transactions(txn: DataFrame, customers: DataFrame, threshold: float = 1000.0) -> DataFrame:
    """Transactions above ``threshold`` dollars with the customer's full name (null when unknown)."""
    large = txn.where(F.col("TRANSACTION_VALUE") > threshold)
    names = customers.select(F.col("SSN").alias("CUST_SSN"), full_name("FIRST_NAME", "LAST_NAME").alias("full_name"))
    return large.join(names, "CUST_SSN", "left").select(
        "TRANSACTION_ID", "CUST_SSN", "full_name", "TIMEID", "TRANSACTION_VALUE")


def card_velocity_alerts(txn: DataFrame, min_transactions: int = 5) -> DataFrame:
    """Cards used more than ``min_transactions`` times on one day, with that day's count and value.

    One aggregate per (card, day); partial aggregation keeps a heavily used
    card to one row per partition before the shuffle.
    """
    per_day = (txn.where(F.col("CUST_CC_NO").isNotNull()).groupBy("CUST_CC_NO", "TIMEID")
               .agg(F.count(F.lit(1)).alias("transactions"), sum_cents("TRANSACTION_VALUE").alias("total_value")))
    return per_day.where(F.col("transactions") > min_transactions)


# Reference SQL (DuckDB) stating what each report returns; tests compare the Spark plans with it.
_CTES = f"""WITH clean_customers AS ({cleaning.CLEAN_CUSTOMERS_SQL}),
clean_transactions AS ({cleaning.CLEAN_TRANSACTIONS_SQL})"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""{_CTES},
per_name AS (
  SELECT c.FIRST_NAME || ' ' || c.LAST_NAME AS full_name,
         CAST(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_spend
  FROM clean_transactions t JOIN clean_customers c ON t.CUST_SSN = c.SSN
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC NULLS LAST, full_name ASC NULLS LAST) AS INTEGER) AS rank,
       full_name, total_spend
FROM per_name ORDER BY total_spend DESC NULLS LAST, full_name ASC NULLS LAST LIMIT 10"""
_MONEY = "CAST(sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) AS DECIMAL(18,2))"
TRANSACTIONS_BY_ZIP_MONTH_SQL = f"""{_CTES}
SELECT * FROM clean_transactions
WHERE TIMEID LIKE '201803%' AND CUST_SSN IN (
  SELECT SSN FROM clean_customers
  WHERE (CASE WHEN length(CUST_ZIP) = 4 THEN '0' || CUST_ZIP ELSE CUST_ZIP END) = '10001')
ORDER BY TIMEID DESC, TRANSACTION_ID"""
CUSTOMER_DETAILS_SQL = f"{_CTES} SELECT * FROM clean_customers WHERE SSN = 100000007"
MONTHLY_BILLS_SQL = f"""{_CTES},
s AS (SELECT CUST_SSN, {_MONEY} AS total FROM clean_transactions WHERE TIMEID LIKE '201803%' GROUP BY 1)
SELECT c.SSN, coalesce(s.total, 0)::DECIMAL(18,2) AS total, '$' || CAST(coalesce(s.total, 0)::DECIMAL(18,2) AS VARCHAR) AS bill
FROM clean_customers c LEFT JOIN s ON s.CUST_SSN = c.SSN"""
TRANSACTIONS_BETWEEN_SQL = f"""{_CTES}
SELECT TRANSACTION_ID, CUST_CC_NO, TIMEID, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE FROM clean_transactions
WHERE CUST_SSN = 100000007 AND TIMEID BETWEEN '20180301' AND '20180331' ORDER BY TIMEID DESC, TRANSACTION_ID"""
TRANSACTION_COUNTS_BY_TYPE_SQL = f"{_CTES} SELECT TRANSACTION_TYPE, count(*) AS transactions FROM clean_transactions GROUP BY 1"
TOP_STATES_BY_CUSTOMERS_SQL = f"""{_CTES},
c AS (SELECT CUST_STATE, count(*) AS customers FROM clean_customers GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY customers DESC, CUST_STATE ASC NULLS LAST) AS INTEGER) AS rank, CUST_STATE, customers
FROM c ORDER BY customers DESC, CUST_STATE ASC NULLS LAST LIMIT 10"""
BRANCH_TRANSACTION_TOTALS_SQL = f"""{_CTES},
t AS (SELECT BRANCH_CODE, count(*) AS n, {_MONEY} AS v FROM clean_transactions GROUP BY 1)
SELECT b.BRANCH_CODE, b.BRANCH_NAME, b.BRANCH_STATE, coalesce(t.n, 0) AS transactions,
       coalesce(t.v, 0)::DECIMAL(18,2) AS total_value
FROM branch_raw b LEFT JOIN t ON t.BRANCH_CODE = b.BRANCH_CODE"""
TRANSACTIONS_WITH_BRANCH_SQL = f"""{_CTES}
SELECT t.TRANSACTION_ID, t.BRANCH_CODE, t.TIMEID, t.TRANSACTION_VALUE, b.BRANCH_NAME, b.BRANCH_STATE
FROM clean_transactions t LEFT JOIN branch_raw b ON b.BRANCH_CODE = t.BRANCH_CODE"""
REINDEX_BRANCHES_SQL = """
SELECT l.BRANCH_CODE, b.BRANCH_NAME, b.BRANCH_CITY, b.BRANCH_STATE
FROM (SELECT DISTINCT BRANCH_CODE FROM card_txn_raw WHERE BRANCH_CODE IS NOT NULL) l
LEFT JOIN branch_raw b ON b.BRANCH_CODE = l.BRANCH_CODE"""
FIND_TRANSACTION_ORPHANS_SQL = f"""{_CTES}
SELECT TRANSACTION_ID, 'customer' AS fk, CUST_SSN AS missing_key FROM clean_transactions
WHERE CUST_SSN IS NOT NULL AND CUST_SSN NOT IN (SELECT SSN FROM clean_customers)
UNION ALL
SELECT TRANSACTION_ID, 'branch', BRANCH_CODE FROM clean_transactions
WHERE BRANCH_CODE IS NOT NULL AND BRANCH_CODE NOT IN (SELECT BRANCH_CODE FROM branch_raw)"""
CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = f"""{_CTES}
SELECT SSN, FIRST_NAME, LAST_NAME, CUST_STATE FROM clean_customers c
WHERE NOT EXISTS (SELECT 1 FROM clean_transactions t WHERE t.CUST_SSN = c.SSN)"""
CARDS_NOT_ON_FILE_SQL = f"""{_CTES},
owners AS (SELECT Credit_card_no, min(SSN) AS owner_ssn FROM clean_customers WHERE Credit_card_no IS NOT NULL GROUP BY 1)
SELECT t.TRANSACTION_ID, t.CUST_SSN, t.CUST_CC_NO,
       CASE WHEN c.SSN IS NULL THEN 'no_customer' ELSE 'other_card' END AS reason, o.owner_ssn
FROM clean_transactions t LEFT JOIN clean_customers c ON c.SSN = t.CUST_SSN
LEFT JOIN owners o ON o.Credit_card_no = t.CUST_CC_NO
WHERE t.CUST_CC_NO IS NOT NULL AND (c.SSN IS NULL OR c.Credit_card_no IS DISTINCT FROM t.CUST_CC_NO)"""
BRANCH_MONTHLY_REVENUE_SQL = f"""{_CTES}
SELECT b.BRANCH_STATE, substr(t.TIMEID, 1, 6) AS month, count(*) AS transactions,
       CAST(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value
FROM clean_transactions t JOIN branch_raw b ON b.BRANCH_CODE = t.BRANCH_CODE GROUP BY 1, 2"""
SPEND_BY_STATE_MONTH_SQL = f"""{_CTES}
SELECT c.CUST_STATE, substr(t.TIMEID, 1, 6) AS month, count(*) AS transactions, count(DISTINCT c.SSN) AS customers,
       CAST(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value
FROM clean_transactions t JOIN clean_customers c ON c.SSN = t.CUST_SSN GROUP BY 1, 2"""
CUSTOMER_MONTHLY_STATEMENTS_SQL = f"""{_CTES},
s AS (SELECT c.SSN, substr(t.TIMEID, 1, 6) AS month, count(*) AS transactions,
             coalesce(CAST(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS total
      FROM clean_transactions t JOIN clean_customers c ON c.SSN = t.CUST_SSN GROUP BY 1, 2)
SELECT SSN, month, transactions, total, '$' || CAST(total AS VARCHAR) AS bill FROM s"""
CUSTOMER_SPEND_PROFILE_SQL = f"""{_CTES}
SELECT CUST_SSN, count(*) AS transactions, min(TIMEID) AS first_day, max(TIMEID) AS last_day,
       count(DISTINCT TRANSACTION_TYPE) AS types, count(DISTINCT CUST_CC_NO) AS cards, {_MONEY} AS total_value
FROM clean_transactions WHERE CUST_SSN IS NOT NULL GROUP BY 1"""
TYPE_SHARE_BY_STATE_SQL = f"""{_CTES},
n AS (SELECT c.CUST_STATE, t.TRANSACTION_TYPE, count(*) AS transactions
      FROM clean_transactions t JOIN clean_customers c ON c.SSN = t.CUST_SSN GROUP BY 1, 2)
SELECT CUST_STATE, TRANSACTION_TYPE, transactions,
       transactions / sum(transactions) OVER (PARTITION BY CUST_STATE) AS share FROM n"""
NUMBER_TRANSACTIONS_SQL = f"""{_CTES}
SELECT TRANSACTION_ID, TIMEID, row_number() OVER (ORDER BY TIMEID, TRANSACTION_ID) AS row_number FROM clean_transactions"""
BRANCH_ZIP_DEFAULTS_SQL = """
SELECT BRANCH_CODE, CASE WHEN BRANCH_ZIP IS NULL THEN '999999'
       WHEN length(CAST(BRANCH_ZIP AS VARCHAR)) >= 5 THEN CAST(BRANCH_ZIP AS VARCHAR)
       ELSE lpad(CAST(BRANCH_ZIP AS VARCHAR), 5, '0') END AS BRANCH_ZIP FROM branch_raw"""
MONTHLY_SPEND_CHANGE_SQL = f"""{_CTES},
m AS (SELECT c.SSN, substr(t.TIMEID, 1, 6) AS month,
             coalesce(CAST(sum(CAST(t.TRANSACTION_VALUE AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0)::DECIMAL(18,2) AS total
      FROM clean_transactions t JOIN clean_customers c ON c.SSN = t.CUST_SSN GROUP BY 1, 2)
SELECT SSN, month, total, lag(month) OVER w AS previous_month, lag(total) OVER w AS previous_total,
       CAST(total - lag(total) OVER w AS DECIMAL(18,2)) AS change
FROM m WINDOW w AS (PARTITION BY SSN ORDER BY month)"""
REFUND_SUMMARY_SQL = f"""{_CTES},
r AS (SELECT CUST_SSN, count(*) FILTER (WHERE TRANSACTION_VALUE < 0) AS refunds,
             CAST(-sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) FILTER (WHERE TRANSACTION_VALUE < 0) AS DECIMAL(18,2)) AS refund_total,
             sum(CAST(TRANSACTION_VALUE AS DECIMAL(18,2))) FILTER (WHERE TRANSACTION_VALUE > 0) AS spend,
             max(TIMEID) FILTER (WHERE TRANSACTION_VALUE < 0) AS last_refund_day
      FROM clean_transactions WHERE CUST_SSN IS NOT NULL GROUP BY 1)
SELECT CUST_SSN, refunds, refund_total, last_refund_day, CAST(refund_total / spend AS DOUBLE) AS share_of_spend
FROM r WHERE refunds > 0"""
LARGE_TRANSACTIONS_SQL = f"""{_CTES}
SELECT t.TRANSACTION_ID, t.CUST_SSN, c.FIRST_NAME || ' ' || c.LAST_NAME AS full_name, t.TIMEID, t.TRANSACTION_VALUE
FROM clean_transactions t LEFT JOIN clean_customers c ON c.SSN = t.CUST_SSN WHERE t.TRANSACTION_VALUE > 1000"""
CARD_VELOCITY_ALERTS_SQL = f"""{_CTES}
SELECT CUST_CC_NO, TIMEID, count(*) AS transactions, {_MONEY} AS total_value
FROM clean_transactions WHERE CUST_CC_NO IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 5"""
