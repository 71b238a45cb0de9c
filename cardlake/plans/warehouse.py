"""Warehouse upkeep: constraint checks before a load, the light load, and keyed customer edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.text import parse_instant, strip_ws, zero_pad
from cardlake.operators.maintenance import check_constraints, latest_edits, set_fields
from cardlake.operators.relational import fill_nulls, rename_columns
from cardlake.plans import cleaning as cleaning_sql
from cardlake.plans.cleaning import CUSTOMER_COLUMNS, customer_layout, transaction_layout

# Fields a change request may set, and the cleaned column each one sets. The SSN never changes.
EDITABLE_FIELDS = {
    "FIRST_NAME": "FIRST_NAME", "MIDDLE_NAME": "MIDDLE_NAME", "LAST_NAME": "LAST_NAME",
    "CREDIT_CARD_NO": "Credit_card_no", "FULL_STREET_ADDRESS": "FULL_STREET_ADDRESS", "CUST_CITY": "CUST_CITY",
    "CUST_STATE": "CUST_STATE", "CUST_COUNTRY": "CUST_COUNTRY", "CUST_ZIP": "CUST_ZIP", "CUST_PHONE": "CUST_PHONE",
    "CUST_EMAIL": "CUST_EMAIL", "LAST_UPDATED": "LAST_UPDATED",
}

# Warehouse rules: key, required columns and maximum text lengths per table.
CUSTOMER_RULES = dict(
    key="SSN",
    not_null=["FIRST_NAME", "LAST_NAME", "Credit_card_no", "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE",
              "CUST_COUNTRY", "CUST_ZIP"],
    max_length={"FIRST_NAME": 50, "MIDDLE_NAME": 50, "LAST_NAME": 50, "Credit_card_no": 16,
                "FULL_STREET_ADDRESS": 100, "CUST_CITY": 50, "CUST_STATE": 2, "CUST_COUNTRY": 50, "CUST_ZIP": 10,
                "CUST_PHONE": 15, "CUST_EMAIL": 100, "LAST_UPDATED": 50},
)
BRANCH_RULES = dict(
    key="BRANCH_CODE",
    not_null=["BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE"],
    max_length={"BRANCH_NAME": 100, "BRANCH_STREET": 100, "BRANCH_CITY": 50, "BRANCH_STATE": 2, "BRANCH_ZIP": 10,
                "BRANCH_PHONE": 15, "LAST_UPDATED": 50},
)
TRANSACTION_RULES = dict(
    key="TRANSACTION_ID",
    not_null=["TRANSACTION_ID", "CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
              "TRANSACTION_VALUE"],
    max_length={"CUST_CC_NO": 16, "TIMEID": 8, "TRANSACTION_TYPE": 50},
)


def branch_rows(branch_raw: DataFrame) -> DataFrame:
    """Branch rows as the warehouse stores them: the ZIP as text."""
    return branch_raw.withColumn("BRANCH_ZIP", F.col("BRANCH_ZIP").cast("string"))


def check_warehouse_constraints(cust_raw: DataFrame, branch_raw: DataFrame, txn_raw: DataFrame) -> DataFrame:
    """Violations of the warehouse rules by every row that a load would write, repeats included."""
    return (check_constraints(customer_layout(cust_raw), "customer", **CUSTOMER_RULES)
            .unionByName(check_constraints(branch_rows(branch_raw), "branch", **BRANCH_RULES))
            .unionByName(check_constraints(transaction_layout(txn_raw), "transaction", **TRANSACTION_RULES)))


def broken_columns(df: DataFrame, rules: dict) -> DataFrame:
    """``df`` with ``broken``: the columns of each row that are null or too long against the rules, in column order."""
    def breaks(column: str) -> F.Column:
        missing = F.col(column).isNull() if column in rules["not_null"] else F.lit(False)
        limit = rules["max_length"].get(column)
        return missing if limit is None else missing | F.coalesce(F.length(column) > limit, F.lit(False))

    return df.withColumn("broken", F.array_compact(F.array(*(F.when(breaks(c), F.lit(c)) for c in df.columns))))


def declared_rows(cust_raw: DataFrame, branch_raw: DataFrame, txn_raw: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """The cleaned rows for each declared table, with the columns that break a rule, and the table's key."""
    branches = branch_raw.withColumn("BRANCH_ZIP", F.coalesce(zero_pad("BRANCH_ZIP", 5), F.lit("999999")))
    return {"customer": (broken_columns(cleaning_sql.clean_customers(cust_raw), CUSTOMER_RULES), "SSN"),
            "branch": (broken_columns(branches.select(*cleaning_sql.BRANCH_COLUMNS), BRANCH_RULES), "BRANCH_CODE"),
            "transaction": (broken_columns(cleaning_sql.clean_transactions(txn_raw), TRANSACTION_RULES), "TRANSACTION_ID")}


class ConstraintViolation(RuntimeError):
    """Raised when a load is blocked because a warehouse rule is broken."""


def require_no_violations(report: DataFrame) -> None:
    """Block a load: raise when any rule has a violation (one small aggregate over the report)."""
    bad = report.where(F.col("violations") > 0)
    found = bad.collect()
    if found:
        listed = ", ".join(f"{r.table_name}.{r.column_name} {r.rule}: {r.violations}" for r in found)
        raise ConstraintViolation(f"load blocked by warehouse rule violations: {listed}")


def load_warehouse_tables(cust_raw: DataFrame, branch_raw: DataFrame, txn_raw: DataFrame) -> dict[str, DataFrame]:
    """The light load: every row kept, SSN renamed, two null columns filled."""
    customer = fill_nulls(rename_columns(cust_raw, {"SSN": "CUST_SSN"}), {"MIDDLE_NAME": ""})
    branch = fill_nulls(branch_raw, {"BRANCH_PHONE": "Unknown"})
    return {"customer": customer, "branch": branch, "credit_card": txn_raw}


def applicable_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits to a known SSN and an editable field, de-duplicated, with the new value stripped."""
    valid = (edits.distinct().where(F.col("FIELD").isin(list(EDITABLE_FIELDS)))
             .join(customers.select("SSN"), "SSN", "left_semi"))
    return valid.select("EDIT_ID", "SSN", "FIELD", strip_ws("NEW_VALUE").alias("value"), "REQUESTED_AT")


def apply_customer_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """The next customer table: per SSN and field, the latest request (then the larger EDIT_ID) wins.

    Returns the 13 customer columns plus ``matched`` and ``changed`` flags per row.
    """
    winners = latest_edits(applicable_edits(customers, edits), "SSN", "FIELD", ["REQUESTED_AT", "EDIT_ID"])
    return set_fields(customers, "SSN", winners, EDITABLE_FIELDS)


def customer_history(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each customer row, with the time from which and until which it held.

    Version 1 is the unedited row. Each request time adds a version that holds all
    edits up to then; a request without a time counts as the earliest. Edits are
    first reduced to one row per customer and time, so a customer that is edited
    very often costs no more rows than it has versions.
    """
    def edit(field: str) -> F.Column:
        return F.max(F.when(F.col("FIELD") == field, F.struct("EDIT_ID", "value")))

    steps = applicable_edits(customers, edits).groupBy("SSN", "REQUESTED_AT").agg(
        *(edit(field).alias(column) for field, column in EDITABLE_FIELDS.items())).withColumn("step", F.lit(1))
    first = customers.select(
        "SSN", F.lit(None).cast(dict(edits.dtypes)["REQUESTED_AT"]).alias("REQUESTED_AT"),
        *(F.struct(F.lit(None).cast("bigint").alias("EDIT_ID"), F.col(c).alias("value")).alias(c)
          for c in EDITABLE_FIELDS.values()), F.lit(0).alias("step"))
    in_time = Window.partitionBy("SSN").orderBy("step", F.col("REQUESTED_AT").asc_nulls_first())
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return first.unionByName(steps).select(
        "SSN", F.row_number().over(in_time).alias("version"), F.col("REQUESTED_AT").alias("valid_from"),
        F.lead("REQUESTED_AT").over(in_time).alias("valid_to"),
        *(F.last(c, ignorenulls=True).over(so_far)["value"].alias(c) for c in CUSTOMER_COLUMNS[1:]))


def duplicate_customer_records(cust_raw: DataFrame) -> DataFrame:
    """SSNs sent more than once, with how many distinct versions and the latest update instant.

    Distinct versions come from one aggregate over all 14 columns (nulls equal),
    then a second by SSN, so no row group is ever held in one task.
    """
    versions = cust_raw.groupBy(*cust_raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("SSN")
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("versions"),
                 F.max(parse_instant("LAST_UPDATED")).alias("latest_update"))
            .where(F.col("row_count") > 1))




# Reference SQL (DuckDB).
DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT SSN, count(*) AS row_count, count(DISTINCT (FIRST_NAME, MIDDLE_NAME, LAST_NAME, CREDIT_CARD_NO, APT_NO,
       STREET_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_PHONE, CUST_EMAIL, LAST_UPDATED)) AS versions,
       timezone('UTC', max(try_cast(LAST_UPDATED AS TIMESTAMPTZ))) AS latest_update
FROM cust_raw GROUP BY SSN HAVING count(*) > 1"""


def _constraint_sql(table: str, source: str, rules: dict) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, CAST(NULL AS INTEGER) AS max_length, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM ({source})" for c in rules["not_null"]]
    parts += [f"SELECT '{table}', '{c}', 'max_length', {n}, count(*) FILTER (WHERE length({c}) > {n}) FROM ({source})"
              for c, n in rules["max_length"].items()]
    key = rules["key"]
    parts.append(f"SELECT '{table}', '{key}', 'primary_key', CAST(NULL AS INTEGER), "
                 f"coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) "
                 f"FROM (SELECT {key} AS k, count(*) AS n FROM ({source}) GROUP BY 1)")
    return " UNION ALL ".join(parts)


_CUSTOMER_ROWS_SQL = cleaning_sql.CUSTOMER_LAYOUT_SQL.replace("$source", "cust_raw")
_TRANSACTION_ROWS_SQL = cleaning_sql.CLEAN_TRANSACTIONS_SQL.replace("SELECT DISTINCT", "SELECT", 1)
_BRANCH_ROWS_SQL = ("SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE, "
                    "CAST(BRANCH_ZIP AS VARCHAR) AS BRANCH_ZIP, BRANCH_PHONE, LAST_UPDATED FROM branch_raw")
CHECK_WAREHOUSE_CONSTRAINTS_SQL = " UNION ALL ".join([
    _constraint_sql("customer", _CUSTOMER_ROWS_SQL, CUSTOMER_RULES),
    _constraint_sql("branch", _BRANCH_ROWS_SQL, BRANCH_RULES),
    _constraint_sql("transaction", _TRANSACTION_ROWS_SQL, TRANSACTION_RULES)])

_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
APPLY_CUSTOMER_EDITS_SQL = f"""WITH clean_customers AS ({cleaning_sql.CLEAN_CUSTOMERS_SQL}),
valid AS (SELECT DISTINCT EDIT_ID, SSN, FIELD, trim(NEW_VALUE, {_SPACE}) AS value, REQUESTED_AT FROM cust_edits
          WHERE FIELD IN ({", ".join(f"'{f}'" for f in EDITABLE_FIELDS)}) AND SSN IN (SELECT SSN FROM clean_customers)),
win AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY SSN, FIELD ORDER BY REQUESTED_AT DESC, EDIT_ID DESC) = 1),
p AS (SELECT SSN, {", ".join(f"bool_or(FIELD = '{f}') AS h_{c}, max(value) FILTER (WHERE FIELD = '{f}') AS v_{c}"
                             for f, c in EDITABLE_FIELDS.items())} FROM win GROUP BY SSN)
SELECT c.SSN, {", ".join(f"CASE WHEN p.h_{c} THEN p.v_{c} ELSE c.{c} END AS {c}" for c in CUSTOMER_COLUMNS[1:])}
FROM clean_customers c LEFT JOIN p ON p.SSN = c.SSN"""
LOAD_WAREHOUSE_SQL = """SELECT 'customer' AS table_name, count(*) AS row_count FROM cust_raw
UNION ALL SELECT 'branch', count(*) FROM branch_raw UNION ALL SELECT 'credit_card', count(*) FROM card_txn_raw"""
CLEAN_FEEDS_SQL = f"""SELECT 'customer' AS output, count(*) AS row_count FROM ({cleaning_sql.CLEAN_CUSTOMERS_SQL})
UNION ALL SELECT 'branch', count(*) FROM branch_raw
UNION ALL SELECT 'transaction', count(*) FROM ({cleaning_sql.CLEAN_TRANSACTIONS_SQL})"""
