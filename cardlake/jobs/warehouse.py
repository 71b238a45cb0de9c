"""Jobs that write: the cleaned tables and files, the warehouse load, the loans table, customer edits."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans import cleaning, warehouse
from cardlake.plans import loans as loan_plans
from cardlake.session import checkpointed, run_dir
from cardlake.sources import files
from cardlake.sources.catalog import ensure_tables
from cardlake.tables import Tables


def _row_counts(written: dict[str, DataFrame], label: str) -> DataFrame:
    """One row per written output with the number of rows it holds, counted from the files."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
             for name, df in written.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _written_table(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    out = out or run_dir(spark, name)
    files.write_table(df, out)
    return files.read_table(spark, out)


def clean_customers(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned customer table (Parquet) and return it as written."""
    return _written_table(spark, cleaning.clean_customers(Tables(spark, tables_dir).cust_raw), "customer", out)


def clean_branches(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned branch table and return it as written."""
    return _written_table(spark, cleaning.clean_branches(Tables(spark, tables_dir).branch_raw), "branch", out)


def clean_transactions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaned transaction table and return it as written."""
    return _written_table(spark, cleaning.clean_transactions(Tables(spark, tables_dir).card_txn_raw),
                          "transaction", out)


def clean_feeds(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole cleaning job: customers as JSON (nulls kept), branches and transactions as CSV.

    Each output replaces any earlier one at the same place. Returns one row per
    output with the number of rows written.
    """
    out = out or run_dir(spark, "clean_feeds")
    t = Tables(spark, tables_dir)
    outputs = [
        ("customer", cleaning.clean_customers(t.cust_raw), files.write_json),
        ("branch", cleaning.clean_branches(t.branch_raw), files.write_csv),
        ("transaction", cleaning.clean_transactions(t.card_txn_raw), files.write_csv),
    ]
    for name, df, write in outputs:
        write(df, os.path.join(out, name))
    written = read_cleaned_feeds(spark, out)
    return _row_counts(written, "output")


def read_cleaned_feeds(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Read back what ``clean_feeds`` wrote, with the declared schemas."""
    return {
        "customer": files.read_json_lines(spark, os.path.join(out, "customer"), cleaning.CUSTOMER_SCHEMA),
        "branch": files.read_csv(spark, os.path.join(out, "branch"), cleaning.BRANCH_SCHEMA, multi_line=True),
        "transaction": files.read_csv(spark, os.path.join(out, "transaction"), cleaning.TRANSACTION_SCHEMA,
                                      multi_line=True),
    }


def load_warehouse(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Overwrite the customer, branch and credit_card tables; a rerun replaces rather than appends."""
    out = out or run_dir(spark, "warehouse")
    t = Tables(spark, tables_dir)
    tables = warehouse.load_warehouse_tables(t.cust_raw, t.branch_raw, t.card_txn_raw)
    for name, df in tables.items():
        files.write_table(df, os.path.join(out, name))
    return _row_counts({name: files.read_table(spark, os.path.join(out, name)) for name in tables}, "table_name")


def load_loans_table(spark: SparkSession, records: DataFrame, status: int, target: str) -> DataFrame | None:
    """Replace the loans table at ``target`` with ``records`` only when the fetch status is 200.

    On any other status nothing is written and the previous table (if any) stays.
    Returns the table now at ``target``, or None when there is none.
    """
    if status == 200:
        files.write_table(loan_plans.loans_table(records), target)
    try:
        return files.read_table(spark, target)
    except Exception as err:  # no table has been written there yet
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def load_loans(spark: SparkSession, tables_dir: str, target: str | None = None, status: int = 200) -> DataFrame:
    """The loans table after loading ``loan_apps`` as a successful loan API response."""
    target = target or run_dir(spark, "loans")
    return load_loans_table(spark, Tables(spark, tables_dir).loan_apps, status, target)


def check_warehouse_constraints(spark: SparkSession, tables_dir: str, out: str | None = None,
                                load: bool = True) -> DataFrame:
    """Count rule violations; load the cleaned tables only when every count is zero.

    Returns the violation report. With any violation the load is blocked and
    nothing is written.
    """
    t = Tables(spark, tables_dir)
    report = warehouse.check_warehouse_constraints(t.cust_raw, t.branch_raw, t.card_txn_raw).cache()
    if load:
        try:
            warehouse.require_no_violations(report)
        except warehouse.ConstraintViolation:
            return report
        out = out or run_dir(spark, "checked_warehouse")
        files.write_table(cleaning.clean_customers(t.cust_raw), os.path.join(out, "customer"))
        files.write_table(warehouse.branch_rows(t.branch_raw), os.path.join(out, "branch"))
        files.write_table(cleaning.clean_transactions(t.card_txn_raw), os.path.join(out, "transaction"))
    return report


def apply_customer_edits(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the next customer table version and its matched/changed report; return the new table."""
    out = out or run_dir(spark, "customer_version")
    t = Tables(spark, tables_dir)
    nxt = warehouse.apply_customer_edits(cleaning.clean_customers(t.cust_raw), t.cust_edits)
    files.write_table(nxt, os.path.join(out, "table"))
    written = files.read_table(spark, os.path.join(out, "table"))
    report = written.agg(F.count_if("matched").alias("matched_rows"), F.count_if("changed").alias("changed_rows"))
    files.write_json(report, os.path.join(out, "report"))
    return written.select(*cleaning.CUSTOMER_COLUMNS)


def customer_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the customer table with all its past versions, for questions about what was known when."""
    t = Tables(spark, tables_dir)
    return _written_table(spark, warehouse.customer_history(cleaning.clean_customers(t.cust_raw), t.cust_edits),
                          "customer_history", out)


def load_declared_warehouse(spark: SparkSession, tables_dir: str, database: str | None = None, out: str | None = None
                            ) -> DataFrame:
    """Load the cleaned feeds into the declared tables; rows that break a rule go to a quarantine table.

    Creates the database and its tables unless they exist; a rerun replaces their
    rows. Without a name, the database is a new one. Returns where each row went:
    table_name, row_key, loaded and the columns that broke a rule.
    """
    out = out or run_dir(spark, "declared_warehouse")
    database = database or f"cardlake_{os.path.basename(out)}"
    t = Tables(spark, tables_dir)
    ensure_tables(spark, database, os.path.join(out, "tables"))
    placed = []
    for name, (rows, key) in warehouse.declared_rows(t.cust_raw, t.branch_raw, t.card_txn_raw).items():
        rows = checkpointed(rows)
        rows.where(F.size("broken") == 0).drop("broken").write.insertInto(f"`{database}`.`{name}`", overwrite=True)
        rejected = os.path.join(out, "quarantine", name)
        files.write_table(rows.where(F.size("broken") > 0), rejected)
        for source, broken in ((spark.table(f"`{database}`.`{name}`"), F.array().cast("array<string>")),
                               (files.read_table(spark, rejected), F.col("broken"))):
            placed.append(source.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"),
                                        (F.size(broken) == 0).alias("loaded"), broken.alias("broken")))
    return reduce(DataFrame.unionByName, placed)


def duplicate_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.duplicate_customer_records(Tables(spark, tables_dir).cust_raw)


LOAN_RECORDS_SCHEMA = ("array<struct<Application_ID: string, Gender: string, Married: string, Dependents: string, "
                       "Education: string, Self_Employed: string, Credit_History: bigint, Property_Area: string, "
                       "Income: string, Application_Status: string>>")


def load_loans_from_api(spark: SparkSession, url: str, target: str, fetcher=None) -> DataFrame | None:
    """Fetch the loan API once; replace the loans table only on status 200 with a JSON array as body."""
    from cardlake.sources.http import fetch_urls, urllib_fetch

    fetched = fetch_urls(spark.createDataFrame([(url,)], "url string"), fetcher or urllib_fetch).cache()
    is_list = F.schema_of_variant(F.try_parse_json("body")).startswith("ARRAY")
    status = fetched.select(F.when(is_list, F.col("status"))).first()[0]
    records = fetched.select(F.explode(F.from_json("body", LOAN_RECORDS_SCHEMA)).alias("r")).select("r.*")
    return load_loans_table(spark, records, status if status is not None else -1, target)
