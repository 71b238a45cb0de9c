"""Physical-plan checks: filters reach Parquet, scans read only what a report uses, no Python in reports."""

import re

import pytest

from cardlake.jobs import apis, banking, reports, warehouse
from tests.conftest import tables

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|PythonUDF|FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_month_filter_reaches_the_transaction_scan(spark):
    plan = plan_of(banking.monthly_bills(spark, tables("sf0.01")))
    scan = scans(plan, "card_txn_raw")[0]
    assert "PushedFilters: [" in scan and "EqualTo(YEAR,2018)" in scan and "EqualTo(MONTH,3)" in scan


def test_ssn_filters_reach_the_scans(spark):
    between = scans(plan_of(banking.transactions_between(spark, tables("sf0.01"))), "card_txn_raw")[0]
    assert "EqualTo(CUST_SSN,100000007)" in between
    details = scans(plan_of(banking.customer_details(spark, tables("sf0.01"))), "cust_raw")[0]
    assert "EqualTo(SSN,100000007)" in details


def test_scans_read_only_the_columns_a_report_uses(spark):
    scan = scans(plan_of(banking.transaction_counts_by_type(spark, tables("sf0.01"))), "card_txn_raw")[0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"TRANSACTION_ID", "TRANSACTION_TYPE"}


def test_dedupe_is_a_hash_aggregate_and_top_k_has_no_global_sort(spark):
    plan = plan_of(banking.top_customers_by_spend(spark, tables("sf0.01")))
    assert "TakeOrderedAndProject" in plan and "SortAggregate" not in plan
    assert not re.search(r"Sort \[[^\]]*\], true", plan)


@pytest.mark.parametrize("job", [
    banking.top_customers_by_spend, banking.cards_not_on_file, banking.number_transactions,
    banking.spend_by_state_month, reports.describe_product_sales, reports.volume_histogram,
    apis.read_counted_api, apis.read_api_until_last, reports.insert_users_ignore,
    warehouse.duplicate_customer_records,
])
def test_reports_stay_in_the_jvm(spark, job):
    assert not PYTHON_NODES.search(plan_of(job(spark, tables("sf0.01"))))


def test_copies_are_limited_before_the_shuffle(spark):
    # One made-up line repeated on a third of all rows must reach the shuffle once per partition.
    hot = '{"TRANSACTION_ID": 1, "YEAR": 2018, "MONTH": 1, "DAY": 1}'
    rows = [(f"landing/2018-01-0{1 + i % 5}/f{i % 7}.json", i, hot if i % 3 == 0 else f'{{"TRANSACTION_ID": {i + 10}}}')
            for i in range(900)]
    from cardlake.plans.feed import ingest_card_feed

    records, _ = ingest_card_feed(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    plan = plan_of(records)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    kept = records.where("TRANSACTION_ID = 1").collect()
    assert len(kept) == 1 and (kept[0].source_file, kept[0].source_line) == ("landing/2018-01-01/f0.json", 0)
    assert records.count() == 1 + 600


def test_customer_versions_are_limited_before_the_shuffle(spark):
    plan = plan_of(banking.top_states_by_customers(spark, tables("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
