"""Reports over small tables with the expected rows written out; all people and amounts are made up for the test."""

from decimal import Decimal

import pytest

from cardlake.plans import banking, loans

CUSTOMERS = [(100000001, "Ada", "Moss", "IL", "60001", "4000000000000001"), (100000002, "Ben", "Hill", "IL", "0601", "4000000000000002"),
             (100000003, "Ada", "Moss", "NY", "00601", "4000000000000003"), (100000004, None, "Reed", None, None, None)]
# TRANSACTION_ID, CUST_SSN, TIMEID, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE
TRANSACTIONS = [(1, 100000001, "20180301", 1, "Gas", 10.10), (2, 100000001, "20180331", 2, "Gas", 0.20), (3, 100000002, "20180315", 1, "gas", 5.0),
                (4, 100000003, "20180315", 9, "Bills", 7.5), (5, 100000003, "20180401", None, "Bills", 100.0), (6, None, "20180302", 1, None, 3.0),
                (7, 100000009, "20180302", 1, "Bills", None), (8, 100000002, "20180315", 1, "Gas", -1.25)]


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(CUSTOMERS, "SSN long, FIRST_NAME string, LAST_NAME string, CUST_STATE string, CUST_ZIP string, CREDIT_CARD_NO string")


@pytest.fixture(scope="module")
def txn(spark):
    return spark.createDataFrame(TRANSACTIONS, "TRANSACTION_ID long, CUST_SSN long, TIMEID string, BRANCH_CODE long, TRANSACTION_TYPE string, "
                                               "TRANSACTION_VALUE double").selectExpr("*", "'4000000000000001' CUST_CC_NO")


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame([(1, "North", "IL"), (2, "South", "NY"), (3, "Idle", None)],
                                 "BRANCH_CODE long, BRANCH_NAME string, BRANCH_STATE string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_transactions_of_a_zip_and_month_are_newest_first(txn, customers):
    found = rows(banking.transactions_by_zip_month(txn, customers, "00601", "2018", "03").select("TRANSACTION_ID", "TIMEID"))
    assert found == [(3, "20180315"), (4, "20180315"), (8, "20180315")]


def test_every_customer_gets_a_bill(txn, customers):
    found = {r.SSN % 10: r.total for r in banking.monthly_bills(txn, customers, "2018", "03").collect()}
    assert found == {1: Decimal("10.30"), 2: Decimal("3.75"), 3: Decimal("7.50"), 4: Decimal("0.00")}


def test_transactions_between_two_days_include_both(txn):
    found = banking.transactions_between(txn, "100000001", "20180301", "20180331").select("TRANSACTION_ID")
    assert rows(found) == [(2,), (1,)]
    assert not rows(banking.transactions_between(txn, "100000001", "20180331", "20180301"))


def test_types_are_counted_as_written(txn):
    assert dict(rows(banking.transaction_counts_by_type(txn))) == {"Gas": 3, "gas": 1, "Bills": 3, None: 1}


def test_top_lists_merge_namesakes_and_break_ties_by_name(txn, customers):
    assert rows(banking.top_states_by_customers(customers, 3)) == [(1, "IL", 2), (2, "NY", 1), (3, None, 1)]
    assert rows(banking.top_customers_by_spend(txn, customers, 5)) == [(1, "Ada Moss", Decimal("117.80")), (2, "Ben Hill", Decimal("3.75"))]


def test_branch_totals_and_orphans(txn, customers, branches):
    totals = {r.BRANCH_CODE: (r.transactions, r.total_value) for r in banking.branch_transaction_totals(txn, branches).collect()}
    assert totals == {1: (5, Decimal("16.85")), 2: (1, Decimal("0.20")), 3: (0, Decimal("0.00"))}
    found = sorted(rows(banking.find_transaction_orphans(txn, customers, branches)))
    assert found == [(4, "branch", 9), (7, "customer", 100000009)]


@pytest.fixture(scope="module")
def applications(spark):
    given = [("L1", "Graduate", "Yes", "Urban", "high", "Y"), ("L2", "Graduate", "No", "Urban", "low", "N"), ("L3", "Graduate", "No", "Rural", "120", "Y"),
             ("L4", "Other", None, "Rural", None, "Y"), ("L5", "Other", " yes", None, "medium", "N")]
    frame = spark.createDataFrame(given, "Application_ID string, Education string, Self_Employed string, Property_Area string, Income string, "
                                         "Application_Status string")
    return frame.selectExpr("*", *(f"'x' {c}" for c in loans.LOAN_COLUMNS if c not in frame.columns))


def test_loan_reports(applications):
    rates = {r.Self_Employed: tuple(r)[1:] for r in loans.approval_rate_by_self_employment(applications).collect()}
    assert rates == {"Yes": ("Self-Employed", 1, 1, 100.0), " yes": ("Self-Employed", 0, 1, 0.0), "No": ("Not Self-Employed", 1, 2, 50.0),
                     None: ("Not Self-Employed", 1, 1, 100.0)}
    assert dict(rows(loans.applications_by_property_area(applications))) == {"Urban": 2, "Rural": 2, None: 1}
    means = dict(rows(loans.average_income_by_education(applications)))
    assert means == {"Graduate": pytest.approx((100000 + 25000 + 50000) / 3), "Other": 50000}
    assert [(r.part, r.position, r.Application_ID) for r in loans.loan_head_tail(applications, 2).collect()] == [
        ("head", 1, "L1"), ("head", 2, "L2"), ("tail", 1, "L4"), ("tail", 2, "L5")]
