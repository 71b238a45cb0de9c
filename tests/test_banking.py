import pytest

from cardlake import session
from cardlake.jobs import banking as jobs
from cardlake.plans import banking
from tests.conftest import assert_same_rows, duck, rows_of, tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_customers_by_spend_matches_reference(spark, scale):
    out = jobs.top_customers_by_spend(spark, tables(scale))
    assert out.columns == ["rank", "full_name", "total_spend"]
    assert_same_rows(rows_of(out.orderBy("rank")), duck(banking.TOP_CUSTOMERS_BY_SPEND_SQL, tables(scale)),
                     ordered=True)


@pytest.mark.parametrize("report, sql", [
    (jobs.customer_monthly_statements, banking.CUSTOMER_MONTHLY_STATEMENTS_SQL),
    (jobs.spend_by_state_month, banking.SPEND_BY_STATE_MONTH_SQL),
    (jobs.card_velocity_alerts, banking.CARD_VELOCITY_ALERTS_SQL),
    (jobs.monthly_spend_change, banking.MONTHLY_SPEND_CHANGE_SQL),
])
def test_a_task_holds_few_transactions_of_a_large_feed(spark, monkeypatch, report, sql):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    out = report(spark, tables("sf0.001"))
    parts = -(-jobs.Tables(spark, tables("sf0.001")).card_txn_raw.count() // 200)
    assert "RepartitionByExpression [TRANSACTION_ID#" in (plan := out._jdf.queryExecution().optimizedPlan().toString())
    assert f"], {parts}" in plan
    assert_same_rows(rows_of(out), duck(sql, tables("sf0.001")))
