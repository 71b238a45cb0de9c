"""Activity reports against rows written by hand and against their reference SQL."""

from datetime import date, datetime

import pytest

from cardlake.jobs import activity as jobs
from cardlake.plans import activity
from tests.conftest import assert_same_rows, duck, rows_of, tables

BRANCHES = [(1, "North", "NY"), (2, "South", "NJ"), (3, "Idle", "NY")]


@pytest.fixture(scope="module")
def branches(spark):
    return spark.createDataFrame(BRANCHES, "BRANCH_CODE long, BRANCH_NAME string, BRANCH_STATE string")


def uses(spark, rows):
    return spark.createDataFrame(rows, "LOG_ID long, CREDIT_CARD_NO string, BRANCH_CODE long, USED_AT timestamp_ntz")


def test_exactly_thirty_silent_days_are_not_dormant(spark, branches):
    log = uses(spark, [(1, "c", 1, datetime(2018, 5, 1, 23, 59)), (2, "c", 2, datetime(2018, 5, 2)),
                       (3, None, None, datetime(2018, 6, 1, 0, 1)), (4, "c", 3, None)])
    assert rows_of(activity.branch_dormancy(log, branches)) == [(1, "North", date(2018, 5, 1), 31)]


def test_copied_cards_pair_across_midnight_and_slots(spark, branches):
    log = uses(spark, [(9, "c", 1, datetime(2018, 5, 1, 23, 30)), (4, "c", 2, datetime(2018, 5, 2, 0, 30)),
                       (4, "c", 2, datetime(2018, 5, 2, 0, 30)), (5, "c", 1, datetime(2018, 5, 2, 0, 30)),
                       (6, "c", 1, datetime(2018, 5, 2, 1, 30, 1)), (7, "d", 1, datetime(2018, 5, 2, 0, 30)),
                       (8, "c", 77, datetime(2018, 5, 2, 0, 31)), (2, None, 1, datetime(2018, 5, 2, 0, 30))])
    assert_same_rows(rows_of(activity.copied_card_alerts(log, branches)),
                     [(9, 4, "c", "NY", "NJ", 3600), (4, 5, "c", "NJ", "NY", 0)])


def test_retention_counts_each_customer_once_a_month(spark):
    rows = [(1, 2017, 12), (1, 2018, 2), (1, 2018, 2), (2, 2017, 12), (3, 2018, 2), (3, 2018, 13), (None, 2018, 1)]
    txn = spark.createDataFrame(rows, "CUST_SSN long, YEAR int, MONTH int")
    assert_same_rows(rows_of(activity.customer_retention(txn)),
                     [("201712", 0, 2, 1.0), ("201712", 2, 1, 0.5), ("201802", 0, 1, 1.0)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.branch_dormancy, activity.BRANCH_DORMANCY_SQL),
                                      (jobs.copied_card_alerts, activity.COPIED_CARD_ALERTS_SQL),
                                      (jobs.customer_retention, activity.CUSTOMER_RETENTION_SQL)])
def test_jobs_equal_their_reference(spark, scale, job, sql):
    assert_same_rows(rows_of(job(spark, tables(scale))), duck(sql, tables(scale)))
