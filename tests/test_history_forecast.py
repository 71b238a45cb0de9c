"""Customer versions, the declared tables and the spend forecast, on rows written by hand and on whole tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardlake.jobs import banking, warehouse as jobs
from cardlake.plans import forecast, warehouse
from cardlake.plans.cleaning import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
from tests.conftest import assert_same_rows, rows_of, tables


def test_each_request_time_adds_a_version(spark):
    # Made-up customers and requests.
    customers = spark.createDataFrame([(1, "Ann", *[None] * 11), (2, "Bo", *[None] * 11)], CUSTOMER_SCHEMA)
    may, june = datetime(2018, 5, 1), datetime(2018, 6, 1)
    edits = [(5, 1, "CUST_CITY", "Rome", june), (6, 1, "CUST_CITY", " Oslo ", june), (6, 1, "CUST_CITY", " Oslo ", june),
             (9, 1, "FIRST_NAME", None, may), (7, 1, "SSN", "3", may), (8, 3, "CUST_CITY", "Bonn", may)]
    found = warehouse.customer_history(customers, spark.createDataFrame(
        edits, "EDIT_ID long, SSN long, FIELD string, NEW_VALUE string, REQUESTED_AT timestamp"))
    assert_same_rows(rows_of(found.select("SSN", "version", "valid_from", "valid_to", "FIRST_NAME", "CUST_CITY")), [
        (1, 1, None, may, "Ann", None), (1, 2, may, june, None, None), (1, 3, june, None, None, "Oslo"),
        (2, 1, None, None, "Bo", None)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_versions_are_the_edited_customers(spark, scale):
    history = jobs.customer_history(spark, tables(scale))
    newest = history.groupBy("SSN").agg(F.max_by(F.struct(*CUSTOMER_COLUMNS[1:]), "version").alias("row"))
    assert_same_rows(rows_of(newest.select("SSN", "row.*")), rows_of(jobs.apply_customer_edits(spark, tables(scale))))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_declared_tables_take_the_rows_that_keep_their_rules(spark, scale, tmp_path):
    first = rows_of(jobs.load_declared_warehouse(spark, tables(scale), f"declared_{scale[-1]}", str(tmp_path)))
    again = jobs.load_declared_warehouse(spark, tables(scale), f"declared_{scale[-1]}", str(tmp_path))
    assert_same_rows(rows_of(again), first)
    t = jobs.Tables(spark, tables(scale))
    assert sum(r[0] == "customer" for r in first) == t.cust_raw.select("SSN").distinct().count()
    assert {r[0] for r in first if not r[2]} >= {"transaction"} and all(r[2] == (not r[3]) for r in first)


def test_broken_columns_come_in_column_order(spark):
    rows = spark.createDataFrame([(1, None, "é" * 3), (2, "x", "é" * 2), (3, "x", None)], "k int, a string, b string")
    found = warehouse.broken_columns(rows, {"not_null": ["a"], "max_length": {"b": 2}})
    assert [r.broken for r in found.collect()] == [["a", "b"], [], []]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_month_and_ignore_the_target(spark, scale):
    txn = banking.clean_transactions(banking.Tables(spark, tables(scale)).card_txn_raw)
    found = banking.customer_spend_forecast(spark, tables(scale))
    last = txn.where("TIMEID like '201811%'").groupBy("CUST_SSN").agg(F.sum("TRANSACTION_VALUE").alias("last"))
    ours, naive = found.join(last, "CUST_SSN", "left").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual")))).first()
    assert ours < naive
    early = forecast.customer_spend_forecast(txn.where("TIMEID < '201812'"), "201812")
    assert_same_rows(rows_of(early.select("CUST_SSN", "predicted")), rows_of(found.select("CUST_SSN", "predicted")))
    assert forecast.customer_spend_forecast(txn.limit(0), "201812").count() == 0
