"""Stored tables: whole-source API loads, streamed customer versions and the nightly run, on small tables made up for the test."""

import datetime
import json
import os

import pytest

from cardlake.jobs import nightly
from cardlake.plans import api_loads, apis, cleaning, warehouse
from cardlake.sources import versions
from cardlake.streaming import edit_stream
from cardlake.tables import RAW_LAYOUTS, Tables
from tests.conftest import assert_same_rows, rows_of, tables

PAGES = "source_id long, page long, status long, body string"


def page(number, total, *data):
    return json.dumps({"page": number, "total_pages": total, "data": list(data)})


def test_sources_load_whole_or_not_at_all(spark, tmp_path):
    out = str(tmp_path)
    first = [(1, 1, 200, page(1, 2, {"id": 1})), (1, 2, 200, page(2, 2, {"id": 2}, 7)), (2, 1, 200, page(1, 2, {"id": 3})),
             (2, 2, 500, "error"), (3, 1, 200, "[1]"), (4, 1, 200, page(1, 0)), (5, 1, 200, page(1, 3, {"id": 9}))]
    with pytest.raises(api_loads.SourcesRefused, match="refused 3 sources that lack pages: 2, 3, 5"):
        api_loads.load_whole_sources(spark, spark.createDataFrame(first, PAGES), out)
    assert {r.source_id for r in api_loads.loaded_records(spark, out).collect()} == {1}

    # Source 1 answers differently by now; what was loaded stays.
    again = [(1, 1, 200, page(1, 1, {"id": 100})), (2, 1, 200, page(1, 2, {"id": 3})), (2, 2, 200, page(2, 2, {"id": 4})),
             (3, 1, 200, page(1, 1, {"id": 5}))]
    assert api_loads.load_whole_sources(spark, spark.createDataFrame(again, PAGES), out) == 2
    assert {(r.source_id, r.record_id) for r in api_loads.loaded_records(spark, out).collect()} == {
        (1, 1), (1, 2), (2, 3), (2, 4), (3, 5)}
    assert api_loads.load_whole_sources(spark, spark.createDataFrame(again, PAGES), out) == 3


def test_records_of_a_broken_run_are_not_read(spark, tmp_path):
    out = str(tmp_path)
    fetches = spark.createDataFrame([(1, 1, 200, page(1, 1, {"id": 1}))], PAGES)
    apis.read_counted_api(fetches).write.parquet(os.path.join(out, "records", "run=1"))
    assert api_loads.loaded_records(spark, out).count() == 0
    api_loads.load_whole_sources(spark, fetches, out)
    assert api_loads.loaded_records(spark, out).count() == 1


def test_records_of_any_layout_are_flattened(spark):
    record = {"diagnosis": {"id": 3, "Id": "x"}, "a": {"b": {"c": [1, {"d": None}], "e": True}}, "n": None, "t": "98.6", "o": {}}
    body = page(1, 1, 5, record, {"diagnosis": {"id": "3"}}, {"diagnosis": 3}, {"diagnosis": {"id": 3.0}, "a": 1.5})
    records = apis.records_with_diagnosis(spark.createDataFrame([(1, 1, 200, body)], PAGES), 3)
    fields = apis.flatten_records(records, ["source_id", "record_no"])
    assert {tuple(r)[1:] for r in fields.collect()} == {
        (2, "diagnosis.id", "number", 3.0, None), (2, "diagnosis.Id", "string", None, "x"),
        (2, "a.b.c", "array", None, '[1,{"d":null}]'), (2, "a.b.e", "boolean", None, "true"), (2, "t", "string", None, "98.6"),
        (5, "diagnosis.id", "number", 3.0, None), (5, "a", "number", 1.5, None)}
    wide = apis.one_column_per_field(fields, ["source_id", "record_no"])
    assert len({c.lower() for c in wide.columns}) == 8 and wide.count() == 2
    assert apis.flatten_records(records.limit(0), ["source_id"]).count() == 0


def edit(edit_id, ssn, field, value, minute):
    return edit_id, ssn, field, value, datetime.datetime(2018, 5, 1, 12, minute)


def test_streamed_edits_write_versions_and_a_replay_changes_nothing(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    customers = cleaning.clean_customers(Tables(spark, tables("odd")).cust_raw)
    one, two = (r.SSN for r in customers.orderBy("SSN").limit(2).collect())
    waves = [[edit(5, one, "CUST_CITY", " Late ", 30), edit(1, two, "CUST_ZIP", None, 10), edit(9, 5, "CUST_CITY", "x", 1)],
             [edit(2, one, "CUST_CITY", "early", 10), edit(5, one, "CUST_CITY", " Late ", 30), edit(3, two, "SSN", "1", 40),
              edit(4, two, "CUST_ZIP", "00001", 10)]]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, edit_stream.EDIT_SCHEMA).coalesce(1).write.parquet(f"{landing}/wave={i}")
        edit_stream.run_customer_edit_stream(spark, customers, landing, out)
        assert versions.current_version(spark, f"{out}/customers") == i + 1
    edits = spark.createDataFrame(waves[0] + waves[1], edit_stream.EDIT_SCHEMA)
    expected = rows_of(warehouse.apply_customer_edits(customers, edits).select(*cleaning.CUSTOMER_COLUMNS))
    assert_same_rows(rows_of(edit_stream.customer_table(spark, out)), expected)
    found = {r.SSN: r for r in edit_stream.customer_table(spark, out).collect()}
    assert (found[one].CUST_CITY, found[two].CUST_ZIP) == ("Late", "00001")

    # Without its checkpoint, the stream sees all files again and starts with batch 0.
    os.rename(f"{out}/_checkpoint", f"{out}/_lost")
    edit_stream.run_customer_edit_stream(spark, customers, landing, out)
    assert versions.current_version(spark, f"{out}/customers") == 2
    assert_same_rows(rows_of(edit_stream.customer_table(spark, out)), expected)


def test_a_version_counts_once_it_is_committed(spark, tmp_path):
    table = str(tmp_path)
    versions.write_version(spark.range(3), table, 1)
    spark.range(9).write.parquet(versions.version_path(table, 2))
    assert versions.current_version(spark, table) == 1 and versions.read_version(spark, table).count() == 3
    versions.write_version(spark.range(5), table, 2)
    assert versions.read_version(spark, table).count() == 5 and versions.read_version(spark, table, 1).count() == 3


def test_nightly_run_reports_from_the_written_tables(spark, tmp_path):
    """Expected values are worked out by hand."""
    src, out = str(tmp_path / "in"), str(tmp_path / "out")

    def put(name, rows, layout):
        spark.createDataFrame(rows, layout).write.parquet(f"{src}/{name}.parquet")

    def customer(ssn, first, state):
        return (ssn, first, None, "ray", "1", "1", "Elm", "Rome", state, "US", "12345", 5550000, None, "2018-01-01T00:00:00.000-04:00")

    put("cust_raw", [customer(1, "ann", "NY"), customer(2, "ann", "NY"), customer(3, "bo", "OH")], RAW_LAYOUTS["cust_raw"])
    put("cust_edits", [edit(1, 2, "CUST_STATE", "OH", 5), edit(2, 3, "FIRST_NAME", "Cy", 5)], RAW_LAYOUTS["cust_edits"])
    put("card_txn_raw", [(1, "1", 2018, 1, 2, 1, 1, "Gas", 10.5), (1, "1", 2018, 1, 2, 1, 1, "Gas", 10.5),
                         (2, "1", 2018, 1, 3, 2, 1, "Bills", 4.25)], RAW_LAYOUTS["card_txn_raw"])
    lines = [{"TRANSACTION_ID": 2, "CUST_SSN": 3, "TRANSACTION_TYPE": "Gas", "TRANSACTION_VALUE": 99},
             {"TRANSACTION_ID": 7, "CUST_SSN": 3, "TRANSACTION_TYPE": "Gas", "TRANSACTION_VALUE": 1.5},
             {"CUST_SSN": 3, "TRANSACTION_TYPE": "Gas", "TRANSACTION_VALUE": 50}]
    put("card_feed_lines", [("f/2018-01-05/a", i, json.dumps(x)) for i, x in enumerate(lines)], RAW_LAYOUTS["card_feed_lines"])
    put("loan_apps", [("LP1", None, None, "0", "Graduate", "Yes", 1, "Urban", "low", "Y"),
                      ("LP1", None, None, "0", "Graduate", "Yes", 1, "Urban", "low", "Y"),
                      ("LP2", None, None, "0", "Graduate", None, 1, "Rural", "high", "N"),
                      ("LP3", None, None, "0", "Graduate", "Yes", 1, "Urban", None, "N")], RAW_LAYOUTS["loan_apps"])
    expected = {
        ("transaction_counts_by_type", "Gas", None, 2.0), ("transaction_counts_by_type", "Bills", None, 1.0),
        ("top_states_by_customers", "OH", 1, 2.0), ("top_states_by_customers", "NY", 2, 1.0),
        ("top_customers_by_spend", "Ann Ray", 1, 14.75), ("top_customers_by_spend", "Cy Ray", 2, 1.5),
        ("approval_rate_by_self_employment", "Yes", None, 50.0), ("approval_rate_by_self_employment", None, None, 0.0),
        ("applications_by_property_area", "Urban", None, 2.0), ("applications_by_property_area", "Rural", None, 1.0),
        ("average_income_by_education", "Graduate", None, 62500.0)}
    for run in (1, 2):  # a second run replaces the tables by their next version
        rows = nightly.nightly_report_run(spark, src, out)
        assert {tuple(r) for r in rows.collect()} == expected
        assert versions.current_version(spark, f"{out}/transactions") == run
