"""Inputs that once lost rows, or let bad ones through; all of them are made up for the test."""

import pytest

from cardlake.functions.text import zero_pad
from cardlake.jobs.warehouse import load_loans_from_api
from cardlake.operators.relational import split_fields
from cardlake.sources.feed import parse_feed_lines
from cardlake.sources.http import read_api_counted, read_api_until_last, read_http_json


def test_only_single_json_objects_are_good_feed_lines(spark):
    lines = ['{"TRANSACTION_ID": 1}', ' {"TRANSACTION_ID": 2} ', '{"TRANSACTION_ID": 3} trailing',
             '{"TRANSACTION_ID": 4} {"TRANSACTION_ID": 5}', '{"TRANSACTION_ID": 6}, {"TRANSACTION_ID": 7}', "[1]", "null"]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                                  "file_name string, line_no long, line string")
    assert {r.line_no for r in parse_feed_lines(frame).collect() if r.good} == {0, 1}


def test_api_readers_stop_at_the_last_page_and_report_failures(spark):
    one_page = read_api_counted(spark, "x?{page}", fetcher=lambda url: (200, '{"total_pages": 1}'))
    assert [r.page for r in one_page.collect()] == [1]
    with pytest.raises(RuntimeError):
        read_api_until_last(spark, "x?{page}", fetcher=lambda url: (503, ""), wave=2)
    urls = spark.createDataFrame([("a",)], "url string")
    assert read_http_json(urls, "x int", fetcher=lambda url: (503, "")).first().status == 503


def test_an_unreadable_answer_leaves_the_loans_table(spark, tmp_path):
    target = str(tmp_path / "loans")
    load_loans_from_api(spark, "x", target, lambda url: (200, '[{"Application_ID": "LP1"}]'))
    load_loans_from_api(spark, "x", target, lambda url: (200, "<html>busy</html>"))
    assert spark.read.parquet(target).count() == 1


def test_field_counts_and_signs(spark):
    frame = spark.createDataFrame([("a|b|c", -5), ("a|b", 7)], "line string, n int")
    assert [r._fields_ok for r in split_fields(frame, "line", "|", ["x", "y"]).collect()] == [False, True]
    assert [r[0] for r in frame.select(zero_pad("n", 4)).collect()] == ["-005", "0007"]
