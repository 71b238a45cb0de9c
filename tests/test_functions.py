"""Column functions against plain Python statements of the same rules."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlake.functions import text, validate


def python_title(s):
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


NAME_CHARS = "abcxyzABCXYZñÑéÉüÜøØ'- .0123"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=NAME_CHARS, max_size=12), min_size=1, max_size=20))
def test_title_case_matches_python_rule(spark, values):
    got = [r[0] for r in one_column(spark, values).select(text.title_case("v")).collect()]
    assert got == [python_title(v) for v in values]


def test_title_case_examples_and_nulls(spark):
    rows = one_column(spark, ["o'brien", "MUÑOZ", " ann", "mary-jane", None, ""]).select(text.title_case("v"))
    assert [r[0] for r in rows.collect()] == ["O'Brien", "Muñoz", " Ann", "Mary-Jane", None, ""]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=20), st.integers(1, 12))
def test_zero_pad_never_truncates(spark, values, width):
    got = [r[0] for r in one_column(spark, values, "bigint").select(text.zero_pad("v", width)).collect()]
    assert got == [str(v).rjust(width, "0") for v in values]


def test_format_phone(spark):
    rows = one_column(spark, [5551234, 4849456986, 13804913431, None], "bigint").select(text.format_phone("v"))
    assert [r[0] for r in rows.collect()] == ["(000)555-1234", "(484)945-6986", "(138)049-13431", None]
    spaced = one_column(spark, [4849456986], "bigint").select(text.format_phone("v", space=True)).first()[0]
    assert spaced == "(484) 945-6986"


def test_street_address_drops_null_parts(spark):
    df = spark.createDataFrame([("1", "Main St"), (None, "Main St"), ("1", None), (None, None)], "a string, s string")
    got = [r[0] for r in df.select(text.street_address("a", "s")).collect()]
    assert got == ["1, Main St", "Main St", "1", None]


def test_day_key_has_no_calendar_check(spark):
    df = spark.createDataFrame([(2018, 4, 31), (2018, 13, 5), (18, 1, 1), (20180, 3, 1)], "y int, m int, d int")
    assert [r[0] for r in df.select(text.day_key("y", "m", "d")).collect()] == [
        "20180431", "20181305", "00180101", "201800301"]


def test_real_date(spark):
    df = spark.createDataFrame([(2018, 2, 30), (2018, 12, 1), (2018, 0, 5), (2016, 2, 29)], "y int, m int, d int")
    got = [r[0] for r in df.select(text.real_date("y", "m", "d")).collect()]
    assert got == [None, datetime.date(2018, 12, 1), None, datetime.date(2016, 2, 29)]


def test_money_is_exact_and_formatted(spark):
    df = one_column(spark, [1234.5, -3.2, 0.0, 2.675, None], "double")
    got = [tuple(r) for r in df.select(text.cents("v").cast("string"), text.format_money("v")).collect()]
    assert got[:3] == [("1234.50", "$1234.50"), ("-3.20", "$-3.20"), ("0.00", "$0.00")]
    assert got[4] == (None, None)
    total = df.agg(text.sum_cents("v")).first()[0]
    assert str(total) == "1233.98"


def test_lenient_number(spark):
    df = one_column(spark, ["low", " 12.5k", "-3e2x", None, "", ".5"])
    assert [r[0] for r in df.select(text.lenient_number("v")).collect()] == [0.0, 12.5, -300.0, None, 0.0, 0.5]


def test_strip_removes_tabs_and_newlines(spark):
    df = one_column(spark, ["\t 10001\n", " ", None])
    assert [r[0] for r in df.select(text.strip_ws("v")).collect()] == ["10001", "", None]


def test_full_match_is_anchored(spark):
    df = one_column(spark, ["011", "01", "1", "12\n"])
    got = [r[0] for r in df.select(validate.full_match("v", validate.MONTH2)).collect()]
    assert got == [False, True, False, False]


def test_check_param():
    assert validate.check_param(" 03 ", validate.MONTH2, "month") == "03"
    for bad in ["13", "3", "٠٣"]:
        with pytest.raises(ValueError):
            validate.check_param(bad, validate.MONTH2, "month")


def test_recode_with_default(spark):
    df = one_column(spark, ["low", "High", None])
    got = df.select(text.recode("v", {"low": 1, "high": 3}, 2)).collect()
    assert [r[0] for r in got] == [1, 2, 2]


def test_failed_rules_keeps_order(spark):
    df = spark.range(1).select(validate.failed_rules(("b", F.lit(True)), ("a", F.lit(False)), ("c", F.lit(True))))
    assert df.first()[0] == ["b", "c"]
