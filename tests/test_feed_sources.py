"""Feed-line typing, file sinks that must keep values exactly, and the page readers."""

import json
import os
import tempfile

from cardlake.jobs.warehouse import load_loans_from_api, load_loans_table
from cardlake.plans import apis
from cardlake.plans.feed import assign_transaction_ids, ingest_card_feed, late_feed_records
from cardlake.sources import files
from cardlake.sources.http import fetch_urls, read_api_counted, read_api_until_last

GOOD = ('{"TRANSACTION_ID": 7, "CREDIT_CARD_NO": "4", "YEAR": 2018, "MONTH": 1, "DAY": 2, "CUST_SSN": 100000001, '
        '"BRANCH_CODE": 3, "TRANSACTION_TYPE": "Gas", "TRANSACTION_VALUE": "12.50", "MEMO": "ignored"}')


def feed_lines(spark):
    lines = [
        ("landing/2018-01-05/a.json", 1, GOOD),
        ("landing/2018-01-05/a.json", 2, "   "),
        ("landing/2018-01-05/a.json", 3, '{"TRANSACTION_ID": 8, "YEAR": 2018'),
        ("landing/2018-01-05/a.json", 4, '{"TRANSACTION_ID": "9", "YEAR": 2018}'),
        ("landing/2018-01-05/a.json", 5, '{"YEAR": 2018, "MONTH": 2, "DAY": 30, "TRANSACTION_VALUE": 1.5}'),
        ("landing/2018-01-06/b.json", 1, GOOD),
        ("landing/2018-01-06/b.json", 2, "[1, 2]"),
        ("landing/2018-01-06/b.json", 3, '{"TRANSACTION_ID": 10, "YEAR": 2018.0, "TRANSACTION_VALUE": true}'),
        ("landing/2018-01-06/b.json", 4, '{"YEAR": 2018, "MONTH": 1, "DAY": 1, "TRANSACTION_VALUE": null}'),
    ]
    return spark.createDataFrame(lines, "file_name string, line_no long, line string")


def test_feed_lines_are_typed_and_bad_ones_quarantined(spark):
    records, bad = ingest_card_feed(feed_lines(spark))
    got = {(r.source_file[-6:], r.source_line): r for r in records.collect()}
    assert set(got) == {("a.json", 1), ("a.json", 5), ("b.json", 4)}
    first = got[("a.json", 1)]
    assert (first.TRANSACTION_ID, first.YEAR, first.TRANSACTION_VALUE, first.TRANSACTION_TYPE) == (7, 2018, 12.5, "Gas")
    problems = {r.line_no if r.file_name.endswith("a.json") else 10 + r.line_no: r.problem for r in bad.collect()}
    assert problems[3] == "not json" and problems[12] == "not an object"
    assert problems[4] == "wrong type: TRANSACTION_ID" and problems[13] == "wrong type: YEAR,TRANSACTION_VALUE"


def test_ids_follow_the_maximum_and_lateness(spark):
    records, _ = ingest_card_feed(feed_lines(spark))
    known = spark.createDataFrame([(100,)], "TRANSACTION_ID long")
    ids = [(r.source_line, r.TRANSACTION_ID) for r in assign_transaction_ids(known, records).orderBy("source_file", "source_line").collect()]
    assert ids == [(5, 101), (4, 102)]
    late = {r.source_line: r.days_late for r in late_feed_records(records).collect()}
    assert late == {1: 3, 4: 5}


def test_csv_keeps_line_breaks_in_fields(spark):
    # Made-up values with every kind of line break, beside separators and quotes.
    rows = [(1, "two\nlines", 'a "b"\n, c'), (2, "carriage\r\nreturn", "old\rstyle"), (3, None, ""), (4, "\n", "x;'y'\n")]
    schema = "id long, a string, b string"
    df = spark.createDataFrame(rows, schema)
    base = tempfile.mkdtemp(prefix="cardlake-breaks-")
    files.write_csv(df, os.path.join(base, "csv"))
    files.write_csv_dialect(df, os.path.join(base, "dialect"), ";", "'")
    for back in (files.read_csv(spark, os.path.join(base, "csv"), schema, multi_line=True),
                 files.read_csv_dialect(spark, os.path.join(base, "dialect"), ";", "'", schema, multi_line=True),
                 files.read_csv_named(spark, os.path.join(base, "dialect"), schema, ";", "'", multi_line=True)):
        assert sorted(map(tuple, back.collect())) == rows


def test_records_take_types_with_commas(spark):
    row = files.from_records(spark, [{"b": "x", "a": None}], "a decimal(18,2), b string").first()
    assert tuple(row) == (None, "x")


def test_csv_and_json_keep_values_exactly(spark):
    # Made-up values with separators, quotes, edge spaces and non-ASCII text.
    rows = [(1, "O'Brien; Jr", ' "quoted" ', "Muñoz"), (2, "", None, "tab\tend "), (3, None, "a,b", "x")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    base = tempfile.mkdtemp(prefix="cardlake-sinks-")
    files.write_csv(df, os.path.join(base, "csv"))
    back = files.read_csv(spark, os.path.join(base, "csv"), "id long, a string, b string, c string")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    files.write_csv_dialect(df, os.path.join(base, "dialect"), ";", "'", ["w", "x", "y", "z"])
    back = files.read_csv_named(spark, os.path.join(base, "dialect"), "id long, a string, b string, c string",
                                ";", "'")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    files.write_json_array(df.repartition(2), os.path.join(base, "array"))
    back = files.read_json_array(spark, os.path.join(base, "array"), "id long, a string, b string, c string")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows
    files.write_json(df, os.path.join(base, "lines"))
    written = [line for f in sorted(os.listdir(os.path.join(base, "lines"))) if f.endswith(".json")
               for line in open(os.path.join(base, "lines", f)) if line.strip()]
    assert len(written) == 3 and all(set(json.loads(line)) == {"id", "a", "b", "c"} for line in written)


def test_text_lines_overwrite_then_append(spark):
    base = tempfile.mkdtemp(prefix="cardlake-lines-")
    lines = spark.createDataFrame([("x",), ("y",)], "value string")
    files.write_lines(lines, base, "overwrite")
    files.write_lines(lines, base, "overwrite")
    files.write_lines(lines, base, "append")
    assert sorted(r.value for r in files.read_lines(spark, base).collect()) == ["x", "x", "y", "y"]
    assert files.read_lines(spark, os.path.join(base, "missing"), missing_ok=True).count() == 0


def test_loans_replaced_only_on_success(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="cardlake-loans-"), "loans")
    schema = ("Application_ID string, Gender string, Married string, Dependents string, Education string, "
              "Self_Employed string, Credit_History long, Property_Area string, Income string, Application_Status string")
    first = spark.createDataFrame([("LP1", None, "No", "0", "Graduate", "No", 1, "Urban", "low", "Y")] * 2, schema)
    assert load_loans_table(spark, first, 500, target) is None
    assert load_loans_table(spark, first, 200, target).count() == 1
    second = spark.createDataFrame([("LP2", "Male", "No", "0", "Graduate", "No", 0, "Rural", "high", "N")], schema)
    assert [r.Application_ID for r in load_loans_table(spark, second, 503, target).collect()] == ["LP1"]

    # A made-up loan API answering with one record.
    body = json.dumps([{"Application_ID": "LP9", "Credit_History": 1, "Application_Status": "Y"}])
    loaded = load_loans_from_api(spark, "http://loans.invalid/api", target, lambda url: (200, body))
    assert [r.Application_ID for r in loaded.collect()] == ["LP9"]


def character_page(crawl, page, results, next_page):
    return json.dumps({"info": {"next": next_page}, "results": [
        {"id": crawl * 100 + page * 10 + i, "name": "n", "status": status, "species": species, "episode": episodes}
        for i, (status, species, episodes) in enumerate(results)]})


def test_next_marker_pages_stop_at_the_last_page(spark):
    # Made-up fetch log: crawl 1 has a failed fetch, a last page and a page fetched beyond it.
    rows = [
        (1, 1, 200, character_page(1, 1, [("Alive", "Human", ["e1", "e2"])], "p2")),
        (1, 2, 503, "upstream timeout"),
        (1, 2, 200, character_page(1, 2, [("alive", "Human", ["e1"]), ("Alive", "Human", None)], None)),
        (1, 3, 200, character_page(1, 3, [("Alive", "Human", ["e"] * 9)], None)),
        (2, 1, 200, character_page(2, 1, [("Dead", "Alien", ["e"])], "p2")),
        (2, 2, 200, character_page(2, 2, [], "p3")),
    ]
    pages = spark.createDataFrame(rows, "crawl_id long, page long, status long, body string")
    records = apis.read_api_until_last(pages).collect()
    assert sorted((r.crawl_id, r.page, r.episode_count) for r in records) == [
        (1, 1, 2), (1, 2, 0), (1, 2, 1), (2, 1, 1)]
    ranges = {r.crawl_id: (r.min_episodes, r.max_episodes) for r in apis.episode_count_range(pages).collect()}
    assert ranges == {1: (0, 2), 2: (0, 0)}


def test_counted_pages_check_json_types(spark):
    def vitals(page, total, data):
        return json.dumps({"page": page, "total_pages": total, "data": data})
    data1 = [{"id": 1, "doctor": {"name": "D"}, "diagnosis": {"id": 4}, "vitals": {"bodyTemperature": 99.9, "pulse": 70}},
             {"id": 2, "doctor": None, "diagnosis": {"id": "4"}, "vitals": {"bodyTemperature": "98.6"}},
             "not a record",
             {"id": 3, "doctor": {"name": "D"}, "diagnosis": {"id": 4}, "vitals": {"bodyTemperature": 97}}]
    rows = [(1, 1, 500, "Internal Server Error"), (1, 1, 200, vitals(1, 2, data1)),
            (1, 2, 200, vitals(2, 2, [{"id": 4, "vitals": {"bodyTemperature": True}}])),
            (1, 3, 200, vitals(3, 2, [{"id": 5, "doctor": {"name": "D"}, "diagnosis": {"id": 4},
                                       "vitals": {"bodyTemperature": 120.0}}]))]
    pages = spark.createDataFrame(rows, "source_id long, page long, status long, body string")
    recs = {r.record_id: r for r in apis.read_counted_api(pages).collect()}
    assert set(recs) == {1, 2, 3, 4}
    assert recs[2].doctor_name is None and recs[2].diagnosis_id is None and recs[2].body_temperature is None
    assert recs[4].body_temperature is None
    temps = [tuple(r) for r in apis.temperature_range(pages).collect()]
    assert temps == [(1, "D", 4, 97, 99)]


def test_http_sources_with_a_saved_page_fetcher(spark):
    # Made-up API: pages 1..5 of a counted API and a next-marker API whose page 4 is the last.
    def fetcher(url):
        page = int(url.rsplit("=", 1)[1])
        if "counted" in url:
            return 200, json.dumps({"total_pages": 5, "data": [page]})
        if page == 3:
            return 503, "busy"
        return 200, json.dumps({"info": {"next": None if page >= 4 else "more"}, "results": [page]})

    counted = read_api_counted(spark, "http://api.invalid/counted?page={page}", fetcher=fetcher)
    assert sorted(r.page for r in counted.collect()) == [1, 2, 3, 4, 5]
    until = read_api_until_last(spark, "http://api.invalid/next?page={page}", fetcher=fetcher, wave=3)
    assert sorted((r.page, r.status) for r in until.collect()) == [(1, 200), (2, 200), (3, 503), (4, 200)]

    def broken(url):
        raise OSError("no route")
    failed = fetch_urls(spark.createDataFrame([("http://x.invalid",)], "url string"), broken).first()
    assert failed.status is None and "no route" in failed.error


def test_ensure_tables_is_idempotent_and_applies_defaults(spark):
    from cardlake.sources.catalog import ensure_tables

    location = tempfile.mkdtemp(prefix="cardlake-warehouse-")
    names = ensure_tables(spark, "cardlake_test_wh", location)
    assert ensure_tables(spark, "cardlake_test_wh", location) == names
    spark.sql("INSERT INTO cardlake_test_wh.branch (BRANCH_CODE, BRANCH_NAME) VALUES (1, 'Main')")
    assert spark.table("cardlake_test_wh.branch").first().BRANCH_ZIP == "999999"


def test_keep_numeric_skips_quoted_and_malformed(spark):
    from cardlake.functions.json import keep_numeric

    # Made-up records: a number, a quoted number, a boolean, a malformed body.
    df = spark.createDataFrame([('{"t": 98.6}',), ('{"t": "98.6"}',), ('{"t": true}',), ("{oops",)], "body string")
    assert [r.value for r in keep_numeric(df, "body", "$.t").collect()] == [98.6]
