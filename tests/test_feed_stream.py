"""The feed streams on made-up landed files: stops in mid-run, replayed batches and the quarantine."""

import json
import os

import pytest

from cardlake.streaming import feed_stream


def record(number, day, **more):
    return json.dumps({"TRANSACTION_ID": number, "YEAR": 2018, "MONTH": 3, "DAY": day, "CUST_SSN": 100000001,
                       "TRANSACTION_VALUE": 2.5} | more)


@pytest.fixture
def landing(spark, tmp_path):
    """Three landed files; the second sends record 2 again with another value, and has a record without an id."""
    days = [[record(1, 5), record(2, 5)], [record(2, 5, TRANSACTION_VALUE=9.0), record(3, 6), record(None, 6), "oops"],
            [record(4, 6)]]
    path = str(tmp_path / "landing")
    for i, lines in enumerate(days):
        rows = [(f"feed/2018-03-0{i + 5}/a.json", n + 1, line) for n, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.parquet(
            os.path.join(path, f"day={i}"))
    return path


def table(spark, out):
    return sorted((r.TRANSACTION_ID, r.TIMEID, r.TRANSACTION_VALUE) for r in feed_stream.transaction_table(spark, out).collect())


def test_a_stream_stopped_in_mid_run_goes_on_without_loss_or_repeats(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    feed_stream.run_card_feed_stream(spark, landing, out, max_batches=1)
    feed_stream.run_card_feed_stream(spark, landing, out)
    assert table(spark, out) == [(1, "20180305", 2.5), (2, "20180305", 2.5), (3, "20180306", 2.5), (4, "20180306", 2.5)]
    monthly = feed_stream.monthly_spend_table(spark, out).first()
    assert (monthly.month, monthly.transactions, float(monthly.total_value)) == ("201803", 4, 10.0)
    bad = {r.problem: r.line for r in feed_stream.quarantine_table(spark, out).collect()}
    assert bad == {"not json": "oops", "no TRANSACTION_ID": record(None, 6)}


@pytest.mark.parametrize("every", [1, 2, 16])
def test_monthly_totals_carry_over_however_often_they_are_written_whole(spark, tmp_path, monkeypatch, every):
    monkeypatch.setattr(feed_stream, "TOTALS_EVERY", every)
    out, writer = str(tmp_path / "out"), feed_stream.FeedTableWriter(str(tmp_path / "out"))
    customers = [[1, 2], [1], [3], [1, 3], [2]]
    for batch, ssns in [*enumerate(customers), (4, customers[4])]:  # the last batch is replayed
        lines = [("f", i, record(10 * batch + i, 5, CUST_SSN=100000000 + ssn)) for i, ssn in enumerate(ssns)]
        writer(spark.createDataFrame(lines, "file_name string, line_no long, line string"), batch)
    found = {r.CUST_SSN - 100000000: (r.transactions, float(r.total_value)) for r in feed_stream.monthly_spend_table(spark, out).collect()}
    assert found == {1: (3, 7.5), 2: (2, 5.0), 3: (2, 5.0)}


def test_daily_counts_do_not_change_when_a_feed_batch_is_replayed(spark, landing, tmp_path):
    out, windows = str(tmp_path / "out"), str(tmp_path / "windows")
    feed_stream.run_card_feed_stream(spark, landing, out, max_files_per_trigger=None, monthly=False)

    def counts():
        found = feed_stream.run_feed_daily_window_stream(spark, out, windows)
        return {str(r.day): r.transactions for r in found.collect()}

    assert counts() == {"2018-03-05": 2, "2018-03-06": 2}
    feed_stream.FeedTableWriter(out, monthly=False)(spark.read.parquet(landing).drop("day"), 0)
    assert table(spark, out)[0][0] == 1 and feed_stream.transaction_table(spark, out).count() == 4
    assert counts() == {"2018-03-05": 2, "2018-03-06": 2}
