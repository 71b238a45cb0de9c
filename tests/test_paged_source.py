"""The data source for counted APIs; all answers are made up for the test."""

import collections
import json

from cardlake.sources.http import read_api_counted
from cardlake.sources.paged import PageReader, page_count


def saved_pages(log, total):
    """A fetcher that notes each page it is asked for; page 7 is out of order."""
    def fetch(url):
        page = int(url.rsplit("=", 1)[1])
        with open(log, "a") as out:
            out.write(f"{page}\n")
        if page == 7:
            raise OSError("no route")
        return 200, json.dumps({"info": {"pages": total}, "data": [page]})
    return fetch


def fetched(log):
    return collections.Counter(int(line) for line in log.read_text().split()) if log.exists() else collections.Counter()


def test_every_page_is_fetched_once_in_ranges(spark, tmp_path):
    log = tmp_path / "log"
    pages = read_api_counted(spark, "x?page={page}", "info.pages", saved_pages(str(log), 12), pages_per_task=4)
    rows = {r.page: r for r in pages.collect()}
    assert fetched(log) == collections.Counter(range(1, 13)) and sorted(rows) == list(range(1, 13))
    assert all(json.loads(r.body)["data"] == [p] for p, r in rows.items() if p != 7)
    assert rows[7].status is None and "no route" in rows[7].error and rows[7].url == "x?page=7"
    assert pages.rdd.getNumPartitions() == 4


def test_a_repeated_task_fetches_its_own_pages_only(tmp_path):
    log = tmp_path / "log"
    reader = PageReader(saved_pages(str(log), 30), "x?page={page}", "info.pages", 10)
    parts = reader.partitions()
    assert [(p.first, p.last) for p in parts] == [(1, 1), (2, 11), (12, 21), (22, 30)]
    for part in (parts[0], parts[2], parts[2]):
        assert [row[0] for row in reader.read(part)] == list(range(part.first, part.last + 1))
    assert fetched(log) == collections.Counter({1: 1} | dict.fromkeys(range(12, 22), 2))


def test_two_sources_keep_their_own_fetchers(spark):
    one, two = (read_api_counted(spark, "x?{page}", fetcher=lambda url, n=n: (200, json.dumps({"total_pages": n})))
                for n in (1, 3))
    assert (one.count(), two.count()) == (1, 3)


def test_an_answer_without_a_count_is_one_page():
    assert [page_count(body, "a.b") for body in (None, "<html>", "[1]", '{"a": {}}', '{"a": {"b": null}}', '{"a": {"b": "4"}}')] == [
        1, 1, 1, 1, 1, 4]
