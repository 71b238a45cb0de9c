"""Spark data source for APIs that number their pages and name the page count.

    spark.dataSource.register(CountedPages)
    spark.read.format("counted_pages").option("url", "https://host/records?page={page}").load()

Planning fetches page 1 for the count; each task then fetches one range of pages.
A task that is lost or run again fetches its own pages only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cardlake.sources.http import Fetcher, answer_of, urllib_fetch

PAGES_PER_TASK = 50


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last``; ``answer`` holds what planning has already fetched."""

    first: int
    last: int
    answer: tuple[int | None, str | None, str | None] | None = None


def page_count(body: str | None, field: str) -> int:
    """The count at a dotted ``field`` of a JSON body; 1 where there is none."""
    try:
        value = json.loads(body or "")
        for name in field.split("."):
            value = value[name]
        return int(value)
    except (ValueError, KeyError, TypeError):
        return 1


class PageReader(DataSourceReader):
    def __init__(self, fetcher: Fetcher, template: str, total_field: str, pages_per_task: int):
        self.fetcher, self.template = fetcher, template
        self.total_field, self.pages_per_task = total_field, pages_per_task

    def url(self, page: int) -> str:
        return self.template.replace("{page}", str(page))

    def partitions(self) -> list[PageRange]:
        status, body, error = answer_of(self.fetcher, self.url(1))
        total = page_count(body, self.total_field) if status == 200 else 1
        return [PageRange(1, 1, (status, body, error))] + [
            PageRange(first, min(first + self.pages_per_task - 1, total))
            for first in range(2, total + 1, self.pages_per_task)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            yield page, self.url(page), *(partition.answer or answer_of(self.fetcher, self.url(page)))


class CountedPages(DataSource):
    """One row per page: page, url, status, body and error. A failed request has a null status and its error.

    Options: ``url`` with ``{page}`` in it, ``total_field`` (total_pages; dots lead
    into nested fields) and ``pages_per_task`` (50). Subclasses set ``fetcher`` to
    read from elsewhere.
    """

    fetcher: Fetcher = staticmethod(urllib_fetch)

    @classmethod
    def name(cls) -> str:
        return "counted_pages"

    def schema(self) -> str:
        return "page bigint, url string, status bigint, body string, error string"

    def reader(self, schema) -> PageReader:
        return PageReader(self.fetcher, self.options["url"], self.options.get("total_field", "total_pages"),
                          int(self.options.get("pages_per_task", PAGES_PER_TASK)))
