"""HTTP JSON sources: fetch a table of URLs on the executors, and paged APIs built on it.

Fetching runs in ``mapInPandas``, so requests go out from every executor in
parallel and only (url, status, body, error) rows come back. The fetcher is a
plain function ``url -> (status, body)`` that callers can replace, for example
with one that reads saved pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FETCH_SCHEMA = "status bigint, body string, error string"
Fetcher = Callable[[str], tuple[int, str]]


def urllib_fetch(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``url`` and return (status, body text); HTTP errors keep their status and body."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def answer_of(fetcher: Fetcher, url: str) -> tuple[int | None, str | None, str | None]:
    """Status, body and error of one request; one that raises has only its error, and does not fail the task."""
    try:
        return *fetcher(url), None
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def fetch_urls(urls: DataFrame, fetcher: Fetcher = urllib_fetch, url_col: str = "url",
               keep: Sequence[str] = ()) -> DataFrame:
    """One GET per row, run on the executors: the kept columns, url, status, body and error.

    A request that raises gives a null status and the error text, so one bad
    URL does not fail the job.
    """
    names = list(keep) + [url_col]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in urls.select(*names).schema.fields)

    def run(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for batch in batches:
            answers = [answer_of(fetcher, url) for url in batch[url_col]]
            out = batch[names].copy()
            out["status"] = pd.array([status for status, _, _ in answers], dtype="Int64")
            out["body"] = [body for _, body, _ in answers]
            out["error"] = [error for _, _, error in answers]
            yield out

    return urls.select(*names).mapInPandas(run, f"{schema}, {FETCH_SCHEMA}")


def read_http_json(urls: DataFrame, schema: str, fetcher: Fetcher = urllib_fetch, url_col: str = "url"
                   ) -> DataFrame:
    """Fetch each URL and parse the body with ``schema`` (column ``doc``).

    A failed fetch keeps its row, with a null ``doc`` and its ``status`` and
    ``error``, so that an outage does not look like missing data.
    """
    fetched = fetch_urls(urls, fetcher, url_col)
    return fetched.select(url_col, "status", "error",
                          F.when(F.col("status") == 200, F.from_json("body", schema)).alias("doc"))


def _page_urls(pages: DataFrame, template: str) -> DataFrame:
    """URLs from a template holding ``{page}``."""
    return pages.select("page", F.replace(F.lit(template), F.lit("{page}"), F.col("page").cast("string")).alias("url"))


def read_api_counted(spark: SparkSession, template: str, total_field: str = "total_pages",
                     fetcher: Fetcher = urllib_fetch, pages_per_task: int | None = None) -> DataFrame:
    """All pages of an API that names its page count: page, url, status, body and error.

    Each action fetches again; write the result before using it more than once.
    """
    from cardlake.sources.paged import PAGES_PER_TASK, CountedPages

    spark.dataSource.register(type("FetchedPages", (CountedPages,), {"fetcher": staticmethod(fetcher)}))
    return (spark.read.format(CountedPages.name()).option("url", template).option("total_field", total_field)
            .option("pages_per_task", pages_per_task or PAGES_PER_TASK).load())


def read_api_until_last(spark: SparkSession, template: str, fetcher: Fetcher = urllib_fetch, wave: int = 16,
                        next_path: str = "$.info.next", records_path: str = "$.results") -> DataFrame:
    """Fetch numbered pages in parallel waves until a page has no next marker or no records.

    Each wave's fetches are checkpointed so later actions never refetch; one
    number per wave (the first last page, if any) reaches the driver. Pages
    after the last page are dropped, errors included. Rows: (page, url, status, body).
    Raises when a whole wave of fetches fails, as the last page is then unknown.
    """
    from cardlake.session import checkpointed

    waves, start, last = [], 1, None
    while last is None:
        pages = spark.range(start, start + wave).select(F.col("id").alias("page"))
        fetched = checkpointed(fetch_urls(_page_urls(pages, template).repartition(wave), fetcher, keep=["page"]))
        doc = F.try_parse_json("body")
        records = F.try_variant_get(doc, records_path, "array<variant>")
        terminal = (F.col("status") == 200) & (
            F.try_variant_get(doc, next_path, "string").isNull() | (F.coalesce(F.size(records), F.lit(0)) == 0))
        last, answered = fetched.agg(F.min(F.when(terminal, F.col("page"))), F.count_if(F.col("status") == 200)).first()
        if not answered:
            raise RuntimeError(f"no page from {start} to {start + wave - 1} could be fetched")
        waves.append(fetched)
        start += wave
    out = waves[0]
    for more in waves[1:]:
        out = out.unionByName(more)
    return out.where(F.col("page") <= F.lit(last)).select(
        "page", "url", "status", "body")


def land_http_json(urls: DataFrame, path: str, fetcher: Fetcher = urllib_fetch, url_col: str = "url"
                   ) -> DataFrame:
    """Save each status-200 response as a JSON record (url, body) under ``path``; return the failures."""
    fetched = fetch_urls(urls, fetcher, url_col).cache()
    fetched.where(F.col("status") == 200).select(url_col, "body").write.mode("overwrite").option(
        "ignoreNullFields", "false").json(path)
    return fetched.where(F.col("status").isNull() | (F.col("status") != 200)).select(url_col, "status", "error")
