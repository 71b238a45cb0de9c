"""Removal of lines that a site repeats on many of its pages, such as menus and footers.

For each host, the pages that contain a line are divided by all pages of the
host. Lines above a ratio are boilerplate and are dropped from every page of the
host. Pages with the same text count once, so a page that was crawled many times
does not turn its own lines into boilerplate.

The ratio is one page in twenty. Menus and footers often belong to one section or
template of a site, and so stand on a tenth of its pages or less, while a sentence
that somebody wrote for one page hardly ever returns on one in twenty others. On a
small site this can be a single page, so a line must also stand on three pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.storage import stored

MAX_RATIO = 0.05
MIN_PAGES = 3


def boilerplate_lines(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """The boilerplate lines of each host: columns host and lines (64-bit hashes).

    A line counts when at least ``min_pages`` distinct pages and more than
    ``max_ratio`` of the host's distinct pages contain it. A host has at most
    (lines per page) / ``max_ratio`` such lines, however many pages it has.
    """
    pages = pages.where(F.col(host).isNotNull() & F.col(text).isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    lines = pages.select("host", "page", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").rlike(r"\S"))
    counts = (lines.select("host", F.xxhash64("line").alias("line"), "page").distinct()
              .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    return (counts.join(totals, "host").where(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("host").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` with the boilerplate lines of their host taken out of the text; all rows and columns stay.

    Lines without a visible character are never boilerplate, whichever way lines
    end. A null text stays null, and pages without a host keep their text. A page of
    boilerplate alone ends up with an empty text.
    """
    common = stored(boilerplate_lines(pages, host, text, max_ratio, min_pages), "boilerplate_lines")
    joined = pages.select(F.struct("*").alias("page")).join(common, F.col(f"page.`{host}`") == F.col("host"), "left")
    left = F.filter(F.split(F.col(f"page.`{text}`"), "\n"), lambda line: ~F.array_contains("lines", F.xxhash64(line)))
    cleaned = F.when(F.col("lines").isNull(), F.col(f"page.`{text}`")).otherwise(F.array_join(left, "\n"))
    return joined.select(F.col("page").withField(f"`{text}`", cleaned).alias("page")).select("page.*")
