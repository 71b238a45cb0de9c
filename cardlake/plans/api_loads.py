"""Loads of counted API sources that take a source whole or not at all.

A source is whole when its first page and every page up to its ``total_pages``
were fetched. Below the load's folder, ``attempts`` holds what each run found per
source, ``records`` the records it wrote and ``loads`` the sources it finished. A
source counts as loaded only with its row in ``loads``, which is written last:
records that a broken run left behind are never read, and later runs do not fetch
loaded sources again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.plans.apis import READ_COUNTED_API_SQL, read_counted_api
from cardlake.session import spread
from cardlake.sources.versions import read_if_written

ATTEMPTS = "source_id bigint, total_pages bigint, fetched array<bigint>, missing array<bigint>, run int"
LOADS = "source_id bigint, records bigint, run int"
RECORDS = ("source_id bigint, page bigint, record_id bigint, doctor_name string, diagnosis_id bigint, "
           "body_temperature double, pulse bigint, run int")
NAMED_SOURCES = 20


class SourcesRefused(RuntimeError):
    """A run ended with sources that lack pages. The loads of all other sources stay."""


def succeeded() -> Column:
    """Whether a fetch has status 200 and one JSON object as its body."""
    return (F.col("status") == 200) & F.coalesce(
        F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT"), F.lit(False))


def needed_pages(total_pages: Column) -> Column:
    """Page 1 and every page up to the total."""
    return F.sequence(F.lit(1).cast("bigint"), F.greatest(F.coalesce(total_pages, F.lit(0)), F.lit(1)).cast("bigint"))


def source_pages(fetches: DataFrame) -> DataFrame:
    """Per source: total_pages (0 if page 1 names none, null without page 1), the pages fetched, and the needed ones missing."""
    total = F.coalesce(F.try_variant_get(F.try_parse_json("body"), "$.total_pages", "bigint"), F.lit(0))
    pages = spread(fetches).withColumn("ok", succeeded())
    found = pages.groupBy("source_id").agg(F.max(F.when(F.col("ok") & (F.col("page") == 1), total)).alias("total_pages"),
                                           F.collect_set(F.when(F.col("ok"), F.col("page"))).alias("fetched"))
    return found.withColumn("missing", F.array_sort(F.array_except(needed_pages(F.col("total_pages")), "fetched")))


def load_whole_sources(spark: SparkSession, fetches: DataFrame, out: str) -> int:
    """One run: load every source whose pages are all there, unless an earlier run has; returns the run's number.

    Raises ``SourcesRefused`` at the end if some lack pages. It names the first of
    them; ``attempts`` names all, with their pages.
    """
    loaded = read_if_written(spark, os.path.join(out, "loads"), LOADS)
    run = (read_if_written(spark, os.path.join(out, "attempts"), ATTEMPTS).agg(F.max("run")).first()[0] or 0) + 1
    attempts, records, loads = (os.path.join(out, name, f"run={run}") for name in ("attempts", "records", "loads"))

    open_fetches = fetches.join(loaded.select("source_id"), "source_id", "left_anti")
    source_pages(open_fetches).write.mode("overwrite").parquet(attempts)
    tried = spark.read.parquet(attempts)
    whole = tried.where(F.size("missing") == 0).select("source_id")
    read_counted_api(open_fetches.join(whole, "source_id", "left_semi")).write.mode("overwrite").parquet(records)
    counts = spark.read.parquet(records).groupBy("source_id").agg(F.count("*").alias("records"))
    whole.join(counts, "source_id", "left").select("source_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
                                                   ).write.mode("overwrite").parquet(loads)

    refused = tried.where(F.size("missing") > 0)
    if count := refused.count():
        names = ", ".join(str(r.source_id) for r in refused.orderBy("source_id").limit(NAMED_SOURCES).collect())
        raise SourcesRefused(f"run {run} refused {count} sources that lack pages: {names}{', ...' * (count > NAMED_SOURCES)}")
    return run


def loaded_records(spark: SparkSession, out: str) -> DataFrame:
    """The records of all loaded sources."""
    loads = read_if_written(spark, os.path.join(out, "loads"), LOADS).select("source_id", "run")
    return read_if_written(spark, os.path.join(out, "records"), RECORDS).join(loads, ["source_id", "run"], "left_semi").drop("run")


def first_answers(fetches: DataFrame) -> DataFrame:
    """From a log of fetches, what a run without retries met: a page's failed fetch where there is one."""
    ok = succeeded()
    failed = fetches.where(~ok)
    return fetches.where(ok).join(failed.select("source_id", "page"), ["source_id", "page"], "left_anti").select(
        *fetches.columns).unionByName(failed)


def load_report(spark: SparkSession, fetches: DataFrame, out: str) -> DataFrame:
    """Per source of a fetch log: total_pages, the needed pages that failed at first, and the run that loaded it with its records."""
    total = source_pages(fetches).select("source_id", "total_pages")
    first = source_pages(first_answers(fetches)).select("source_id", "fetched")
    loads = read_if_written(spark, os.path.join(out, "loads"), LOADS)
    failed = F.array_except(needed_pages(F.col("total_pages")), F.coalesce("fetched", F.array().cast("array<bigint>")))
    return total.join(first, "source_id", "left").join(loads, "source_id", "left").select(
        "source_id", "total_pages", F.array_sort(failed).alias("failed_pages"), F.col("run").alias("loaded_run"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


# Reference SQL (DuckDB) for a load in two runs, the second one with retries.
LOAD_REPORT_SQL = f"""
WITH f AS (SELECT *, status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok FROM vitals_pages),
p AS (SELECT source_id, page, bool_and(ok) AS at_first, bool_or(ok) AS later FROM f GROUP BY ALL),
t AS (SELECT source_id, max(coalesce(try_cast(json_extract(body, '$.total_pages') AS BIGINT), 0)) FILTER (ok AND page = 1) AS total
      FROM (SELECT source_id, page, ok, CASE WHEN ok THEN body END AS body FROM f) GROUP BY 1),
n AS (SELECT source_id, total, unnest(range(1, greatest(coalesce(total, 0), 1) + 1)) AS page FROM t),
s AS (SELECT source_id, any_value(total) AS total, list(page ORDER BY page) FILTER (NOT coalesce(at_first, false)) AS failed,
             bool_and(coalesce(at_first, false)) AS whole, bool_and(coalesce(later, false)) AS whole_later
      FROM n LEFT JOIN p USING (source_id, page) GROUP BY 1),
r AS (SELECT source_id, count(*) AS records FROM ({READ_COUNTED_API_SQL}) GROUP BY 1)
SELECT source_id, total AS total_pages, coalesce(failed, []) AS failed_pages,
       CAST(CASE WHEN whole THEN 1 WHEN whole_later THEN 2 END AS INTEGER) AS loaded_run,
       CASE WHEN whole_later THEN coalesce(records, 0) ELSE 0 END AS records
FROM s LEFT JOIN r USING (source_id)"""
