"""Records from fetched API pages: next-marker paging (characters) and counted paging (vitals).

Input tables hold one row per fetch: an id for the crawl or source, the page
number, the HTTP status and the body. Failed fetches are followed by a
successful refetch, and crawls may fetch pages beyond the last one; these
readers take each page once from its status-200 fetch and stop where a client
walking the pages would stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.json import json_integer, json_number
from cardlake.session import checkpointed, spread

CHARACTER_PAGE_SCHEMA = (
    "info struct<count: bigint, pages: bigint, next: string, prev: string>, "
    "results array<struct<id: bigint, name: string, status: string, species: string, type: string, "
    "gender: string, origin: struct<name: string>, episode: array<string>>>")


def successful_pages(pages: DataFrame, id_col: str) -> DataFrame:
    """Each page's status-200 fetch; a page is fetched again only after a failure, so there is one at most."""
    return spread(pages.where(F.col("status") == 200).select(id_col, "page", "body"))


def read_api_until_last(char_pages: DataFrame) -> DataFrame:
    """Character records from page 1 up to each crawl's last page.

    The last page is the first whose ``results`` is empty or whose ``info.next``
    is null or absent; pages after it are ignored. The stop page per crawl is a
    small aggregate joined back to the pages.
    """
    parsed = successful_pages(char_pages, "crawl_id").select(
        "crawl_id", "page", F.from_json("body", CHARACTER_PAGE_SCHEMA).alias("doc"))
    terminal = (F.coalesce(F.size(F.col("doc.results")), F.lit(0)) <= 0) | F.col("doc.info.next").isNull()
    stops = parsed.where(terminal).groupBy("crawl_id").agg(F.min("page").alias("_last"))
    read = parsed.join(stops, "crawl_id", "left").where(
        (F.col("page") >= 1) & (F.col("_last").isNull() | (F.col("page") <= F.col("_last"))))
    records = read.select("crawl_id", "page", F.explode("doc.results").alias("r"))
    episode = F.col("r.episode")
    return records.select(
        "crawl_id", "page", F.col("r.id").alias("id"), F.col("r.name").alias("name"),
        F.col("r.status").alias("status"), F.col("r.species").alias("species"),
        F.when(episode.isNull(), F.lit(0)).otherwise(F.size(episode)).cast("int").alias("episode_count"))


def episode_count_range(char_pages: DataFrame, species: str = "Human", status: str = "Alive",
                        ignore_status_case: bool = False) -> DataFrame:
    """Per crawl, the fewest and most episodes of matching characters; 0 and 0 when none match."""
    records = read_api_until_last(char_pages)
    status_col = F.collate(F.col("status"), "UTF8_LCASE") if ignore_status_case else F.col("status")
    matching = records.where((F.col("species") == species) & (status_col == status))
    ranges = matching.groupBy("crawl_id").agg(F.min("episode_count").alias("_lo"),
                                              F.max("episode_count").alias("_hi"))
    crawls = char_pages.select("crawl_id").distinct()
    return crawls.join(ranges, "crawl_id", "left").select(
        "crawl_id", F.coalesce("_lo", F.lit(0)).cast("int").alias("min_episodes"),
        F.coalesce("_hi", F.lit(0)).cast("int").alias("max_episodes"))


def counted_records(vitals_pages: DataFrame) -> DataFrame:
    """The JSON objects in ``data`` on pages 1 to ``total_pages`` of each source (read from its page 1).

    Columns: source_id, page, record_no (the place in ``data`` from 1, other elements
    counted too) and record (VARIANT, so JSON types can be checked).
    """
    pages = successful_pages(vitals_pages, "source_id").select(
        "source_id", "page", F.try_parse_json("body").alias("doc"))
    totals = pages.where(F.col("page") == 1).select(
        "source_id", F.try_variant_get("doc", "$.total_pages", "bigint").alias("_total"))
    read = pages.join(totals, "source_id").where((F.col("page") >= 1) & (F.col("page") <= F.col("_total")))
    elements = read.select("source_id", "page", F.posexplode(F.try_variant_get("doc", "$.data", "array<variant>"))
                           .alias("_place", "record"))
    return elements.where(F.coalesce(F.schema_of_variant("record").startswith("OBJECT"), F.lit(False))).select(
        "source_id", "page", (F.col("_place") + 1).alias("record_no"), "record")


def read_counted_api(vitals_pages: DataFrame) -> DataFrame:
    """The vitals records of each source.

    A diagnosis id must be a JSON integer and a temperature a JSON number (quoted
    numbers and booleans give null).
    """
    e = F.col("record")
    return counted_records(vitals_pages).select(
        "source_id", "page",
        F.try_variant_get(e, "$.id", "bigint").alias("record_id"),
        F.try_variant_get(e, "$.doctor.name", "string").alias("doctor_name"),
        json_integer(e, "$.diagnosis.id").alias("diagnosis_id"),
        json_number(e, "$.vitals.bodyTemperature").alias("body_temperature"),
        F.try_variant_get(e, "$.vitals.pulse", "bigint").alias("pulse"))


def flatten_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """One row per field of each VARIANT ``record``, whatever fields it has and however deep they lie.

    Objects are opened level by level until none is left; the number of levels
    follows from the data. Columns: ``keys``, field (the names on its path, joined by
    dots), kind (string, number, boolean or array), number and text (an array as
    JSON). Null values and empty objects give no row.
    """
    spark, flat = records.sparkSession, None
    level = records.select(*keys, F.lit("").alias("path"), F.col("record").alias("value"))
    while flat is None or not level.isEmpty():
        opened = level.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).select("key", F.col("value").alias("inner")))
        found = checkpointed(opened.select(*keys, F.concat("path", "key").alias("field"), F.col("inner").alias("value"),
                                           F.schema_of_variant("inner").alias("type")).where("type <> 'VOID'"))
        is_object = F.col("type").startswith("OBJECT")
        flat = found.where(~is_object) if flat is None else flat.unionByName(found.where(~is_object))
        level = found.where(is_object).select(*keys, F.concat("field", F.lit(".")).alias("path"), "value")
    kind = (F.when(F.col("type") == "STRING", "string").when(F.col("type") == "BOOLEAN", "boolean")
            .when(F.col("type").startswith("ARRAY"), "array").otherwise("number"))
    return flat.withColumn("kind", kind).select(
        *keys, "field", "kind", F.when(F.col("kind") == "number", F.try_variant_get("value", "$", "double")).alias("number"),
        F.when(F.col("kind") == "array", F.to_json("value")).when(F.col("kind") != "number", F.try_variant_get("value", "$", "string"))
        .alias("text"))


def records_with_diagnosis(vitals_pages: DataFrame, diagnosis: int) -> DataFrame:
    """The records whose diagnosis id is that JSON number; text, null, or a missing diagnosis never match."""
    return counted_records(vitals_pages).where(json_number("record", "$.diagnosis.id") == diagnosis)


def one_column_per_field(fields: DataFrame, keys: list[str]) -> DataFrame:
    """Flattened records as a wide table of text, with a column for each field that any record has.

    Dots become underscores. Columns whose names then differ in case at most are numbered.
    """
    names = [r.field for r in fields.select("field").distinct().orderBy("field").collect()]  # the API's layout, not its data
    wide = fields.groupBy(*keys).pivot("field", names).agg(F.first(F.coalesce("text", F.col("number").cast("string"))))
    taken: dict[str, int] = {k.lower(): 1 for k in keys}
    columns = []
    for name in names:
        plain = name.replace(".", "_")
        taken[plain.lower()] = taken.get(plain.lower(), 0) + 1
        columns.append(plain if taken[plain.lower()] == 1 else f"{plain}_{taken[plain.lower()]}")
    return wide.toDF(*keys, *columns)


def temperature_range(vitals_pages: DataFrame) -> DataFrame:
    """Lowest and highest temperature, truncated to integers, per source, doctor and diagnosis."""
    records = read_counted_api(vitals_pages).where(
        F.col("doctor_name").isNotNull() & F.col("diagnosis_id").isNotNull()
        & F.col("body_temperature").isNotNull())
    return records.groupBy("source_id", "doctor_name", "diagnosis_id").agg(
        F.min("body_temperature").cast("int").alias("min_temp"),
        F.max("body_temperature").cast("int").alias("max_temp"))


def api_fetches(char_pages: DataFrame, vitals_pages: DataFrame) -> DataFrame:
    """Both fetch logs in one layout: api, source_id, page, status, body."""
    return (char_pages.select(F.lit("characters").alias("api"), F.col("crawl_id").alias("source_id"), "page",
                              "status", "body")
            .unionByName(vitals_pages.select(F.lit("vitals").alias("api"), "source_id", "page", "status", "body")))


def landed_pages(fetches: DataFrame) -> DataFrame:
    """Successful fetches to land: api, source_id, page and the body unchanged."""
    return fetches.where(F.col("status") == 200).select("api", "source_id", "page", "body")


def failed_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where(F.col("status") != 200).select("api", "source_id", "page", "status").distinct()


# Reference SQL (DuckDB).
_CHARACTER_RECORDS = """
WITH ok AS (SELECT DISTINCT crawl_id, page, body FROM char_pages WHERE status = 200),
stops AS (SELECT crawl_id, min(page) AS last_page FROM ok
          WHERE coalesce(json_array_length(body, '$.results'), 0) = 0 OR json_extract_string(body, '$.info.next') IS NULL
          GROUP BY crawl_id),
pages AS (SELECT ok.* FROM ok LEFT JOIN stops USING (crawl_id)
          WHERE ok.page >= 1 AND (stops.last_page IS NULL OR ok.page <= stops.last_page)),
recs AS (SELECT crawl_id, page, unnest(from_json(json_extract(body, '$.results'), '["json"]')) AS r FROM pages)
SELECT crawl_id, page, CAST(json_extract(r, '$.id') AS BIGINT) AS id, json_extract_string(r, '$.name') AS name,
       json_extract_string(r, '$.status') AS status, json_extract_string(r, '$.species') AS species,
       CAST(coalesce(json_array_length(r, '$.episode'), 0) AS INTEGER) AS episode_count
FROM recs"""
READ_API_UNTIL_LAST_SQL = _CHARACTER_RECORDS
EPISODE_COUNT_RANGE_SQL = f"""WITH recs AS ({_CHARACTER_RECORDS}),
m AS (SELECT crawl_id, min(episode_count) AS lo, max(episode_count) AS hi FROM recs
      WHERE species = 'Human' AND status = 'Alive' GROUP BY crawl_id)
SELECT c.crawl_id, CAST(coalesce(m.lo, 0) AS INTEGER) AS min_episodes, CAST(coalesce(m.hi, 0) AS INTEGER) AS max_episodes
FROM (SELECT DISTINCT crawl_id FROM char_pages) c LEFT JOIN m USING (crawl_id)"""
READ_COUNTED_API_SQL = """
WITH ok AS (SELECT DISTINCT source_id, page, body FROM vitals_pages WHERE status = 200 AND json_valid(body)),
totals AS (SELECT source_id, try_cast(json_extract(body, '$.total_pages') AS BIGINT) AS total FROM ok WHERE page = 1),
pages AS (SELECT ok.* FROM ok JOIN totals USING (source_id) WHERE ok.page >= 1 AND ok.page <= totals.total),
elems AS (SELECT source_id, page, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS e FROM pages)
SELECT source_id, page, try_cast(json_extract(e, '$.id') AS BIGINT) AS record_id,
       json_extract_string(e, '$.doctor.name') AS doctor_name,
       CASE WHEN json_type(e, '$.diagnosis.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.diagnosis.id') AS BIGINT) END
           AS diagnosis_id,
       CASE WHEN json_type(e, '$.vitals.bodyTemperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(e, '$.vitals.bodyTemperature') AS DOUBLE) END AS body_temperature,
       try_cast(json_extract(e, '$.vitals.pulse') AS BIGINT) AS pulse
FROM elems WHERE json_type(e) = 'OBJECT'"""
TEMPERATURE_RANGE_SQL = f"""WITH r AS ({READ_COUNTED_API_SQL})
SELECT source_id, doctor_name, diagnosis_id, CAST(trunc(min(body_temperature)) AS INTEGER) AS min_temp,
       CAST(trunc(max(body_temperature)) AS INTEGER) AS max_temp
FROM r WHERE doctor_name IS NOT NULL AND diagnosis_id IS NOT NULL AND body_temperature IS NOT NULL
GROUP BY 1, 2, 3"""
LAND_API_PAGES_SQL = """
SELECT DISTINCT 'characters' AS api, crawl_id AS source_id, page, status FROM char_pages WHERE status <> 200
UNION SELECT DISTINCT 'vitals', source_id, page, status FROM vitals_pages WHERE status <> 200"""
