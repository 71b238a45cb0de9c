"""Jobs over fetched API pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cardlake.plans import api_loads, apis
from cardlake.session import run_dir
from cardlake.sources import files
from cardlake.tables import Tables


def read_api_until_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apis.read_api_until_last(Tables(spark, tables_dir).char_pages)


def episode_count_range(spark: SparkSession, tables_dir: str, species: str = "Human", status: str = "Alive"
                        ) -> DataFrame:
    return apis.episode_count_range(Tables(spark, tables_dir).char_pages, species, status)


def read_counted_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apis.read_counted_api(Tables(spark, tables_dir).vitals_pages)


def temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apis.temperature_range(Tables(spark, tables_dir).vitals_pages)


def land_api_pages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Land every status-200 body as a JSON record and return the failed fetches."""
    out = out or run_dir(spark, "api_landing")
    t = Tables(spark, tables_dir)
    fetches = apis.api_fetches(t.char_pages, t.vitals_pages)
    files.write_json(apis.landed_pages(fetches), out)
    return apis.failed_fetches(fetches)


def vitals_api_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load each vitals source whole or not at all, and report per source which run loaded it.

    The first run takes the answers as they first came. It fails if a source lacks
    pages; a second one then takes the refused sources with their pages fetched again.
    """
    out = out or run_dir(spark, "vitals_load")
    fetches = Tables(spark, tables_dir).vitals_pages
    for answers in (api_loads.first_answers(fetches), fetches.where(api_loads.succeeded())):
        try:
            api_loads.load_whole_sources(spark, answers, out)
            break
        except api_loads.SourcesRefused as refused:
            logging.getLogger(__name__).warning("%s", refused)
    return api_loads.load_report(spark, fetches, out)


def flatten_case_records(spark: SparkSession, tables_dir: str, diagnosis: int = 3, out: str | None = None) -> DataFrame:
    """Every field of the patient records with one diagnosis; also written as a table with a column per field."""
    keys = ["source_id", "page", "record_no"]
    fields = apis.flatten_records(apis.records_with_diagnosis(Tables(spark, tables_dir).vitals_pages, diagnosis), keys)
    files.write_table(apis.one_column_per_field(fields, keys), out or run_dir(spark, "case_records"))
    return fields
