"""Customer change requests as a stream of keyed upserts into the customer table.

The table is kept as numbered versions. Each micro-batch merges its edits into the
current version and writes the next one, so readers always find a whole, compacted
table. Next to each customer's columns, ``edited`` notes the request that set each
of them last, by request time and then edit id: an edit that arrives late cannot override a
later request, and a repeated one changes nothing. Batch N writes version N + 1; when
it is replayed after its version was committed, it has nothing left to do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.text import strip_ws
from cardlake.plans.cleaning import CUSTOMER_COLUMNS
from cardlake.plans.warehouse import EDITABLE_FIELDS
from cardlake.sources.versions import current_version, read_version, write_version
from cardlake.streaming.feed_stream import run_available, stream_files
from cardlake.tables import RAW_LAYOUTS

EDIT_SCHEMA = RAW_LAYOUTS["cust_edits"]


def _request(edit: Column) -> Column:
    return F.struct(edit["REQUESTED_AT"].alias("REQUESTED_AT"), edit["EDIT_ID"].alias("EDIT_ID"))


def unedited(customers: DataFrame) -> DataFrame:
    """Customers with no edit noted yet."""
    never = F.lit(None).cast("struct<REQUESTED_AT:timestamp_ntz,EDIT_ID:bigint>")
    return customers.withColumn("edited", F.struct(*(never.alias(c) for c in EDITABLE_FIELDS.values())))


def merge_edits(customers: DataFrame, edits: DataFrame) -> DataFrame:
    """``customers`` (with ``edited``) after a batch of edits; per column, the latest request so far holds.

    The edits are reduced to one row per customer before the join. Edits to unknown
    customers or fields change nothing.
    """
    def latest(field: str) -> Column:
        return F.max(F.when(F.col("FIELD") == field, F.struct("REQUESTED_AT", "EDIT_ID", strip_ws("NEW_VALUE").alias("value"))))

    batch = edits.where(F.col("FIELD").isin(list(EDITABLE_FIELDS))).groupBy("SSN").agg(
        *(latest(field).alias(f"new_{column}") for field, column in EDITABLE_FIELDS.items()))
    values, requests = {}, []
    for column in EDITABLE_FIELDS.values():
        new, old = F.col(f"new_{column}"), F.col("edited")[column]
        newer = new.isNotNull() & (old.isNull() | (_request(new) > old))
        values[column] = F.when(newer, new["value"]).otherwise(F.col(column))
        requests.append(F.when(newer, _request(new)).otherwise(old).alias(column))
    return customers.join(batch, "SSN", "left").select(
        *(values[c].alias(c) if c in values else F.col(c) for c in CUSTOMER_COLUMNS), F.struct(*requests).alias("edited"))


def run_customer_edit_stream(spark: SparkSession, customers: DataFrame, edits_landing: str, out: str,
                             max_files_per_trigger: int | None = None, max_batches: int | None = None) -> str:
    """Merge every landed edit file not yet committed into the customer table below ``out``, then stop.

    ``customers`` is the table to start from; it is read in the first run only. Every
    batch writes the table anew, so let one batch take many files.
    """
    table = os.path.join(out, "customers")
    if current_version(spark, table) is None:
        write_version(unedited(customers), table, 0)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if current_version(spark, table) == batch_id:
            write_version(merge_edits(read_version(spark, table, batch_id), batch), table, batch_id + 1)

    stream = stream_files(spark, EDIT_SCHEMA, edits_landing, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(out, "_checkpoint")), max_batches)
    return out


def customer_table(spark: SparkSession, out: str) -> DataFrame:
    """The current customer table."""
    return read_version(spark, os.path.join(out, "customers")).select(*CUSTOMER_COLUMNS)
