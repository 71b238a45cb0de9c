"""Streams over landed card-feed files: the transaction table, monthly spend and daily counts.

Landed files hold ``file_name, line_no, line`` rows and arrive in file-name
order; within one micro-batch their order does not matter. Each stream reads the
landing folder with the file source, which records in its checkpoint which files
each micro-batch took, so a restart resumes after the last committed batch.

Sinks are written per micro-batch into ``.../batch_id=N`` with overwrite, and a
batch only ever reads partitions with a smaller id. Replaying batch N after a
failure therefore rewrites exactly what it wrote before: no file is lost or
applied twice.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.text import CENTS, month_key, sum_cents
from cardlake.plans.feed import feed_transactions
from cardlake.session import run_dir, spread
from cardlake.sources.feed import LINES_SCHEMA, feed_records, first_delivery, parse_feed_lines, quarantine


# Every batch whose id is a multiple of this writes the monthly totals of all keys, so later ones read no older batch.
TOTALS_EVERY = 16


def stream_files(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files below ``path`` as a stream, oldest first; without a limit, a batch takes all new files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer, max_batches: int | None = None) -> None:
    """Run a stream over the input that is there, then stop; ``max_batches`` stops it earlier, in mid-run."""
    query = writer.trigger(availableNow=True).start()
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
        query.awaitTermination(0.2)
    query.stop()


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (partition-pruned), or None before the first write."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of an upsert log partitioned by ``batch_id``."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch_id")


def _since_totals(log: DataFrame, last: int) -> DataFrame:
    """The batches of the monthly log from the latest full totals up to batch ``last``."""
    return log.where(F.col("batch_id") >= last - last % TOTALS_EVERY)


class FeedTableWriter:
    """``foreachBatch`` handler: quarantine bad lines, append first deliveries, upsert monthly spend."""

    def __init__(self, out: str, monthly: bool = True):
        self.table = os.path.join(out, "transactions")
        self.quarantine = os.path.join(out, "quarantine")
        self.monthly = os.path.join(out, "monthly_spend") if monthly else None

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        parsed = parse_feed_lines(spread(lines)).cache()
        records = feed_records(parsed, "line")
        no_id = records.where(F.col("TRANSACTION_ID").isNull()).select(
            F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"),
            "line", F.lit("no TRANSACTION_ID").alias("problem"))
        _write_batch(quarantine(parsed).unionByName(no_id), self.quarantine, batch_id)

        delivered = first_delivery(records.drop("line")).cache()
        first = delivered
        earlier = _earlier_batches(spark, self.table, batch_id)
        if earlier is not None:
            # Ids rise with delivery, so their range in this batch lets Parquet skip most earlier files.
            low, high = delivered.agg(F.min("TRANSACTION_ID"), F.max("TRANSACTION_ID")).first()
            near = earlier.where(F.col("TRANSACTION_ID").between(low, high)).select("TRANSACTION_ID")
            present = near.join(delivered.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_semi")
            first = first.join(present, "TRANSACTION_ID", "left_anti")
        new_rows = feed_transactions(first).cache()
        _write_batch(new_rows.withColumn("written_at", F.lit(time.time_ns())), self.table, batch_id)

        if self.monthly:
            delta = (new_rows.where(F.col("CUST_SSN").isNotNull())
                     .groupBy("CUST_SSN", month_key("TIMEID").alias("month"))
                     .agg(F.count(F.lit(1)).alias("_n"), sum_cents("TRANSACTION_VALUE").alias("_v")))
            before = _earlier_batches(spark, self.monthly, batch_id)
            if before is not None:
                before = _since_totals(before, batch_id - 1)
                touched = delta.select("CUST_SSN", "month")
                current = latest_per_key(before.join(touched, ["CUST_SSN", "month"], "left_semi"),
                                         ["CUST_SSN", "month"])
                delta = delta.join(current, ["CUST_SSN", "month"], "left")
            else:
                delta = delta.withColumns({"transactions": F.lit(None).cast("bigint"),
                                           "total_value": F.lit(None).cast(CENTS)})
            upsert = delta.select(
                "CUST_SSN", "month",
                (F.coalesce("transactions", F.lit(0)) + F.col("_n")).alias("transactions"),
                F.when(F.col("total_value").isNull() & F.col("_v").isNull(), F.lit(None).cast(CENTS))
                .otherwise(F.coalesce("total_value", F.lit(0).cast(CENTS))
                           + F.coalesce("_v", F.lit(0).cast(CENTS))).cast(CENTS).alias("total_value"))
            if before is not None and batch_id % TOTALS_EVERY == 0:
                rest = latest_per_key(before, ["CUST_SSN", "month"]).join(touched, ["CUST_SSN", "month"], "left_anti")
                upsert = upsert.unionByName(rest)
            _write_batch(upsert, self.monthly, batch_id)
        parsed.unpersist()
        delivered.unpersist()
        new_rows.unpersist()


def run_card_feed_stream(spark: SparkSession, landing: str, out: str, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = 1, monthly: bool = True, max_batches: int | None = None
                         ) -> str:
    """Process every landed file not yet committed, then stop (``availableNow``).

    ``max_batches`` stops earlier, after that many micro-batches, which is how a
    stop at an arbitrary point is exercised. Returns ``out``.
    """
    checkpoint = checkpoint or os.path.join(out, "_checkpoint")
    writer = FeedTableWriter(out, monthly)
    stream = stream_files(spark, LINES_SCHEMA, landing, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint), max_batches)
    return out


def transaction_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "transactions")).drop("batch_id", "written_at")


def monthly_spend_table(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.parquet(os.path.join(out, "monthly_spend"))
    last = log.agg(F.max("batch_id")).first()[0]
    return latest_per_key(log if last is None else _since_totals(log, last), ["CUST_SSN", "month"])


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "quarantine"))


def daily_window_counts(transactions: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Counts per day, feed batch and write in event-time windows; transactions behind the watermark are dropped.

    The event time is the transaction's day key when it is a real calendar
    date. The watermark trails the latest day seen by ``lateness``; a
    transaction whose day window has already closed is not counted. The
    aggregate is the only stateful operator, so the stream runs in update mode.
    """
    day = F.try_to_date(F.col("TIMEID"), "yyyyMMdd")
    real = F.date_format(day, "yyyyMMdd") == F.col("TIMEID")
    timed = transactions.select(F.when(real, day).cast("timestamp").alias("event_time"),
                                F.col("batch_id").alias("feed_batch"), "written_at").where(F.col("event_time").isNotNull())
    return (timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 day"), "feed_batch", "written_at")
            .agg(F.count(F.lit(1)).alias("transactions")))


def run_feed_daily_window_stream(spark: SparkSession, feed_out: str, out: str, lateness: str = "3 days",
                                 max_files_per_trigger: int = 16) -> DataFrame:
    """Stream daily counts from the transaction table that ``run_card_feed_stream`` appends to.

    Reading that table (one folder per feed micro-batch) rather than the raw
    lines means each transaction counts once, from its first delivery. When the
    feed stream replays a batch, it writes that batch's rows anew; they are counted
    apart, and only the last write of each batch enters the result. Changed days
    are upserted per micro-batch; returns the final day table.
    """
    table_schema = ("TRANSACTION_ID bigint, CUST_CC_NO string, TIMEID string, CUST_SSN bigint, "
                    "BRANCH_CODE bigint, TRANSACTION_TYPE string, TRANSACTION_VALUE double, written_at bigint, "
                    "batch_id bigint")
    transactions = (spark.readStream.schema(table_schema).option("maxFilesPerTrigger", max_files_per_trigger)
                    .parquet(os.path.join(feed_out, "transactions")))
    windows = daily_window_counts(transactions, lateness)
    table = os.path.join(out, "daily_counts")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(F.to_date(F.col("window.start")).alias("day"), "feed_batch", "written_at",
                                  "transactions"), table, batch_id)

    run_available(windows.writeStream.outputMode("update").foreachBatch(upsert)
                  .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    newest = F.max_by("transactions", F.struct("written_at", "batch_id")).alias("transactions")
    return (spark.read.parquet(table).groupBy("day", "feed_batch").agg(newest)
            .groupBy("day").agg(F.sum("transactions").alias("transactions")))


def new_stream_dir(spark: SparkSession, name: str) -> str:
    return run_dir(spark, name)
