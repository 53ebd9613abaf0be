"""Job-list polls per minute from the API log as a stream.

Every poll counts in the end, however late it arrives, so the polls are kept as
a table by day, and each batch counts again the minutes it touches. Repeated deliveries
of a request are told apart by its id.

Besides, every minute is finished at some point: once a request of any kind has
been seen that arrived ten minutes or more after its end. What was counted by
then is appended to a table of its own and never changed. Whatever a batch
writes replaces itself when the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferry.functions.times import MICROS_PER_MINUTE, utc_date, utc_minute
from ferry.operators.ledger_store import path_exists
from ferry.session import join_path
from ferry.streaming.ledger import file_stream

LATENESS_MINUTES = 10

_POLLS = "call_id bigint, client_id bigint, window_start timestamp, batch bigint, day date"
_COUNTS = "window_start timestamp, polls bigint, clients bigint"


def _is_poll() -> Column:
    return (F.col("method") == "GET") & (F.col("resource") == "/jobs")


def _per_minute(polls: DataFrame) -> DataFrame:
    # Per client first, so that no task holds all clients of a busy minute.
    per_client = polls.dropDuplicates(["call_id"]).groupBy("window_start", "client_id").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("window_start").agg(F.sum("n").alias("polls"), F.count("client_id").alias("clients"))


def count_batch(spark: SparkSession, folder: str):
    """A ``foreachBatch`` function that counts the polls of a batch of requests below ``folder``."""
    polls, counts, finished, clock = (join_path(folder, x) for x in ("polls", "counts", "finished", "clock"))

    def count(batch: DataFrame, batch_id: int) -> None:
        def replace(rows: DataFrame, table: str) -> None:
            rows.write.mode("overwrite").parquet(join_path(table, f"batch={batch_id}"))

        batch = batch.persist()
        try:
            mine = batch.where(_is_poll()).select("call_id", "client_id", utc_minute("received_at").alias("window_start"))
            mine = mine.withColumn("batch", F.lit(batch_id).cast("bigint")).withColumn("day", utc_date("window_start"))
            (mine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch", "day").parquet(polls))
            days = [r.day for r in mine.select("day").distinct().collect()]
            seen = spark.read.schema(_POLLS).parquet(polls).where(F.col("batch") <= batch_id)
            touched = mine.select("window_start").distinct()
            replace(_per_minute(seen.where(F.col("day").isin(days)).join(touched, "window_start", "left_semi")), counts)

            before = None
            if path_exists(spark, clock):
                before = (spark.read.schema("latest timestamp, batch bigint").parquet(clock)
                          .where(F.col("batch") < batch_id).agg(F.max("latest")).first()[0])
            latest = batch.agg(F.greatest(F.max("received_at"), F.lit(before).cast("timestamp")).alias("latest"))
            replace(latest, clock)
            end = F.unix_micros("window_start") + (1 + LATENESS_MINUTES) * MICROS_PER_MINUTE
            due = end <= F.unix_micros(F.lit(latest.first()[0]).cast("timestamp"))
            if before is not None:
                due &= end > F.unix_micros(F.lit(before).cast("timestamp"))
                seen = seen.where(F.col("day") >= F.date_sub(utc_date(F.lit(before).cast("timestamp")), 1))
            replace(_per_minute(seen.where(due)), finished)
        finally:
            batch.unpersist()
    return count


def follow_polls(spark: SparkSession, source: str, schema: StructType, folder: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> StreamingQuery:
    """Follow the request log below ``source`` and keep its poll counts below ``folder``."""
    calls = file_stream(spark, schema, glob, max_files_per_trigger).parquet(source)
    writer = (calls.select("call_id", "client_id", "method", "resource", "received_at").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(count_batch(spark, folder)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def finished_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every finished minute as it was counted when it was finished."""
    return spark.read.schema(_COUNTS).parquet(join_path(folder, "finished")).drop("batch")


def poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest count of every minute with a poll."""
    counts = spark.read.schema(f"{_COUNTS}, batch bigint").parquet(join_path(folder, "counts"))
    latest = counts.groupBy("window_start").agg(F.max_by(F.struct("polls", "clients"), "batch").alias("r"))
    return latest.select("window_start", "r.polls", "r.clients")
