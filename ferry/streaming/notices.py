"""Notices of finished runs, from the change log and the request log as two streams.

A notice goes to the client that asked for the run: the sender of the job's
latest run request at or before the run's end. Either side may arrive first.
So both streams are kept as one table of events, and each batch answers again
for the jobs it touches. What differs from the notice sent before goes out as
a correction, everything new as a notice; all else stays unsaid.

Events repeat harmlessly, as they are told apart by their ids, and the notices
of a batch replace themselves when the batch is replayed. So a stop at any
point neither loses nor repeats a notice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferry.functions.times import parse_utc, utc_date
from ferry.operators.asof import running
from ferry.operators.ledger import FINISHED_STATUSES
from ferry.operators.ledger_store import CHANGE_SCHEMA, path_exists
from ferry.operators.requests import string_field
from ferry.session import join_path
from ferry.streaming.ledger import file_stream

# Events and notices are stored by hash buckets of the job id; a batch reads only those it touches.
BUCKETS = 64

_EVENT = ("job_id string, at timestamp, request_id bigint, client_id bigint, change_id bigint, status string, "
          "record_count bigint, message string")
NOTICE_COLUMNS = ["change_id", "job_id", "client_id", "status", "finished_at", "record_count", "message"]
_NOTICE = ("change_id bigint, job_id string, client_id bigint, status string, finished_at timestamp, "
           "record_count bigint, message string")


def finishes(changes: DataFrame) -> DataFrame:
    """Every COMPLETED or FAILED change as an event."""
    return changes.where(F.col("status").isin(*FINISHED_STATUSES)).select(
        "job_id", parse_utc("updated_at").alias("at"), F.lit(None).cast("bigint").alias("request_id"),
        F.lit(None).cast("bigint").alias("client_id"), "change_id", "status", "record_count",
        F.substring_index("error_message", "\n", 1).alias("message"))


def run_requests(calls: DataFrame) -> DataFrame:
    """Every request to run a job as an event."""
    asked = calls.where((F.col("method") == "POST") & (F.col("resource") == "/jobs")).select(
        string_field(F.col("body"), "jobId").alias("job_id"), F.col("received_at").alias("at"),
        F.col("call_id").alias("request_id"), "client_id")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in _EVENT.split(", ")[4:])]
    return asked.where("job_id IS NOT NULL").select("*", *nothing)


def answered(events: DataFrame) -> DataFrame:
    """A notice for every finish among the events, addressed to the client that asked for the run.

    The latest request is found per job and day, with that of earlier days carried in.
    """
    events = events.dropDuplicates(["request_id", "change_id"])
    request = F.when(F.col("request_id").isNotNull(), F.struct("at", "request_id", "client_id"))
    # A request at the very moment of the end counts, so requests come first.
    timed = events.where("at IS NOT NULL").withColumn("_day", utc_date("at")).withColumn(
        "_finish", F.col("change_id").isNotNull())
    timed = running(timed, ["job_id"], "_day", ["at", "_finish"], request, "max", "asked").where("_finish")
    untimed = events.where("at IS NULL AND change_id IS NOT NULL").withColumn("asked", F.lit(None))
    found = timed.select(*events.columns, "asked").unionByName(
        untimed.withColumn("asked", F.lit(None).cast(timed.schema["asked"].dataType)))
    return found.withColumn("client_id", F.col("asked.client_id")).withColumnRenamed("at", "finished_at").select(
        NOTICE_COLUMNS)


def _latest(notices: DataFrame) -> DataFrame:
    return (notices.groupBy("change_id").agg(F.max_by(F.struct(*NOTICE_COLUMNS), "batch").alias("n"))
            .select("n.*"))


def _read(spark: SparkSession, schema: str, path: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def notify(spark: SparkSession, folder: str, buckets: int = BUCKETS):
    """A ``foreachBatch`` function that adds events to ``folder`` and writes the notices they call for."""
    events, notices = join_path(folder, "events"), join_path(folder, "notices")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64("job_id"), F.lit(buckets)).cast("int")).persist()
        try:
            touched = [r.bucket for r in batch.select("bucket").distinct().collect()]  # at most ``buckets``
            batch.write.mode("append").partitionBy("bucket").parquet(events)
            jobs = batch.select("job_id").distinct()
            seen = _read(spark, f"{_EVENT}, bucket int", events).where(F.col("bucket").isin(touched))
            now = answered(seen.drop("bucket").join(jobs, "job_id", "left_semi"))
            if path_exists(spark, notices):
                sent = _read(spark, f"{_NOTICE}, batch bigint, bucket int", notices).where(
                    F.col("bucket").isin(touched) & (F.col("batch") < batch_id))
                now = now.join(_latest(sent).select(F.col("change_id").alias("_sent"), F.col("client_id").alias("_to")),
                               F.col("change_id") == F.col("_sent"), "left")
                now = now.where("_sent IS NULL OR NOT client_id <=> _to").drop("_sent", "_to")
            (now.withColumn("batch", F.lit(batch_id).cast("bigint"))
             .withColumn("bucket", F.pmod(F.xxhash64("job_id"), F.lit(buckets)).cast("int"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch", "bucket").parquet(notices))
        finally:
            batch.unpersist()
    return write


def follow_results(spark: SparkSession, changes: tuple[str, str | None], calls: tuple[str, str | None],
                   calls_schema: StructType, checkpoint: str, folder: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow both logs, each a folder and a file-name filter, and keep the notices below ``folder``."""
    finished = finishes(file_stream(spark, CHANGE_SCHEMA, changes[1], max_files_per_trigger).parquet(changes[0]))
    asked = run_requests(file_stream(spark, calls_schema, calls[1], max_files_per_trigger).parquet(calls[0]))
    writer = (finished.unionByName(asked).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(notify(spark, folder)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def notice_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every notice and correction as it went out, with its ``batch``."""
    return _read(spark, f"{_NOTICE}, batch bigint, bucket int", join_path(folder, "notices")).drop("bucket")


def current_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The notice that holds for every finished run."""
    return _latest(notice_log(spark, folder))
