"""Conversion of files as they land: registered, converted and recorded once each, with no manual start.

The listing of the input bucket is followed as a stream. Every batch of files
goes through the ledger: files that no job knows become PENDING jobs, jobs
that nobody has started become RUNNING under the batch's own run id, and
:func:`ferry.plans.conversion.convert_many` converts them and appends one
result each. A batch that is replayed after a stop has the same run id, so it
finds what is registered and started already and goes on with the rest.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferry.functions.keys import UPLOAD_PREFIX
from ferry.operators.convert import RUN_PREFIX
from ferry.operators.ledger import STATUS_PENDING, STATUS_RUNNING, fold_jobs
from ferry.operators.ledger_store import Ledger
from ferry.plans.conversion import convert_many
from ferry.plans.intake import register_files
from ferry.streaming.ledger import file_stream


def job_of_each_key(changes: DataFrame) -> DataFrame:
    """``object_key, job_id``: the smallest job id of those with a change that sets the key as input key."""
    return (changes.where("input_key IS NOT NULL").groupBy(F.col("input_key").alias("object_key"))
            .agg(F.min("job_id").alias("job_id")))


def unstarted_jobs(files: DataFrame, changes: DataFrame, run_id: str) -> DataFrame:
    """A RUNNING change for the job of every file, if that has no change but PENDING ones."""
    jobs = files.join(job_of_each_key(changes), "object_key").select("job_id").distinct()
    started = changes.where(F.col("status") != STATUS_PENDING)
    return jobs.join(started, "job_id", "left_anti").select(
        "job_id", F.lit(STATUS_RUNNING).alias("status"), F.lit(run_id).alias("run_id"))


def _runs_of(checkpoint: str) -> str:
    """Start of the run ids of the stream with this checkpoint."""
    return f"{RUN_PREFIX}{md5(checkpoint.encode()).hexdigest()[:12]}-"


def convert_batch(spark: SparkSession, ledger: Ledger, payload, output_root: str, checkpoint: str):
    """A ``foreachBatch`` function that takes a batch of landed files through the ledger."""
    def convert(batch: DataFrame, batch_id: int) -> None:
        files = batch.where(F.col("object_key").startswith(UPLOAD_PREFIX)).persist()
        try:
            run_id = f"{_runs_of(checkpoint)}{batch_id}"
            register_files(spark, ledger, files)
            ledger.append(lambda changes: unstarted_jobs(files, changes, run_id))
            convert_many(spark, ledger, payload, files, output_root, run_id=run_id)
        finally:
            files.unpersist()
    return convert


def convert_landings(spark: SparkSession, listing: tuple[str, str | None], schema: StructType, ledger: Ledger, payload,
                     output_root: str, checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow a bucket listing, a folder and a file-name filter, and convert the files it tells of.

    ``payload`` is as for :func:`ferry.plans.conversion.convert_many`. One stream at a time may use a checkpoint.
    """
    writer = (file_stream(spark, schema, listing[1], max_files_per_trigger).parquet(listing[0]).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(convert_batch(spark, ledger, payload, output_root, checkpoint)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_results(ledger: Ledger, checkpoint: str) -> DataFrame:
    """``object_key, job_id, status, record_count, output_key, error_message`` of every file the stream took on."""
    ours = F.col("run_id").startswith(_runs_of(checkpoint))
    changes = ledger.changes()
    jobs = changes.where(ours).select("job_id").distinct()
    return fold_jobs(changes.join(jobs, "job_id", "left_semi")).select(
        F.col("input_key").alias("object_key"), "job_id", "status", "record_count", "output_key", "error_message")
