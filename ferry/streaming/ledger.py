"""The job ledger as a stream.

``follow_jobs`` keeps every job's current record in the streaming state
store: the fold is a per-job maximum of ``(version, change_id, value)``
structs, which is what a streaming aggregation keeps natively. A late change
with a lower version cannot undo a newer value, repeated deliveries change
nothing, and no watermark is needed or wanted, since any job may be re-run.
With update output, each trigger emits the jobs it changed; the sink stores
them per batch id, so a replayed batch overwrites itself instead of adding
rows, and now and then writes the record of every job, so that readers need
only the last of these and the batches after it. For large ledgers the RocksDB state store provider is the one to
configure on the cluster.

``merge_into_snapshot`` keeps a stored jobs table instead, partitioned by a
hash bucket of the job id: each batch of changes is folded and merged into
the buckets it touches, and only those are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.functions.times import parse_utc
from ferry.operators.ledger import FOLDED_ATTRIBUTES, fold_stamped, merge_stamped, unstamp
from ferry.operators.ledger_store import CHANGE_SCHEMA, path_exists
from ferry.session import file_system, join_path

WATCHED = ("status", "file_name", "updated_at", "output_key", "error_message", "record_count")


def _stamp(c: str):
    v = F.col(c)
    return F.max(F.when(v.isNotNull(), F.struct("version", "change_id", v.alias("v")))).alias(c)


# Every so many batches the sink of ``follow_jobs`` takes the record of every job, not just changed ones.
FULL_EVERY = 100


def _finished_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """The batches below ``folder`` whose write has ended: path by batch id."""
    marks, fs = file_system(spark, join_path(folder, "batch=*", "_SUCCESS"))
    paths = [mark.getPath().getParent() for mark in fs.globStatus(marks) or []]
    return {int(p.getName().partition("=")[2]): p.toString() for p in paths}


def _last_emitted(spark: SparkSession, sink: str) -> DataFrame:
    """``job_id, batch_id`` and the stamped attributes, one row per job.

    Reads the last full record of all jobs and the batches after it.
    """
    full = _finished_batches(spark, join_path(sink, "full"))
    since = max(full, default=-1)
    changed = _finished_batches(spark, join_path(sink, "changed"))
    paths = [full[since]] if full else []
    emitted = spark.read.parquet(*paths, *(path for batch, path in changed.items() if batch > since))
    return (emitted.groupBy("job_id").agg(F.max(F.struct("batch_id", *WATCHED)).alias("r"))
            .select("job_id", "r.*"))


def _write_batch(spark: SparkSession, sink: str, full_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(join_path(sink, "changed", f"batch={batch_id}")))
        full = join_path(sink, "full")
        if (batch_id + 1) % full_every == 0 and batch_id not in _finished_batches(spark, full):
            _last_emitted(spark, sink).write.mode("overwrite").parquet(join_path(full, f"batch={batch_id}"))
    return write


def file_stream(spark: SparkSession, schema, glob: str | None, max_files: int | None = None):
    """A reader that follows the files of a folder; ``glob`` picks them by name."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def follow_jobs(spark: SparkSession, source: str, checkpoint: str, sink: str,
                available_now: bool = True, max_files_per_trigger: int | None = None,
                glob: str | None = None, full_every: int = FULL_EVERY) -> StreamingQuery:
    """Start following the change log files under ``source``; returns the running query.

    A sink belongs to one checkpoint.
    """
    changes = file_stream(spark, CHANGE_SCHEMA, glob, max_files_per_trigger).parquet(source)
    state = changes.groupBy("job_id").agg(*[_stamp(c) for c in WATCHED])
    writer = (state.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_write_batch(spark, sink, full_every)))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="5 seconds")
    return writer.start()


def followed_jobs(spark: SparkSession, sink: str) -> DataFrame:
    """The latest emitted record of every job, times parsed as UTC."""
    return _last_emitted(spark, sink).select(
        "job_id",
        F.col("status")["v"].alias("status"),
        F.col("file_name")["v"].alias("file_name"),
        parse_utc(F.col("updated_at")["v"]).alias("updated_at"),
        F.col("output_key")["v"].alias("output_key"),
        F.col("error_message")["v"].alias("error_message"),
        F.col("record_count")["v"].alias("record_count"))


# Hash buckets of a new jobs table; a batch rewrites only those it touches.
JOB_BUCKETS = 256


def _bucketed(jobs: DataFrame, buckets: int) -> DataFrame:
    return (jobs.withColumn("buckets", F.lit(buckets))
            .withColumn("bucket", F.pmod(F.xxhash64("job_id"), F.lit(buckets)).cast("int")))


def merge_into_snapshot(spark: SparkSession, table: str, staging: str, buckets: int = JOB_BUCKETS):
    """A ``foreachBatch`` function merging each batch of changes into ``table``.

    The table is partitioned by a hash bucket of ``job_id``. A batch is
    folded, merged with the stored rows of the buckets it touches, staged,
    and written back with dynamic partition overwrite, which replaces only
    those buckets. A stop during that last step can leave some of them missing,
    so a replayed batch whose staged copy is complete writes that copy again
    and does not look at the table.

    ``buckets`` holds for a new table; each table keeps its number in its
    rows. Take so many that one batch's jobs touch only a part of them.
    """
    def merged(batch: DataFrame) -> DataFrame:
        changed = fold_stamped(batch, FOLDED_ATTRIBUTES)
        if not path_exists(spark, table):
            return _bucketed(changed, buckets)
        stored = spark.read.schema(_bucketed(changed, buckets).schema).parquet(table)
        row = stored.select("buckets").first()
        number = row.buckets if row else buckets
        touched = _bucketed(changed, number).select("bucket").distinct()
        stored = stored.join(touched, "bucket", "left_semi").drop("bucket", "buckets")
        return _bucketed(merge_stamped(stored, changed), number)

    def merge(batch: DataFrame, batch_id: int) -> None:
        staged = join_path(staging, f"batch={batch_id}")
        if not path_exists(spark, join_path(staged, "_SUCCESS")):
            merged(batch).write.mode("overwrite").parquet(staged)
        (spark.read.parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table))
    return merge


def upsert_jobs(spark: SparkSession, source: str, checkpoint: str, table: str,
                max_files_per_trigger: int | None = None, glob: str | None = None,
                buckets: int = JOB_BUCKETS) -> StreamingQuery:
    """Merge the change log files under ``source`` into the stored jobs table.

    Batches are staged next to the checkpoint, under ``<checkpoint>/staged``.
    """
    reader = file_stream(spark, CHANGE_SCHEMA, glob, max_files_per_trigger)
    return (reader.parquet(source).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge_into_snapshot(spark, table, join_path(checkpoint, "staged"), buckets))
            .trigger(availableNow=True).start())


def stored_jobs(spark: SparkSession, table: str) -> DataFrame:
    """The stored jobs table as current records."""
    return unstamp(spark.read.parquet(table).drop("bucket", "buckets"))
