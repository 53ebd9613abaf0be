"""Keeping the output bucket in order: which objects readers should still get."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.times import parse_utc
from ferry.operators.asof import running, version_bucket
from ferry.operators.ledger import STATUS_COMPLETED, STATUS_RUNNING, distinct_changes
from ferry.operators.objects import RUN_PART_PATTERN, with_output_parts
from ferry.plans.sql import CHANGES_CTE, utc
from ferry.session import join_path, new_work_dir
from ferry.sources import tables

UNREFERENCED = "unreferenced"
OTHER_RUN = "other_run"


def _millis(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(1000))


def last_successes(changes: DataFrame) -> DataFrame:
    """``folder, started_ms, ended_ms`` of the last successful run that wrote each output folder.

    The run starts at the job's nearest RUNNING change of a lower version.
    """
    changes = (distinct_changes(changes).select("change_id", "job_id", "version", "status", "output_key", "updated_at")
               .withColumn("_vb", version_bucket()))
    start = F.when(F.col("status") == STATUS_RUNNING, F.struct("version", "change_id", "updated_at"))
    ends = (running(changes, ["job_id"], "_vb", ["version"], start, "max", "start", frame="lower")
            .where((F.col("status") == STATUS_COMPLETED) & F.col("output_key").isNotNull()))
    last = F.max(F.struct("version", "change_id", F.col("start.updated_at").alias("started"), "updated_at"))
    return ends.groupBy(F.col("output_key").alias("folder")).agg(last.alias("r")).select(
        "folder", _millis(parse_utc("r.started")).alias("started_ms"),
        _millis(parse_utc("r.updated_at")).alias("ended_ms"))


def output_verdicts(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """``object_key, size_bytes, keep, reason`` of every object in an output folder.

    Objects go when no successful run names their folder, or when their name says that a run other than the
    last successful one wrote them. Where that run's start or end is unknown, they stay.
    """
    epoch = F.when(F.col("name").rlike(RUN_PART_PATTERN),
                   F.regexp_extract("name", RUN_PART_PATTERN, 1).try_cast("decimal(38,0)"))
    runs = last_successes(changes).withColumn("known", F.lit(True))
    reason = (F.when(F.col("known").isNull(), UNREFERENCED)
              .when((epoch < F.col("started_ms")) | (epoch > F.col("ended_ms")), OTHER_RUN))
    both_times = F.col("started_ms").isNotNull() & F.col("ended_ms").isNotNull()
    reason = F.when(F.col("known").isNull() | both_times, reason)
    return (with_output_parts(objects).where("folder IS NOT NULL").join(runs, "folder", "left")
            .select("object_key", "size_bytes", reason.isNull().alias("keep"), reason.alias("reason")))


def prune_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Decide which output objects to delete, and write those down with the reason as a table.

    Nothing is deleted here: the table ``deletions`` is for whoever owns the bucket.
    """
    work = new_work_dir(spark, "prune_outputs")
    verdicts = join_path(work, "verdicts")
    output_verdicts(tables.output_objects(spark, root), tables.job_changes(spark, root)).write.parquet(verdicts)
    decided = spark.read.parquet(verdicts)
    decided.where("NOT keep").select("object_key", "size_bytes", "reason").write.parquet(join_path(work, "deletions"))
    return decided


PRUNE_OUTPUTS_SQL = f"""
WITH {CHANGES_CTE.strip()},
ends AS (
  SELECT output_key AS folder, version, change_id, {utc('c.updated_at')} AS ended,
         (SELECT arg_max(r.updated_at, {{'v': r.version, 'c': r.change_id}}) FROM changes r
          WHERE r.job_id = c.job_id AND r.status = 'RUNNING' AND r.version < c.version) AS start_text
  FROM changes c WHERE status = 'COMPLETED' AND output_key IS NOT NULL
),
last AS (
  SELECT folder, epoch_ms({utc('start_text')}) AS started, epoch_ms(ended) AS ended
  FROM ends QUALIFY row_number() OVER (PARTITION BY folder ORDER BY version DESC, change_id DESC) = 1
),
objects AS (
  SELECT object_key, size_bytes, regexp_extract(object_key, '^(output/(.*?)/output\\.json)/(.*)$', 1) AS folder,
         try_cast(nullif(regexp_extract(object_key, '/output\\.json/run-(\\d+)-part-r-\\d+$', 1), '') AS BIGINT) AS epoch
  FROM output_objects WHERE regexp_matches(object_key, '^output/(.*?)/output\\.json/(.*)$')
),
decided AS (
  SELECT object_key, size_bytes,
         CASE WHEN l.folder IS NULL THEN 'unreferenced'
              WHEN epoch NOT BETWEEN started AND ended AND started IS NOT NULL AND ended IS NOT NULL THEN 'other_run'
         END AS reason
  FROM objects LEFT JOIN last l USING (folder)
)
SELECT object_key, size_bytes, reason IS NULL AS keep, reason FROM decided
"""
