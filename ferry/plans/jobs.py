"""Jobs over the current state of the job store: listings, lookups and checks.

Each starts from the ledger fold (:func:`ferry.operators.ledger.fold_jobs`),
one aggregation keyed by ``job_id``. Joins against the bucket listings are
plain equi-joins on the object key; Spark's adaptive execution broadcasts a
side only when its measured size is under the broadcast threshold and
otherwise keeps the sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.keys import input_key, output_key
from ferry.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between, parse_utc
from ferry.operators.ledger import (
    STATUS_COMPLETED,
    STATUS_FAILED,
    STATUS_PENDING,
    STATUS_RUNNING,
    distinct_changes,
    fold_jobs,
    latest,
)
from ferry.plans.sql import CHANGES_CTE, FOLD_CTE, utc
from ferry.sources import tables


def current_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Each job's current record: per attribute, the last value written wins."""
    return fold_jobs(tables.job_changes(spark, root))


CURRENT_JOBS_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, status, file_name, file_size, input_key, created_at, updated_at,
       run_id, error_message, output_key, record_count
FROM fold
"""


LIST_COLUMNS = ("job_id", "file_name", "status", "created_at", "updated_at",
                "output_key", "error_message", "record_count")


def list_jobs(spark: SparkSession, root: str) -> DataFrame:
    """All jobs as the job list shows them: eight attributes, unset ones null."""
    return current_jobs(spark, root).select(*LIST_COLUMNS)


LIST_JOBS_SQL = f"""
WITH {FOLD_CTE}
SELECT {', '.join(LIST_COLUMNS)} FROM fold
"""


def requested_job_ids(api: DataFrame) -> DataFrame:
    """Distinct ids asked for through ``GET /jobs/{jobId}``: the path after ``/jobs/``."""
    prefix = "/jobs/"
    return (api.where((F.col("method") == "GET") & (F.col("resource") == "/jobs/{jobId}")
                      & F.col("path").startswith(prefix))
            .select(F.expr(f"substring(path, {len(prefix) + 1})").alias("job_id"))
            .distinct())


def get_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Look up every id the API was asked for; exact, case-sensitive match."""
    asked = requested_job_ids(tables.api_calls(spark, root))
    jobs = current_jobs(spark, root).select("job_id", "status", "file_name",
                                            F.lit(True).alias("found"))
    return (asked.join(jobs, "job_id", "left")
            .select("job_id", F.coalesce("found", F.lit(False)).alias("found"),
                    "status", "file_name"))


GET_JOBS_SQL = f"""
WITH {FOLD_CTE},
asked AS (
  SELECT DISTINCT substring(path, 7) AS job_id FROM api_calls
  WHERE method = 'GET' AND resource = '/jobs/{{jobId}}' AND starts_with(path, '/jobs/')
)
SELECT a.job_id, f.job_id IS NOT NULL AS found, f.status, f.file_name
FROM asked a LEFT JOIN fold f ON a.job_id = f.job_id
"""


def startable_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs that may be started now: current status PENDING."""
    return (current_jobs(spark, root).where(F.col("status") == STATUS_PENDING)
            .select("job_id", "file_name", "input_key", "created_at"))


STARTABLE_JOBS_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, file_name, input_key, created_at FROM fold WHERE status = 'PENDING'
"""


def finished_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose output may be viewed: current status COMPLETED and an output key."""
    return (current_jobs(spark, root)
            .where((F.col("status") == STATUS_COMPLETED) & F.col("output_key").isNotNull())
            .select("job_id", "file_name", "output_key", "record_count", "error_message"))


FINISHED_JOBS_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, file_name, output_key, record_count, error_message FROM fold
WHERE status = 'COMPLETED' AND output_key IS NOT NULL
"""


def job_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each job's input and output object keys from its id and file name."""
    return current_jobs(spark, root).select(
        "job_id",
        input_key("job_id", "file_name").alias("input_key"),
        output_key("job_id").alias("output_key"))


JOB_KEYS_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, 'uploads/' || job_id || '/' || file_name AS input_key,
       'output/' || job_id || '/output.json' AS output_key
FROM fold
"""


def missing_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Registered jobs whose bytes never arrived in the input bucket."""
    objects = tables.input_objects(spark, root).select(F.col("object_key").alias("input_key"))
    return (current_jobs(spark, root).where(F.col("input_key").isNotNull())
            .join(objects, "input_key", "left_anti")
            .select("job_id", "input_key", "status", "created_at"))


MISSING_INPUTS_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, input_key, status, created_at FROM fold
WHERE input_key IS NOT NULL
  AND input_key NOT IN (SELECT object_key FROM input_objects)
"""


def size_claim_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose client-claimed size differs from the uploaded object's size."""
    objects = tables.input_objects(spark, root).select(
        F.col("object_key").alias("input_key"), "size_bytes")
    return (current_jobs(spark, root).join(objects, "input_key")
            .where(F.col("file_size") != F.col("size_bytes"))
            .select("job_id", F.col("file_size").alias("claimed_bytes"),
                    F.col("size_bytes").alias("actual_bytes"),
                    (F.col("size_bytes") - F.col("file_size")).alias("difference")))


SIZE_CLAIM_MISMATCH_SQL = f"""
WITH {FOLD_CTE}
SELECT f.job_id, f.file_size AS claimed_bytes, o.size_bytes AS actual_bytes,
       o.size_bytes - f.file_size AS difference
FROM fold f JOIN input_objects o ON f.input_key = o.object_key
WHERE f.file_size <> o.size_bytes
"""


def duplicate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Files uploaded more than once as separate jobs: same name and claimed size."""
    return (current_jobs(spark, root)
            .where(F.col("file_name").isNotNull() & F.col("file_size").isNotNull())
            .groupBy("file_name", "file_size")
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.min("created_at").alias("first_created"),
                 F.count_if(F.col("status") == STATUS_COMPLETED).alias("completed"))
            .where(F.col("jobs") >= 2))


DUPLICATE_UPLOADS_SQL = f"""
WITH {FOLD_CTE}
SELECT file_name, file_size, count(*) AS jobs, min(created_at) AS first_created,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed
FROM fold WHERE file_name IS NOT NULL AND file_size IS NOT NULL
GROUP BY file_name, file_size HAVING count(*) >= 2
"""


def _as_of(changes: DataFrame):
    """The latest ``logged_at`` of the log, the moment the reports refer to.

    A scalar subquery: Spark computes it once and uses the value in place.
    """
    return changes.select(F.max("logged_at")).scalar()


def stale_pending(spark: SparkSession, root: str) -> DataFrame:
    """Uploads registered but not started within a day of the log's last write."""
    changes = tables.job_changes(spark, root)
    waited = micros_between("created_at", _as_of(changes))
    return (fold_jobs(changes).where(F.col("status") == STATUS_PENDING)
            .where(waited > F.lit(24 * MICROS_PER_HOUR))
            .select("job_id", "file_name", "created_at",
                    F.floor(waited / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("hours_waiting")))


STALE_PENDING_SQL = f"""
WITH {FOLD_CTE}, a AS (SELECT max(logged_at) AS as_of FROM job_changes)
SELECT job_id, file_name, created_at,
       CAST(floor(epoch_us(as_of - created_at) / 3600e6) AS BIGINT) AS hours_waiting
FROM fold, a
WHERE status = 'PENDING' AND as_of - created_at > INTERVAL 24 HOUR
"""


RUN_LIMIT_MINUTES = 60


def stuck_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs left RUNNING longer than the run time limit of 60 minutes."""
    changes = tables.job_changes(spark, root)
    started = parse_utc(F.when(F.col("status") == STATUS_RUNNING, F.col("updated_at")))
    per_job = changes.groupBy("job_id").agg(
        latest("status", "version", "change_id").alias("status"),
        latest(started, "version", "change_id").alias("started_at"))
    running = micros_between("started_at", _as_of(changes))
    return (per_job.where(F.col("status") == STATUS_RUNNING)
            .where(running > F.lit(RUN_LIMIT_MINUTES * MICROS_PER_MINUTE))
            .select("job_id", "started_at",
                    F.floor(running / F.lit(MICROS_PER_MINUTE)).cast("bigint")
                    .alias("minutes_running")))


STUCK_JOBS_SQL = f"""
WITH per_job AS (
  SELECT job_id,
         arg_max(status, {{'v': version, 'c': change_id}}) AS status,
         {utc("arg_max(updated_at, {'v': version, 'c': change_id}) FILTER (WHERE status = 'RUNNING' AND updated_at IS NOT NULL)")} AS started_at
  FROM job_changes GROUP BY job_id
), a AS (SELECT max(logged_at) AS as_of FROM job_changes)
SELECT job_id, started_at,
       CAST(floor(epoch_us(as_of - started_at) / 60e6) AS BIGINT) AS minutes_running
FROM per_job, a
WHERE status = 'RUNNING' AND as_of - started_at > INTERVAL 60 MINUTE
"""


def _ranked(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge
    of at most ``n`` rows per partition, so no full sort or single-partition
    window over the whole input takes place.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_failing_file_names(spark: SparkSession, root: str) -> DataFrame:
    """The ten file names whose jobs fail most (distinct FAILED changes)."""
    changes = tables.job_changes(spark, root)
    failures = (distinct_changes(changes.where(F.col("status") == STATUS_FAILED))
                .groupBy("job_id").agg(F.count(F.lit(1)).alias("failures")))
    named = fold_jobs(changes).where(F.col("file_name").isNotNull()).select("job_id", "file_name")
    per_name = (named.join(failures, "job_id").groupBy("file_name")
                .agg(F.sum("failures").alias("failures"))
                .where(F.col("failures") > 0))
    return _ranked(per_name, 10, F.desc("failures"), F.asc("file_name")) \
        .select("rank", "file_name", "failures")


TOP_FAILING_FILE_NAMES_SQL = f"""
WITH {FOLD_CTE}, {CHANGES_CTE.strip()},
f AS (SELECT job_id, count(*) AS failures FROM changes WHERE status = 'FAILED' GROUP BY job_id),
n AS (
  SELECT fold.file_name, sum(f.failures) AS failures
  FROM fold JOIN f USING (job_id) WHERE fold.file_name IS NOT NULL
  GROUP BY fold.file_name HAVING sum(f.failures) > 0
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, file_name) AS INTEGER) AS rank,
       file_name, CAST(failures AS BIGINT) AS failures
FROM n QUALIFY rank <= 10
"""


def largest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest objects in the input bucket with their job's status."""
    top = _ranked(tables.input_objects(spark, root).select("object_key", "size_bytes"),
                  20, F.desc("size_bytes"), F.asc("object_key"))
    jobs = current_jobs(spark, root).select(F.col("input_key").alias("object_key"),
                                            "job_id", "status")
    return top.join(jobs, "object_key", "left").select(
        "rank", "object_key", "size_bytes", "job_id", "status")


LARGEST_UPLOADS_SQL = f"""
WITH {FOLD_CTE},
top AS (
  SELECT CAST(row_number() OVER (ORDER BY size_bytes DESC, object_key) AS INTEGER) AS rank,
         object_key, size_bytes
  FROM input_objects QUALIFY rank <= 20
)
SELECT t.rank, t.object_key, t.size_bytes, f.job_id, f.status
FROM top t LEFT JOIN fold f ON f.input_key = t.object_key
"""
