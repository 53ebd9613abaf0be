"""Jobs over the output bucket listing, alone and against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.times import utc_date
from ferry.operators.asof import running
from ferry.operators.ledger import (
    STATUS_COMPLETED,
    STATUS_FAILED,
    STATUS_PENDING,
    STATUS_RUNNING,
    fold_jobs,
)
from ferry.operators.objects import (
    MARKER,
    by_prefix,
    is_data_part,
    is_par1,
    is_run_part,
    last_segment,
    parts_per_key,
    run_epoch,
    with_output_parts,
)
from ferry.plans.sql import FOLD_CTE, utc_day
from ferry.sources import tables

_FOLDER_SQL = r"regexp_extract(object_key, '^(output/(.*?)/output\.json)/(.*)$', 1)"
_JOB_SQL = r"regexp_extract(object_key, '^(output/(.*?)/output\.json)/(.*)$', 2)"
_NAME_SQL = r"regexp_extract(object_key, '^(output/(.*?)/output\.json)/(.*)$', 3)"
_LAST_SQL = "split_part(object_key, '/', -1)"


def list_output_parts(spark: SparkSession, root: str) -> DataFrame:
    """Data part files of each job's output folder with their sizes; markers excluded."""
    parts = with_output_parts(tables.output_objects(spark, root))
    return (parts.where(F.col("folder").isNotNull() & is_data_part("name"))
            .select("object_key", "job_id", F.col("name").alias("part_name"),
                    "size_bytes", "modified_at"))


LIST_OUTPUT_PARTS_SQL = f"""
SELECT object_key, {_JOB_SQL} AS job_id, {_NAME_SQL} AS part_name, size_bytes, modified_at
FROM output_objects
WHERE regexp_matches(object_key, '^output/(.*?)/output\\.json/(.*)$')
  AND length({_NAME_SQL}) > 0 AND NOT starts_with({_NAME_SQL}, '_')
  AND NOT starts_with({_NAME_SQL}, '.')
"""


def output_part_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per output folder: parts, empty parts, runs mixed in it, bytes and marker."""
    objs = with_output_parts(tables.output_objects(spark, root)).where(F.col("folder").isNotNull())
    seg = last_segment("object_key")
    part = is_run_part(seg)
    run_prefix = F.when(part, F.regexp_extract(seg, r"^(run-\d+)", 1))
    return (objs.groupBy("folder")
            .agg(F.first("job_id").alias("job_id"),
                 F.count_if(part).alias("parts"),
                 F.count_if(part & (F.col("size_bytes") == 0)).alias("empty_parts"),
                 F.count_distinct(F.when(run_prefix != "", run_prefix)).alias("runs"),
                 F.coalesce(F.sum(F.when(part, F.col("size_bytes"))), F.lit(0)).alias("bytes"),
                 F.max(seg == MARKER).alias("has_marker"),
                 F.max("modified_at").alias("last_modified")))


OUTPUT_PART_STATS_SQL = f"""
WITH o AS (
  SELECT {_FOLDER_SQL} AS folder, {_JOB_SQL} AS job_id, {_LAST_SQL} AS seg, size_bytes, modified_at
  FROM output_objects WHERE regexp_matches(object_key, '^output/(.*?)/output\\.json/(.*)$')
)
SELECT folder, any_value(job_id) AS job_id,
       count(*) FILTER (WHERE starts_with(seg, 'run-')) AS parts,
       count(*) FILTER (WHERE starts_with(seg, 'run-') AND size_bytes = 0) AS empty_parts,
       count(DISTINCT nullif(regexp_extract(seg, '^(run-\\d+)', 1), '')) FILTER (WHERE starts_with(seg, 'run-')) AS runs,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE starts_with(seg, 'run-')), 0) AS BIGINT) AS bytes,
       bool_or(seg = '_SUCCESS') AS has_marker,
       max(modified_at) AS last_modified
FROM o GROUP BY folder
"""


def orphan_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Output folders no change points to: storage that can be reclaimed."""
    objs = with_output_parts(tables.output_objects(spark, root)).where(F.col("folder").isNotNull())
    claimed = (tables.job_changes(spark, root).where(F.col("output_key").isNotNull())
               .select(F.col("output_key").alias("folder")).distinct())
    return (objs.join(claimed, "folder", "left_anti").groupBy("folder")
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes")))


ORPHAN_OUTPUTS_SQL = f"""
WITH o AS (
  SELECT {_FOLDER_SQL} AS folder, size_bytes FROM output_objects
  WHERE regexp_matches(object_key, '^output/(.*?)/output\\.json/(.*)$')
)
SELECT folder, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM o WHERE folder NOT IN (SELECT output_key FROM job_changes WHERE output_key IS NOT NULL)
GROUP BY folder
"""


def mixed_run_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Output folders holding parts of more than one run."""
    objs = with_output_parts(tables.output_objects(spark, root)).where(F.col("folder").isNotNull())
    parts = objs.select("folder", run_epoch(last_segment("object_key")).alias("epoch"),
                        "size_bytes").where(F.col("epoch").isNotNull())
    per_run = parts.groupBy("folder", "epoch").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("b"))
    latest = F.max("epoch")
    return (per_run.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("runs"), latest.alias("latest_run_ms"),
                 F.max(F.struct("epoch", "n", "b")).alias("newest"),
                 F.sum("n").alias("all_parts"), F.sum("b").alias("all_bytes"))
            .where(F.col("runs") >= 2)
            .select("folder", "runs", "latest_run_ms",
                    (F.col("all_parts") - F.col("newest")["n"]).alias("stale_parts"),
                    (F.col("all_bytes") - F.col("newest")["b"]).alias("stale_bytes")))


MIXED_RUN_OUTPUTS_SQL = f"""
WITH p AS (
  SELECT {_FOLDER_SQL} AS folder,
         CAST(regexp_extract({_LAST_SQL}, '^run-(\\d+)-part-r-\\d+$', 1) AS BIGINT) AS epoch,
         size_bytes
  FROM output_objects
  WHERE regexp_matches(object_key, '^output/(.*?)/output\\.json/(.*)$')
    AND regexp_full_match({_LAST_SQL}, 'run-\\d+-part-r-\\d+')
),
f AS (SELECT folder, count(DISTINCT epoch) AS runs, max(epoch) AS latest_run_ms FROM p GROUP BY folder)
SELECT f.folder, f.runs, f.latest_run_ms,
       count(*) FILTER (WHERE p.epoch <> f.latest_run_ms) AS stale_parts,
       CAST(coalesce(sum(p.size_bytes) FILTER (WHERE p.epoch <> f.latest_run_ms), 0) AS BIGINT) AS stale_bytes
FROM f JOIN p USING (folder) WHERE f.runs >= 2
GROUP BY f.folder, f.runs, f.latest_run_ms
"""


def output_storage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and objects written to the output bucket per UTC day."""
    objs = tables.output_objects(spark, root)
    return (objs.select(utc_date("modified_at").alias("day"), "size_bytes")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("bytes"),
                 F.count_if(F.col("size_bytes") == 0).alias("empty_objects")))


OUTPUT_STORAGE_BY_DAY_SQL = f"""
SELECT {utc_day('modified_at')} AS day, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_objects
FROM output_objects GROUP BY 1
"""


VERDICT_OK = "ok"
VERDICT_NO_OUTPUT = "output_not_found"
VERDICT_NO_FILES = "files_not_found"


def resolve_outputs(spark: SparkSession, root: str) -> DataFrame:
    """For every job, its output key's part files and the output service's verdict."""
    jobs = fold_jobs(tables.job_changes(spark, root)).select("job_id", "output_key")
    parts = parts_per_key(tables.output_objects(spark, root), jobs, "output_key")
    joined = jobs.join(parts, "output_key", "left")
    verdict = (F.when(F.col("output_key").isNull(), F.lit(VERDICT_NO_OUTPUT))
               .when(F.coalesce(F.col("part_count"), F.lit(0)) == 0, F.lit(VERDICT_NO_FILES))
               .otherwise(F.lit(VERDICT_OK)))
    return joined.select(
        "job_id", "output_key", verdict.alias("verdict"),
        F.coalesce(F.col("part_count"), F.lit(0)).alias("part_count"),
        F.when(verdict == VERDICT_OK, F.col("first_part")).alias("first_part"),
        "total_bytes")


RESOLVE_OUTPUTS_SQL = f"""
WITH {FOLD_CTE},
p AS (
  SELECT f.job_id, count(o.object_key) AS part_count, min(o.object_key) AS first_part,
         CAST(sum(o.size_bytes) AS BIGINT) AS total_bytes
  FROM fold f LEFT JOIN output_objects o ON starts_with(o.object_key, f.output_key || '/')
  GROUP BY f.job_id
)
SELECT f.job_id, f.output_key,
       CASE WHEN f.output_key IS NULL THEN 'output_not_found'
            WHEN p.part_count = 0 THEN 'files_not_found' ELSE 'ok' END AS verdict,
       p.part_count,
       CASE WHEN f.output_key IS NOT NULL AND p.part_count > 0 THEN p.first_part END AS first_part,
       p.total_bytes
FROM fold f JOIN p USING (job_id)
"""


def input_output_size_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Each completed job's input size against the bytes of its JSON output."""
    jobs = (fold_jobs(tables.job_changes(spark, root)).where(F.col("status") == STATUS_COMPLETED)
            .select("job_id", "input_key", "output_key"))
    inputs = tables.input_objects(spark, root).select(
        F.col("object_key").alias("input_key"), F.col("size_bytes").alias("input_bytes"))
    under = (parts_per_key(tables.output_objects(spark, root), jobs, "output_key")
             .select("output_key", "data_parts", F.col("total_bytes").alias("output_bytes")))
    return (jobs.join(inputs, "input_key").join(under, "output_key")
            .where(F.col("data_parts") > 0)
            .select("job_id", "input_bytes", "output_bytes",
                    F.when(F.col("input_bytes") != 0,
                           F.col("output_bytes") / F.col("input_bytes")).alias("ratio")))


INPUT_OUTPUT_SIZE_RATIO_SQL = f"""
WITH {FOLD_CTE},
j AS (SELECT * FROM fold WHERE status = 'COMPLETED'),
o AS (
  SELECT j.job_id, CAST(sum(o.size_bytes) AS BIGINT) AS output_bytes,
         count(*) FILTER (WHERE NOT starts_with({_LAST_SQL.replace('object_key', 'o.object_key')}, '_')
                          AND NOT starts_with({_LAST_SQL.replace('object_key', 'o.object_key')}, '.')
                          AND length({_LAST_SQL.replace('object_key', 'o.object_key')}) > 0) AS data_parts
  FROM j JOIN output_objects o ON starts_with(o.object_key, j.output_key || '/')
  GROUP BY j.job_id
)
SELECT j.job_id, i.size_bytes AS input_bytes, o.output_bytes,
       CASE WHEN i.size_bytes <> 0 THEN o.output_bytes / i.size_bytes END AS ratio
FROM j JOIN input_objects i ON i.object_key = j.input_key JOIN o USING (job_id)
WHERE o.data_parts > 0
"""


def reconcile_jobs_and_buckets(spark: SparkSession, root: str) -> DataFrame:
    """One operator verdict per job across the ledger and both buckets."""
    jobs = fold_jobs(tables.job_changes(spark, root))
    inputs = (tables.input_objects(spark, root).select(F.col("object_key").alias("input_key"))
              .withColumn("has_input", F.lit(True)))
    parts = parts_per_key(tables.output_objects(spark, root), jobs, "output_key") \
        .select("output_key", F.col("run_parts").alias("parts"))
    j = (jobs.join(inputs, "input_key", "left").join(parts, "output_key", "left")
         .select("job_id", "status", "file_name", "record_count",
                 F.coalesce("has_input", F.lit(False)).alias("has_input"),
                 F.coalesce("parts", F.lit(0)).alias("parts")))
    verdict = (F.when(F.col("file_name").isNull(), F.lit("unregistered"))
               .when(~F.col("has_input"), F.lit("no_input"))
               .when(F.col("status") == STATUS_FAILED, F.lit("failed"))
               .when(F.col("status").isin(STATUS_PENDING, STATUS_RUNNING), F.lit("in_progress"))
               .when((F.col("status") == STATUS_COMPLETED) & (F.col("record_count") > 0)
                     & (F.col("parts") == 0), F.lit("missing_output"))
               .otherwise(F.lit("ok")))
    return j.select("job_id", "status", "has_input", "parts", verdict.alias("verdict"))


RECONCILE_JOBS_AND_BUCKETS_SQL = f"""
WITH {FOLD_CTE},
x AS (
  SELECT f.job_id, f.status, f.file_name, f.record_count,
         f.input_key IS NOT NULL AND f.input_key IN (SELECT object_key FROM input_objects) AS has_input,
         (SELECT count(*) FROM output_objects o
           WHERE starts_with(o.object_key, f.output_key || '/')
             AND starts_with({_LAST_SQL.replace('object_key', 'o.object_key')}, 'run-')) AS parts
  FROM fold f
)
SELECT job_id, status, coalesce(has_input, false) AS has_input, parts,
       CASE WHEN file_name IS NULL THEN 'unregistered'
            WHEN NOT coalesce(has_input, false) THEN 'no_input'
            WHEN status = 'FAILED' THEN 'failed'
            WHEN status IN ('PENDING', 'RUNNING') THEN 'in_progress'
            WHEN status = 'COMPLETED' AND record_count > 0 AND parts = 0 THEN 'missing_output'
            ELSE 'ok' END AS verdict
FROM x
"""


MAX_INPUT_BYTES = 2147483648


def validate_input_files(spark: SparkSession, root: str, max_bytes: int = MAX_INPUT_BYTES) -> DataFrame:
    """Check every uploaded object's name, size and Parquet magic; give the reason."""
    objs = tables.input_objects(spark, root)
    seg = last_segment("object_key")
    reason = (F.when(seg.startswith("_") | seg.startswith("."), F.lit("hidden_name"))
              .when(~seg.endswith(".parquet"), F.lit("bad_extension"))
              .when(F.col("size_bytes") == 0, F.lit("empty"))
              .when(F.col("size_bytes") > F.lit(max_bytes), F.lit("too_large"))
              .when(~(is_par1("head_bytes") & is_par1("tail_bytes")), F.lit("not_parquet")))
    return objs.select("object_key", reason.isNull().alias("valid"), reason.alias("reason"))


VALIDATE_INPUT_FILES_SQL = f"""
WITH r AS (
  SELECT object_key,
         CASE WHEN starts_with({_LAST_SQL}, '_') OR starts_with({_LAST_SQL}, '.') THEN 'hidden_name'
              WHEN NOT ends_with({_LAST_SQL}, '.parquet') THEN 'bad_extension'
              WHEN size_bytes = 0 THEN 'empty'
              WHEN size_bytes > {MAX_INPUT_BYTES} THEN 'too_large'
              WHEN NOT (coalesce(head_bytes = 'PAR1'::BLOB, false) AND coalesce(tail_bytes = 'PAR1'::BLOB, false))
                THEN 'not_parquet'
         END AS reason
  FROM input_objects
)
SELECT object_key, reason IS NULL AS valid, reason FROM r
"""


def unregistered_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Objects in the input bucket that no change names as its input key."""
    known = (tables.job_changes(spark, root).where(F.col("input_key").isNotNull())
             .select(F.col("input_key").alias("object_key")).distinct())
    return (tables.input_objects(spark, root).join(known, "object_key", "left_anti")
            .select("object_key", "size_bytes", "modified_at"))


UNREGISTERED_INPUTS_SQL = """
SELECT object_key, size_bytes, modified_at FROM input_objects
WHERE object_key NOT IN (SELECT input_key FROM job_changes WHERE input_key IS NOT NULL)
"""



def output_requests(api: DataFrame) -> DataFrame:
    """``GET /output/{jobId}`` requests, once per call: ``call_id, job_id, download, at``."""
    prefix = "/output/"
    reqs = api.where((F.col("method") == "GET") & (F.col("resource") == "/output/{jobId}")
                     & F.col("path").startswith(prefix)).dropDuplicates(["call_id"])
    return reqs.select(
        "call_id", F.expr(f"substring(path, {len(prefix) + 1})").alias("job_id"),
        F.coalesce(F.col("query_string") == "download=true", F.lit(False)).alias("download"),
        F.col("received_at").alias("at"))


def download_requests_resolved(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged view or download request as the output service would have then.

    Two as-of lookups, each a sweep instead of a join of all pairs: the
    requests and the job's changes are merged in time order per job, and the
    running maximum of ``(version, change_id, output_key)`` over changes
    logged so far is the key in force at each request; then requests and the
    listed objects under that key are merged in time order per key, and the
    running minimum key is the first part (null when none exist yet). Both
    sweeps run per key and UTC day with a carry from earlier days
    (:func:`ferry.operators.asof.running`), so a much-requested job is not
    sorted by one task.
    """
    reqs = output_requests(tables.api_calls(spark, root))
    changes = tables.job_changes(spark, root).where(F.col("output_key").isNotNull())
    stamp = F.struct("version", "change_id", "output_key")
    stamp_type = changes.select(stamp).schema[0].dataType
    events = (changes.select("job_id", F.col("logged_at").alias("at"), F.lit(0).alias("kind"),
                             stamp.alias("stamp"), F.lit(None).cast("bigint").alias("call_id"))
              .unionByName(reqs.select("job_id", "at", F.lit(1).alias("kind"),
                                       F.lit(None).cast(stamp_type).alias("stamp"), "call_id"))
              .withColumn("day", utc_date("at")))
    keyed = (running(events, ["job_id"], "day", ["at", "kind"], "stamp", "max", "in_force")
             .where(F.col("kind") == 1)
             .select("job_id", "call_id", "at", F.col("in_force")["output_key"].alias("output_key")))
    wanted = keyed.where(F.col("output_key").isNotNull()).select(
        F.col("output_key").alias("prefix")).distinct()
    # Only prefixes as deep as some output key can match; the prefix that all objects share is not.
    # Keys have at most 1,024 bytes, so there are few depths.
    depths = changes.select(F.size(F.split("output_key", "/")).alias("depth")).distinct()
    objs = (by_prefix(tables.output_objects(spark, root).select("object_key", "modified_at"))
            .withColumn("depth", F.size(F.split("prefix", "/"))).join(F.broadcast(depths), "depth")
            .join(wanted, "prefix", "left_semi"))
    listing = (objs.select("prefix", F.col("modified_at").alias("at"), F.lit(0).alias("kind"),
                           "object_key", F.lit(None).cast("bigint").alias("call_id"))
               .unionByName(keyed.where(F.col("output_key").isNotNull()).select(
                   F.col("output_key").alias("prefix"), "at", F.lit(1).alias("kind"),
                   F.lit(None).cast("string").alias("object_key"), "call_id"))
               .withColumn("day", utc_date("at")))
    parts = (running(listing, ["prefix"], "day", ["at", "kind"], "object_key", "min", "first_part")
             .where(F.col("kind") == 1).select("call_id", "first_part"))
    resolved = keyed.join(parts, "call_id", "left").join(reqs.select("call_id", "download"), "call_id")
    verdict = (F.when(F.col("output_key").isNull(), F.lit(VERDICT_NO_OUTPUT))
               .when(F.col("first_part").isNull(), F.lit(VERDICT_NO_FILES))
               .otherwise(F.lit(VERDICT_OK)))
    return resolved.select("call_id", "job_id", "download", verdict.alias("verdict"),
                           F.when(verdict == VERDICT_OK, F.col("first_part")).alias("first_part"))


DOWNLOAD_REQUESTS_RESOLVED_SQL = """
WITH r AS (
  SELECT call_id, substring(path, 9) AS job_id, coalesce(query_string = 'download=true', false) AS download,
         received_at
  FROM api_calls
  WHERE method = 'GET' AND resource = '/output/{jobId}' AND starts_with(path, '/output/')
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at) = 1
),
k AS (
  SELECT r.*, (SELECT arg_max(c.output_key, {'v': c.version, 'c': c.change_id})
               FROM job_changes c
               WHERE c.job_id = r.job_id AND c.output_key IS NOT NULL AND c.logged_at <= r.received_at)
              AS output_key
  FROM r
),
p AS (
  SELECT k.*, (SELECT min(o.object_key) FROM output_objects o
               WHERE starts_with(o.object_key, k.output_key || '/') AND o.modified_at <= k.received_at)
              AS first_part
  FROM k
)
SELECT call_id, job_id, download,
       CASE WHEN output_key IS NULL THEN 'output_not_found'
            WHEN first_part IS NULL THEN 'files_not_found' ELSE 'ok' END AS verdict,
       CASE WHEN output_key IS NOT NULL THEN first_part END AS first_part
FROM p
"""


def output_bytes_per_row(spark: SparkSession, root: str) -> DataFrame:
    """Per completed job with output parts: JSON bytes written per converted row."""
    jobs = (fold_jobs(tables.job_changes(spark, root)).where(F.col("status") == STATUS_COMPLETED)
            .select("job_id", "output_key", "record_count"))
    parts = parts_per_key(tables.output_objects(spark, root), jobs, "output_key")
    return (jobs.join(parts, "output_key").where(F.col("run_parts") > 0)
            .select("job_id", "record_count", F.col("total_bytes").alias("output_bytes"),
                    F.when(F.col("record_count") > 0,
                           F.col("total_bytes") / F.col("record_count")).alias("bytes_per_row")))


OUTPUT_BYTES_PER_ROW_SQL = f"""
WITH {FOLD_CTE},
j AS (SELECT * FROM fold WHERE status = 'COMPLETED'),
p AS (
  SELECT j.job_id, CAST(sum(o.size_bytes) AS BIGINT) AS output_bytes,
         count(*) FILTER (WHERE starts_with({_LAST_SQL.replace('object_key', 'o.object_key')}, 'run-')) AS run_parts
  FROM j JOIN output_objects o ON starts_with(o.object_key, j.output_key || '/')
  GROUP BY j.job_id
)
SELECT j.job_id, j.record_count, p.output_bytes,
       CASE WHEN j.record_count > 0 THEN p.output_bytes / j.record_count END AS bytes_per_row
FROM j JOIN p USING (job_id) WHERE p.run_parts > 0
"""
