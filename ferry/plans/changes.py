"""Jobs over the raw change log: integrity, history and per-change reports.

Counting jobs need each change once, so they start from
:func:`ferry.operators.ledger.distinct_changes`, an aggregation keyed by
``change_id`` (a near-unique key, so no task receives a hot group).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ferry.functions.keys import download_name
from ferry.operators.asof import running, version_bucket
from ferry.functions.sizes import size_mb
from ferry.functions.times import parse_utc, utc_date, utc_hour
from ferry.operators.ledger import (
    STATUS_COMPLETED,
    STATUS_FAILED,
    STATUS_PENDING,
    distinct_changes,
    fold_jobs,
    latest,
)
from ferry.plans.sql import CHANGES_CTE, FOLD_CTE, UUID_PATTERN, utc, utc_day
from ferry.session import new_work_dir
from ferry.sources import tables


def dedupe_job_changes(spark: SparkSession, root: str) -> DataFrame:
    """Write the log with repeated deliveries removed, ordered per job.

    Copies of a change are identical rows, so any copy serves; ``copies``
    counts them. The table is range-partitioned and sorted by
    ``(job_id, version, change_id)``, so Parquet statistics let a lookup of
    one job skip the other files, and even a job with very many changes is
    split across partitions.
    """
    changes = tables.job_changes(spark, root)
    others = [c for c in changes.columns if c != "change_id"]
    deduped = changes.groupBy("change_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
    path = new_work_dir(spark, "dedupe_job_changes")
    deduped.orderBy("job_id", "version", "change_id").write.parquet(path)
    return spark.read.parquet(path).select(
        "change_id", "job_id", "version", "logged_at", "status", "copies")


DEDUPE_JOB_CHANGES_SQL = """
SELECT change_id, any_value(job_id) AS job_id, any_value(version) AS version,
       any_value(logged_at) AS logged_at, any_value(status) AS status, count(*) AS copies
FROM job_changes GROUP BY change_id
"""


def parse_job_times(spark: SparkSession, root: str) -> DataFrame:
    """The ledger's two time spellings as UTC timestamps, per change."""
    return distinct_changes(tables.job_changes(spark, root)).select(
        "change_id",
        parse_utc("created_at").alias("created_ts"),
        parse_utc("updated_at").alias("updated_ts"))


PARSE_JOB_TIMES_SQL = f"""
WITH {CHANGES_CTE.strip()}
SELECT change_id, {utc('created_at')} AS created_ts, {utc('updated_at')} AS updated_ts
FROM changes
"""


def size_in_mb(spark: SparkSession, root: str) -> DataFrame:
    """Each upload's size in megabytes to two decimals, per change that sets a size."""
    changes = tables.job_changes(spark, root).where(F.col("file_size").isNotNull())
    return distinct_changes(changes).select(
        "change_id", "file_size", size_mb("file_size").alias("size_mb"))


SIZE_IN_MB_SQL = f"""
WITH {CHANGES_CTE.strip()}
SELECT change_id, file_size,
       CAST(round(CAST(file_size AS DECIMAL(38, 10)) / 1048576, 2) AS DECIMAL(20, 2)) AS size_mb
FROM changes WHERE file_size IS NOT NULL
"""


def _file_names(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("file_name").isNotNull()).select("file_name").distinct()


def download_names(spark: SparkSession, root: str) -> DataFrame:
    """Download name of each file name: the first ``.parquet`` becomes ``.json``."""
    return _file_names(tables.job_changes(spark, root)).select(
        "file_name", download_name("file_name").alias("download_name"))


DOWNLOAD_NAMES_SQL = r"""
SELECT DISTINCT file_name,
       CASE WHEN strpos(file_name, '.parquet') > 0
            THEN substr(file_name, 1, strpos(file_name, '.parquet') - 1) || '.json'
                 || substr(file_name, strpos(file_name, '.parquet') + 8)
            ELSE file_name END AS download_name
FROM job_changes WHERE file_name IS NOT NULL
"""


def accept_parquet_names(spark: SparkSession, root: str) -> DataFrame:
    """Accept a name only when it ends in ``.parquet``, case-sensitively."""
    return _file_names(tables.job_changes(spark, root)).select(
        "file_name", F.col("file_name").endswith(".parquet").alias("accepted"))


ACCEPT_PARQUET_NAMES_SQL = """
SELECT DISTINCT file_name, ends_with(file_name, '.parquet') AS accepted
FROM job_changes WHERE file_name IS NOT NULL
"""


def _name_key_udf():
    """Unicode NFC, surrounding white space trimmed, final ``.parquet`` in lower case.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF, applied to distinct names only. The function is
    built here, with its imports inside, so it travels to the Python workers
    by value and needs nothing of this package installed there.
    """
    def normalize(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(name):
            if name is None:
                return None
            key = unicodedata.normalize("NFC", name).strip()
            if key.lower().endswith(".parquet"):
                key = key[: -len(".parquet")] + ".parquet"
            return key

        return names.map(one)

    return F.pandas_udf(normalize, StringType())


def normalized_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Group names that differ only in Unicode form, surrounding space or extension case."""
    named = (tables.job_changes(spark, root).where(F.col("file_name").isNotNull())
             .select("file_name", "job_id").distinct())
    keys = _file_names(named).select("file_name", _name_key_udf()("file_name").alias("name_key"))
    return (named.join(keys, "file_name").groupBy("name_key")
            .agg(F.count_distinct("file_name").alias("variants"),
                 F.count_distinct("job_id").alias("jobs")))


NORMALIZED_FILE_NAMES_SQL = r"""
WITH n AS (
  SELECT file_name, job_id,
         regexp_replace(regexp_replace(nfc_normalize(file_name), '^\s+|\s+$', '', 'g'),
                        '(?i)\.parquet$', '.parquet') AS name_key
  FROM job_changes WHERE file_name IS NOT NULL
)
SELECT name_key, count(DISTINCT file_name) AS variants, count(DISTINCT job_id) AS jobs
FROM n GROUP BY name_key
"""


def orphan_job_updates(spark: SparkSession, root: str) -> DataFrame:
    """Jobs started or finished without ever being registered by an upload."""
    changes = distinct_changes(tables.job_changes(spark, root))
    return (changes.groupBy("job_id")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.min(F.struct("version", "change_id", "status"))["status"].alias("first_status"),
                 latest("status", "version", "change_id").alias("status"),
                 F.count_if(F.col("status") == STATUS_PENDING).alias("pending"))
            .where(F.col("pending") == 0)
            .select("job_id", "changes", "first_status", "status"))


ORPHAN_JOB_UPDATES_SQL = f"""
WITH {CHANGES_CTE.strip()}
SELECT job_id, count(*) AS changes,
       arg_min(status, {{'v': version, 'c': change_id}}) AS first_status,
       arg_max(status, {{'v': version, 'c': change_id}}) AS status
FROM changes GROUP BY job_id HAVING count(*) FILTER (WHERE status = 'PENDING') = 0
"""


def version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose versions are not exactly 1..n, or where two changes share a version."""
    per_version = (distinct_changes(tables.job_changes(spark, root))
                   .groupBy("job_id", "version").agg(F.count(F.lit(1)).alias("holders")))
    return (per_version.groupBy("job_id")
            .agg(F.max("version").alias("max_version"),
                 F.count(F.lit(1)).alias("distinct_versions"),
                 F.count_if(F.col("holders") > 1).alias("clashes"),
                 F.min("version").alias("min_version"))
            .where((F.col("min_version") != 1) | (F.col("distinct_versions") != F.col("max_version"))
                   | (F.col("clashes") > 0))
            .select("job_id", "max_version", "distinct_versions", "clashes"))


VERSION_GAPS_SQL = f"""
WITH {CHANGES_CTE.strip()},
v AS (SELECT job_id, version, count(*) AS holders FROM changes GROUP BY job_id, version)
SELECT job_id, max(version) AS max_version, count(*) AS distinct_versions,
       count(*) FILTER (WHERE holders > 1) AS clashes
FROM v GROUP BY job_id
HAVING min(version) <> 1 OR count(*) <> max(version) OR count(*) FILTER (WHERE holders > 1) > 0
"""


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How jobs move between statuses, from one version to the next.

    A change's predecessor is the latest earlier change of its job in
    ``(version, change_id)`` order, found per block of versions with the
    last change of earlier blocks carried in.
    """
    changes = distinct_changes(tables.job_changes(spark, root)).withColumn("_vb", version_bucket())
    previous = running(changes, ["job_id"], "_vb", ["version", "change_id"],
                       F.struct("version", "change_id", "status"), "max", "prev", frame="before")
    steps = previous.select(
        "job_id", F.coalesce(F.col("prev")["status"], F.lit("START")).alias("from_status"),
        F.col("status").alias("to_status"))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("job_id").alias("jobs"))


STATUS_TRANSITIONS_SQL = f"""
WITH {CHANGES_CTE.strip()},
s AS (
  SELECT job_id,
         coalesce(lag(status) OVER (PARTITION BY job_id ORDER BY version, change_id), 'START') AS from_status,
         status AS to_status
  FROM changes
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT job_id) AS jobs
FROM s GROUP BY from_status, to_status
"""


def job_status_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each job's status history as a path of first letters, and how common it is."""
    changes = distinct_changes(tables.job_changes(spark, root)).withColumn("_vb", version_bucket())
    # Each block of versions is spelled on its own, then a job's blocks are
    # joined in order, so no task sorts all of one job's changes.
    steps = F.array_sort(F.collect_list(
        F.struct("version", "change_id", F.substring("status", 1, 1).alias("letter"))))
    blocks = changes.groupBy("job_id", "_vb").agg(
        F.array_join(F.transform(steps, lambda s: s["letter"]), "").alias("part"))
    paths = blocks.groupBy("job_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_vb", "part"))),
                                 lambda b: b["part"]), "").alias("path"))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("jobs"))
    all_jobs = paths.select(F.count(F.lit(1))).scalar()
    return counted.select("path", "jobs", (F.col("jobs") / all_jobs).alias("share"))


JOB_STATUS_PATHS_SQL = f"""
WITH {CHANGES_CTE.strip()},
p AS (SELECT job_id, string_agg(left(status, 1), '' ORDER BY version, change_id) AS path
      FROM changes GROUP BY job_id)
SELECT path, count(*) AS jobs, count(*) / (SELECT count(*) FROM p) AS share
FROM p GROUP BY path
"""


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Failures grouped by the first line of their message, ids and keys masked.

    A message quotes the job's own object keys, whose file names may hold
    spaces or brackets. So the keys its changes set last are masked as whole
    strings first, then any other ``uploads/...`` or ``output/...`` path up to
    the next white space.
    """
    changes = tables.job_changes(spark, root)
    keys = fold_jobs(changes).select("job_id", F.col("input_key").alias("job_input_key"),
                                     F.col("output_key").alias("job_output_key"))
    failed = distinct_changes(changes.where(F.col("status") == STATUS_FAILED))
    masked = F.substring_index(F.col("error_message"), "\n", 1)
    for own in ("job_input_key", "job_output_key"):
        masked = F.when(F.length(own) > 0, F.replace(masked, F.col(own), F.lit("<key>"))).otherwise(masked)
    masked = F.regexp_replace(masked, r"(uploads|output)/\S*", "<key>")
    masked = F.regexp_replace(masked, UUID_PATTERN, "<id>")
    return (failed.join(keys, "job_id", "left")
            .select(masked.alias("reason"), "job_id", parse_utc("updated_at").alias("at"))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("job_id").alias("jobs"),
                 F.max("at").alias("last_at")))


FAILURE_REASONS_SQL = f"""
WITH {FOLD_CTE}, {CHANGES_CTE.strip()},
m AS (
  SELECT c.job_id, {utc("c.updated_at")} AS fail_at,
         regexp_replace(regexp_replace(
           replace(replace(split_part(c.error_message, chr(10), 1), coalesce(f.input_key, ''), '<key>'),
                   coalesce(f.output_key, ''), '<key>'),
           '(uploads|output)/\\S*', '<key>', 'g'),
           '{UUID_PATTERN}', '<id>', 'g') AS reason
  FROM changes c LEFT JOIN fold f USING (job_id)
  WHERE c.status = 'FAILED'
)
SELECT reason, count(*) AS failures, count(DISTINCT job_id) AS jobs, max(fail_at) AS last_at
FROM m GROUP BY reason
"""


def daily_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Success and failure rates of finished runs per UTC day."""
    finished = distinct_changes(tables.job_changes(spark, root)
                                .where(F.col("status").isin(STATUS_COMPLETED, STATUS_FAILED)))
    day = utc_date(parse_utc("updated_at"))
    return (finished.select(day.alias("day"), "status").where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count_if(F.col("status") == STATUS_COMPLETED).alias("completed"),
                 F.count_if(F.col("status") == STATUS_FAILED).alias("failed"))
            .withColumn("success_rate",
                        F.col("completed") / (F.col("completed") + F.col("failed"))))


DAILY_SUCCESS_RATES_SQL = f"""
WITH {CHANGES_CTE.strip()},
d AS (SELECT {utc_day(utc('updated_at'))} AS day, status FROM changes
      WHERE status IN ('COMPLETED', 'FAILED'))
SELECT day, count(*) FILTER (WHERE status = 'COMPLETED') AS completed, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'COMPLETED') / count(*) AS success_rate
FROM d WHERE day IS NOT NULL GROUP BY day
"""


def rows_converted_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Rows converted per UTC hour, from the counts that completed runs report."""
    done = distinct_changes(tables.job_changes(spark, root)
                            .where(F.col("status") == STATUS_COMPLETED))
    return (done.select(utc_hour(parse_utc("updated_at")).alias("hour"), "record_count")
            .where(F.col("hour").isNotNull())
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("record_count").alias("rows"),
                 F.count_if(F.col("record_count") == 0).alias("zero_row_runs")))


ROWS_CONVERTED_HOURLY_SQL = f"""
WITH {CHANGES_CTE.strip()},
h AS (SELECT time_bucket(INTERVAL 1 HOUR, {utc('updated_at')}) AS hour, record_count
      FROM changes WHERE status = 'COMPLETED')
SELECT hour, count(*) AS runs, CAST(sum(record_count) AS BIGINT) AS rows,
       count(*) FILTER (WHERE record_count = 0) AS zero_row_runs
FROM h WHERE hour IS NOT NULL GROUP BY hour
"""
