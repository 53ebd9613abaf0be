"""The streaming jobs run over the tables until the input is exhausted.

Each run takes a new checkpoint folder under the shared root and uses the
``availableNow`` trigger, so it processes everything present and stops; the
same functions with a processing-time trigger serve a live deployment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.ledger_store import Ledger
from ferry.plans.sql import CHANGES_CTE, FOLD_CTE, utc
from ferry.session import join_path, new_work_dir
from ferry.sources import tables
from ferry.streaming.arrival import convert_stream, converted_rows
from ferry.streaming.landing import convert_landings, landing_results
from ferry.streaming.ledger import followed_jobs, follow_jobs, stored_jobs, upsert_jobs
from ferry.streaming.notices import current_notices, follow_results
from ferry.streaming.requests import follow_polls, poll_counts


def watch_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Follow the change log as a stream; every job's current record at the end."""
    work = new_work_dir(spark, "watch_jobs")
    source, glob = tables.stream_source(spark, root, tables.JOB_CHANGES)
    q = follow_jobs(spark, source, join_path(work, "checkpoint"), join_path(work, "jobs"), glob=glob)
    q.awaitTermination()
    return followed_jobs(spark, join_path(work, "jobs"))


UPSERT_JOBS_SNAPSHOT_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, status, file_name, file_size, input_key, created_at, updated_at,
       run_id, error_message, output_key, record_count
FROM fold
"""


WATCH_JOBS_SQL = f"""
WITH {FOLD_CTE}
SELECT job_id, status, file_name, updated_at, output_key, error_message, record_count FROM fold
"""


def upsert_jobs_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change log into a stored jobs table, batch by batch."""
    work = new_work_dir(spark, "upsert_jobs")
    source, glob = tables.stream_source(spark, root, tables.JOB_CHANGES)
    q = upsert_jobs(spark, source, join_path(work, "checkpoint"), join_path(work, "jobs"), glob=glob)
    q.awaitTermination()
    return stored_jobs(spark, join_path(work, "jobs"))


def convert_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Convert payload rows as they arrive; rows written per source file."""
    work = new_work_dir(spark, "convert_on_arrival")
    schema = tables.trip_records(spark, root).schema
    source, glob = tables.stream_source(spark, root, tables.TRIP_RECORDS)
    q = convert_stream(spark, source, schema, join_path(work, "json"), join_path(work, "checkpoint"),
                       glob=glob)
    q.awaitTermination()
    return (converted_rows(spark, join_path(work, "json"), schema)
            .groupBy("source_key").agg(F.count(F.lit(1)).alias("record_count")))


CONVERT_ON_ARRIVAL_SQL = """
SELECT source_key, count(*) AS record_count FROM trip_records GROUP BY source_key
"""


def poll_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Job-list polls per minute from the request stream, late rows tolerated."""
    work = new_work_dir(spark, "poll_rate")
    schema = tables.api_calls(spark, root).schema
    source, glob = tables.stream_source(spark, root, tables.API_CALLS)
    q = follow_polls(spark, source, schema, join_path(work, "polls"), join_path(work, "checkpoint"), glob=glob)
    q.awaitTermination()
    return poll_counts(spark, join_path(work, "polls"))


POLL_RATE_PER_MINUTE_SQL = """
WITH c AS (
  SELECT * FROM api_calls WHERE method = 'GET' AND resource = '/jobs'
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at) = 1
)
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS window_start, count(*) AS polls,
       count(DISTINCT client_id) AS clients
FROM c GROUP BY 1
"""


def notify_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Tell the client that asked for a run how it ended, from both logs as streams."""
    work = new_work_dir(spark, "notices")
    q = follow_results(spark, tables.stream_source(spark, root, tables.JOB_CHANGES),
                       tables.stream_source(spark, root, tables.API_CALLS), tables.api_calls(spark, root).schema,
                       join_path(work, "checkpoint"), join_path(work, "results"))
    q.awaitTermination()
    return current_notices(spark, join_path(work, "results"))


NOTIFY_RUN_RESULTS_SQL = f"""
WITH {CHANGES_CTE.strip()},
requests AS (
  SELECT DISTINCT call_id, received_at, client_id, json_extract_string(body, '$.jobId') AS job_id
  FROM (SELECT * FROM api_calls WHERE method = 'POST' AND resource = '/jobs' AND json_valid(body))
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.jobId') = 'VARCHAR'
),
finishes AS (
  SELECT *, {utc('updated_at')} AS finished_at FROM changes WHERE status IN ('COMPLETED', 'FAILED')
)
SELECT change_id, job_id,
       (SELECT arg_max(client_id, {{'at': received_at, 'id': call_id}}) FROM requests r
        WHERE r.job_id = f.job_id AND r.received_at <= f.finished_at) AS client_id,
       status, finished_at, record_count, split_part(error_message, chr(10), 1) AS message
FROM finishes f
"""


def convert_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Follow the input bucket as a stream; every landed file is registered, converted and recorded once."""
    work = new_work_dir(spark, "landed_files")
    ledger = Ledger(spark, [tables.table_path(root, tables.JOB_CHANGES)], join_path(work, "ledger"))
    checkpoint = join_path(work, "checkpoint")
    q = convert_landings(spark, tables.stream_source(spark, root, tables.INPUT_OBJECTS),
                         tables.input_objects(spark, root).schema, ledger, tables.trip_records(spark, root),
                         join_path(work, "bucket"), checkpoint)
    q.awaitTermination()
    return landing_results(ledger, checkpoint)


# Job ids of files that no job knew are new, so they are left out here.
CONVERT_LANDED_FILES_SQL = """
WITH jobs AS (SELECT input_key AS object_key, min(job_id) AS job_id FROM job_changes
              WHERE input_key IS NOT NULL GROUP BY 1),
started AS (SELECT DISTINCT job_id FROM job_changes WHERE status <> 'PENDING'),
counts AS (SELECT source_key AS object_key, count(*) AS n FROM trip_records GROUP BY 1)
SELECT object_key, CASE WHEN good THEN 'COMPLETED' ELSE 'FAILED' END AS status,
       CASE WHEN good THEN coalesce(n, 0) END AS record_count
FROM (SELECT object_key, coalesce(head_bytes = 'PAR1'::BLOB AND tail_bytes = 'PAR1'::BLOB, false) AS good
      FROM input_objects WHERE starts_with(object_key, 'uploads/'))
LEFT JOIN jobs USING (object_key) LEFT JOIN counts USING (object_key)
WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM started)
"""
