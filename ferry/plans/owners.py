"""Who uploaded a job's file: job records don't name a client, but the request log does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.times import parse_utc, utc_date
from ferry.operators.asof import running
from ferry.operators.ledger import STATUS_PENDING
from ferry.operators.requests import distinct_calls, integer_field, string_field
from ferry.plans.sql import utc
from ferry.session import join_path, new_work_dir
from ferry.sources import tables

# Order of requests and jobs with the same file name and size.
_ORDER = ["at", "is_job", "call_id", "job_id"]


def registrations(changes: DataFrame) -> DataFrame:
    """Each job with what its first PENDING change says of the upload; null where it has none."""
    first = F.min(F.when(F.col("status") == STATUS_PENDING,
                         F.struct("version", "change_id", "file_name", "file_size", "created_at")))
    return (changes.groupBy("job_id").agg(first.alias("c"))
            .select("job_id", "c.file_name", "c.file_size", parse_utc("c.created_at").alias("at")))


def owners(changes: DataFrame, calls: DataFrame, work: str) -> DataFrame:
    """Each job's upload request and the client that sent it; null where no request fits.

    A job belongs to the request directly before it among the requests and jobs
    of the same file name and size, so no request gets two jobs. These sequences are
    swept per UTC day, with the last event of earlier days carried in: a name that is uploaded all the time
    is split. The sweep reads the events twice, so they are written to ``work`` first.
    """
    requests = distinct_calls(calls.where("method = 'POST' AND resource = '/upload'")).select(
        F.lit(None).cast("string").alias("job_id"), string_field(F.col("body"), "fileName").alias("file_name"),
        integer_field(F.col("body"), "fileSize").alias("file_size"), F.col("received_at").alias("at"),
        "call_id", "client_id", F.lit(False).alias("is_job"))
    jobs = registrations(changes).withColumn("is_job", F.lit(True))
    events = requests.unionByName(jobs, allowMissingColumns=True)
    events.withColumn("_day", utc_date("at")).write.parquet(work)
    events = changes.sparkSession.read.parquet(work)
    placed = F.col("file_name").isNotNull() & F.col("file_size").isNotNull() & F.col("at").isNotNull()
    swept = running(events.where(placed), ["file_name", "file_size"], "_day", _ORDER,
                    F.struct(*_ORDER, "client_id"), "max", "before", frame="before").where("is_job")
    # The event before a job is its request, or else another job, which has neither id.
    owned = swept.select("job_id", F.col("before.call_id").alias("call_id"), F.col("before.client_id").alias("client_id"))
    return owned.unionByName(events.where(F.col("is_job") & ~placed).select("job_id", "call_id", "client_id"))


def assign_job_owners(spark: SparkSession, root: str) -> DataFrame:
    """Find the client that uploaded each job."""
    return owners(tables.job_changes(spark, root), tables.api_calls(spark, root),
                  join_path(new_work_dir(spark, "job_owners"), "events"))


ASSIGN_JOB_OWNERS_SQL = f"""
WITH jobs AS (
  SELECT job_id, arg_min(struct_pack(n := file_name, s := file_size, c := created_at), {{'v': version, 'c': change_id}})
                 FILTER (WHERE status = 'PENDING') AS p
  FROM job_changes GROUP BY job_id
),
bodies AS (
  SELECT DISTINCT call_id, client_id, received_at, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_calls WHERE method = 'POST' AND resource = '/upload'
),
events AS (
  SELECT json_extract_string(body, '$.fileName') AS n, CAST(json_extract(body, '$.fileSize') AS BIGINT) AS s,
         received_at AS t, call_id, client_id, NULL AS job_id
  FROM bodies
  WHERE json_type(body, '$.fileName') = 'VARCHAR' AND json_type(body, '$.fileSize') IN ('BIGINT', 'UBIGINT')
  UNION ALL
  SELECT p.n, p.s, {utc('p.c')}, NULL, NULL, job_id FROM jobs
  WHERE p.n IS NOT NULL AND p.s IS NOT NULL AND {utc('p.c')} IS NOT NULL
),
owned AS (
  SELECT job_id, lag(call_id) OVER w AS call_id, lag(client_id) OVER w AS client_id
  FROM events WINDOW w AS (PARTITION BY n, s ORDER BY t, job_id IS NOT NULL, call_id, job_id)
)
SELECT job_id, o.call_id, o.client_id
FROM jobs LEFT JOIN (SELECT * FROM owned WHERE job_id IS NOT NULL) o USING (job_id)
"""
