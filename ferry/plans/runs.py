"""Reports on conversion runs: per-job metrics, concurrency, cost and backlog.

Counting how many runs or jobs are in a state at an instant is a sweep: each
interval adds +1 where it begins and -1 where it ends, and a running sum of
the deltas gives the count. The running sum is split by UTC day (or hour):
each day's sum starts from the carry of all earlier days, computed over one
row per day, so no window ever spans the whole event set in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, parse_utc, utc_date
from ferry.operators.ledger import STATUS_PENDING, STATUS_RUNNING, distinct_changes, event_time
from ferry.operators.asof import running
from ferry.operators.runs import closed_runs, last_run_per_job, seconds_between
from ferry.plans.sql import CHANGES_CTE, utc, utc_day
from ferry.sources import tables


def job_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per job: number of runs, start and end of its last run, run time and status."""
    per_job = last_run_per_job(tables.job_changes(spark, root))
    return per_job.select(
        "job_id", "runs", "started_at", "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"), "status")


_EVENTS_CTE = f"""
{CHANGES_CTE.strip()},
ev AS (
  SELECT job_id, version, change_id, status,
         CASE WHEN status = 'PENDING' THEN {utc('created_at')} ELSE {utc('updated_at')} END AS ev_at
  FROM changes
),
runs AS (
  SELECT r.job_id, r.version, r.change_id, r.ev_at AS started_at,
         (SELECT arg_min_null(f.ev_at, {{'v': f.version, 'c': f.change_id}}) FROM ev f
           WHERE f.job_id = r.job_id AND f.version > r.version
             AND f.status IN ('COMPLETED', 'FAILED')) AS ended_at
  FROM ev r WHERE r.status = 'RUNNING'
)"""

JOB_METRICS_SQL = f"""
WITH {_EVENTS_CTE},
last AS (
  SELECT job_id, count(*) AS runs,
         arg_max_null(started_at, {{'v': version, 'c': change_id}}) AS started_at,
         arg_max_null(ended_at, {{'v': version, 'c': change_id}}) AS ended_at
  FROM runs GROUP BY job_id
),
cur AS (SELECT job_id, arg_max(status, {{'v': version, 'c': change_id}}) AS status
        FROM changes GROUP BY job_id)
SELECT l.job_id, l.runs, l.started_at, l.ended_at,
       epoch_us(l.ended_at - l.started_at) / 1e6 AS seconds, c.status
FROM last l JOIN cur c USING (job_id)
"""


def _deltas_by_day(runs: DataFrame) -> DataFrame:
    """``+1`` at each non-empty run's start and ``-1`` at its end, summed per instant."""
    nonempty = runs.where(F.col("ended_at") > F.col("started_at"))
    events = (nonempty.select(F.col("started_at").alias("t"), F.lit(1).alias("delta"))
              .unionByName(nonempty.select(F.col("ended_at").alias("t"), F.lit(-1).alias("delta"))))
    return (events.groupBy("t").agg(F.sum("delta").alias("delta"))
            .withColumn("day", utc_date("t"))
            .withColumn("hour", F.floor(F.unix_micros("t") / F.lit(MICROS_PER_HOUR))))


def _carry_in(per_day: DataFrame, key: str, extra_periods: DataFrame) -> DataFrame:
    """Sum of all deltas of earlier periods, per period: one row per period."""
    totals = (per_day.select(key, "delta")
              .unionByName(extra_periods.select(key, F.lit(0).alias("delta")))
              .groupBy(key).agg(F.sum("delta").alias("total")))
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(key, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carry"))


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of runs in progress at once per UTC day, and when it is first reached.

    Runs become +1/-1 events; the number in progress after an event is the
    running sum of deltas. The candidates for a day's peak are the levels
    after each of its events and the level carried in at midnight.
    """
    runs = closed_runs(tables.job_changes(spark, root))
    deltas = _deltas_by_day(runs)
    start_days = runs.select(utc_date("started_at").alias("day")).distinct()
    carry = _carry_in(deltas, "day", start_days)
    # Levels: a running sum within each hour plus the carry of all earlier
    # hours (one row per hour), so no single task sums a busy day alone.
    hour_carry = _carry_in(deltas, "hour", deltas.select("hour").where(F.lit(False)))
    in_hour = Window.partitionBy("hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    levels = (deltas.join(hour_carry, "hour")
              .select("day", "t", (F.col("carry") + F.sum("delta").over(in_hour)).alias("level")))
    midnight = F.timestamp_micros(F.unix_date("day").cast("long") * F.lit(MICROS_PER_DAY))
    # The level at the start of a day is the carry from earlier days and what
    # starts or ends at midnight itself.
    at_midnight = deltas.where(F.col("t") == midnight).select("day", F.col("delta").alias("change"))
    openings = carry.join(at_midnight, "day", "left").select(
        "day", midnight.alias("t"), (F.col("carry") + F.coalesce("change", F.lit(0))).alias("level"))
    candidates = levels.unionByName(openings).join(start_days, "day", "left_semi")
    best = F.max(F.struct(F.col("level"), (-F.unix_micros("t")).alias("neg_t")))
    return (candidates.groupBy("day").agg(best.alias("best"))
            .select("day", F.col("best")["level"].cast("bigint").alias("peak"),
                    F.timestamp_micros(-F.col("best")["neg_t"]).alias("peak_at")))


PEAK_CONCURRENCY_SQL = f"""
WITH {_EVENTS_CTE},
closed AS (SELECT * FROM runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL),
ne AS (SELECT * FROM closed WHERE ended_at > started_at),
d AS (SELECT t, sum(delta) AS delta FROM (
        SELECT started_at AS t, 1 AS delta FROM ne UNION ALL SELECT ended_at, -1 FROM ne) GROUP BY t),
lv AS (SELECT t, sum(delta) OVER (ORDER BY t ROWS UNBOUNDED PRECEDING) AS level FROM d),
days AS (SELECT DISTINCT {utc_day('started_at')} AS day FROM closed),
cand AS (
  SELECT {utc_day('t')} AS day, t, level FROM lv
  UNION ALL
  SELECT day, CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC',
         coalesce((SELECT arg_max(level, t) FROM lv WHERE t <= CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC'), 0)
  FROM days
)
SELECT day, CAST(max(level) AS BIGINT) AS peak, arg_min(t, {{'l': -level, 't': t}}) AS peak_at
FROM cand WHERE day IN (SELECT day FROM days) GROUP BY day
"""


WORKERS = 2
PRICE_PER_WORKER_HOUR = 0.44
MINIMUM_BILLED_HOURS = 1.0 / 60.0


def estimate_run_cost(spark: SparkSession, root: str) -> DataFrame:
    """Daily conversion cost: each closed run billed at two workers, at least a minute."""
    runs = closed_runs(tables.job_changes(spark, root))
    hours = F.greatest(seconds_between(F.col("started_at"), F.col("ended_at")) / F.lit(3600.0),
                       F.lit(MINIMUM_BILLED_HOURS))
    return (runs.select(utc_date("started_at").alias("day"), hours.alias("hours"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("hours").alias("run_hours"))
            .withColumn("cost", F.col("run_hours") * F.lit(WORKERS * PRICE_PER_WORKER_HOUR)))


ESTIMATE_RUN_COST_SQL = f"""
WITH {_EVENTS_CTE},
closed AS (SELECT * FROM runs WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT {utc_day('started_at')} AS day, count(*) AS runs,
       sum(greatest(epoch_us(ended_at - started_at) / 3600e6, 1.0 / 60)) AS run_hours,
       sum(greatest(epoch_us(ended_at - started_at) / 3600e6, 1.0 / 60)) * 2 * 0.44 AS cost
FROM closed GROUP BY 1
"""


def _hour_end_after(ts) -> F.Column:
    """Index of the first whole UTC hour strictly after ``ts`` (hours since the epoch)."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) + F.lit(1)


def hourly_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Jobs waiting (PENDING) or running at the end of each UTC hour.

    A job's status at an hour end is that of its highest-version change whose
    event time lies before it. Per job, the changes are swept in time order
    (per UTC day, with earlier days carried in), giving segments of constant
    status; each PENDING or RUNNING segment adds +1 at the first hour end it
    covers and -1 after its last, so the work is proportional to the
    changes, not to jobs times hours.
    """
    changes = distinct_changes(tables.job_changes(spark, root)).select(
        "job_id", "version", "change_id", "status", event_time().alias("at")) \
        .where(F.col("at").isNotNull())
    at_instant = (changes.groupBy("job_id", "at")
                  .agg(F.max(F.struct("version", "change_id", "status")).alias("top"))
                  .withColumn("day", utc_date("at")))
    so_far = running(at_instant, ["job_id"], "day", ["at"], "top", "max", "so_far", frame="upto")
    segments = running(so_far, ["job_id"], "day", ["at"], "at", "min", "until", frame="after") \
        .select("job_id", "at", F.col("so_far")["status"].alias("status"), "until")
    counted = segments.where(F.col("status").isin(STATUS_PENDING, STATUS_RUNNING))
    opens = counted.select(_hour_end_after(F.col("at")).alias("h"), "status", F.lit(1).alias("d"))
    closes = counted.where(F.col("until").isNotNull()).select(
        _hour_end_after(F.col("until")).alias("h"), "status", F.lit(-1).alias("d"))
    deltas = (opens.unionByName(closes).groupBy("h")
              .agg(F.sum(F.when(F.col("status") == STATUS_PENDING, F.col("d")).otherwise(0)).alias("dp"),
                   F.sum(F.when(F.col("status") == STATUS_RUNNING, F.col("d")).otherwise(0)).alias("dr")))
    bounds = changes.agg(_hour_end_after(F.min("at")).alias("lo"),
                         _hour_end_after(F.max("at")).alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    upto = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    # One row per hour of the log's span: the running sum runs over hours, not events.
    return (hours.join(deltas, "h", "left").fillna(0, ["dp", "dr"])
            .select(F.timestamp_micros(F.col("h") * F.lit(MICROS_PER_HOUR)).alias("hour_end"),
                    F.sum("dp").over(upto).cast("bigint").alias("pending"),
                    F.sum("dr").over(upto).cast("bigint").alias("running")))


HOURLY_BACKLOG_SQL = f"""
WITH {CHANGES_CTE.strip()},
ev AS (
  SELECT job_id, version, change_id, status,
         CASE WHEN status = 'PENDING' THEN {utc('created_at')} ELSE {utc('updated_at')} END AS ev_at
  FROM changes
),
ok AS (SELECT * FROM ev WHERE ev_at IS NOT NULL),
hours AS (
  SELECT unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(ev_at)) + INTERVAL 1 HOUR,
                                time_bucket(INTERVAL 1 HOUR, max(ev_at)) + INTERVAL 1 HOUR,
                                INTERVAL 1 HOUR)) AS hour_end
  FROM ok
),
st AS (
  SELECT h.hour_end, o.job_id, arg_max(o.status, {{'v': o.version, 'c': o.change_id}}) AS status
  FROM hours h JOIN ok o ON o.ev_at < h.hour_end
  GROUP BY h.hour_end, o.job_id
)
SELECT h.hour_end,
       count(*) FILTER (WHERE st.status = 'PENDING') AS pending,
       count(*) FILTER (WHERE st.status = 'RUNNING') AS running
FROM hours h LEFT JOIN st USING (hour_end)
GROUP BY h.hour_end
"""


def retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per job that ever failed: failures, whether a later run succeeded, and after how many runs.

    ``attempts_to_recover`` counts the RUNNING changes after the first failure
    up to the first success after it; null when the job never recovered.
    The first failure and first success are per-job aggregates joined back,
    so no step holds a job's changes in one window.
    """
    changes = distinct_changes(tables.job_changes(spark, root))
    version, status = F.col("version"), F.col("status")
    failed = status == "FAILED"
    firsts = changes.groupBy("job_id").agg(F.min(F.when(failed, version)).alias("first_failure")) \
        .where(F.col("first_failure").isNotNull())
    marked = changes.join(firsts, "job_id")
    after = version > F.col("first_failure")
    successes = (marked.groupBy("job_id")
                 .agg(F.min(F.when(after & (status == "COMPLETED"), version)).alias("first_success")))
    retry = after & (status == STATUS_RUNNING) & (version < F.col("first_success"))
    return (marked.join(successes, "job_id")
            .groupBy("job_id")
            .agg(F.count_if(failed).alias("failures"),
                 F.max(F.col("first_success").isNotNull()).alias("recovered"),
                 F.count_if(retry).alias("retries"))
            .select("job_id", "failures", "recovered",
                    F.when(F.col("recovered"), F.col("retries")).alias("attempts_to_recover")))


RETRY_OUTCOMES_SQL = f"""
WITH {CHANGES_CTE.strip()},
f AS (SELECT job_id, min(version) FILTER (WHERE status = 'FAILED') AS first_failure,
             count(*) FILTER (WHERE status = 'FAILED') AS failures
      FROM changes GROUP BY job_id HAVING count(*) FILTER (WHERE status = 'FAILED') > 0),
r AS (SELECT f.job_id, f.failures,
             min(c.version) FILTER (WHERE c.status = 'COMPLETED' AND c.version > f.first_failure) AS recovered_at,
             f.first_failure
      FROM f JOIN changes c USING (job_id) GROUP BY f.job_id, f.failures, f.first_failure)
SELECT r.job_id, r.failures, r.recovered_at IS NOT NULL AS recovered,
       CASE WHEN r.recovered_at IS NOT NULL THEN
         (SELECT count(*) FROM changes c WHERE c.job_id = r.job_id AND c.status = 'RUNNING'
            AND c.version > r.first_failure AND c.version < r.recovered_at) END AS attempts_to_recover
FROM r
"""


def conversion_throughput_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of run start: completed runs, rows they converted, and rows per run-second."""
    done = closed_runs(tables.job_changes(spark, root)).where(F.col("outcome") == "COMPLETED")
    return (done.select(utc_date("started_at").alias("day"), "record_count",
                        seconds_between(F.col("started_at"), F.col("ended_at")).alias("seconds"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("record_count").alias("rows"),
                 F.sum("seconds").alias("run_seconds"))
            .withColumn("rows_per_second",
                        F.when(F.col("run_seconds") > 0, F.col("rows") / F.col("run_seconds"))))


CONVERSION_THROUGHPUT_DAILY_SQL = f"""
WITH {CHANGES_CTE.strip()},
ev AS (
  SELECT job_id, version, change_id, status, record_count,
         CASE WHEN status = 'PENDING' THEN {utc('created_at')} ELSE {utc('updated_at')} END AS ev_at
  FROM changes
),
r AS (
  SELECT s.ev_at AS started_at,
         (SELECT arg_min_null(f.ev_at, {{'v': f.version, 'c': f.change_id}}) FROM ev f
           WHERE f.job_id = s.job_id AND f.version > s.version AND f.status IN ('COMPLETED', 'FAILED')) AS ended_at,
         (SELECT arg_min_null(f.status, {{'v': f.version, 'c': f.change_id}}) FROM ev f
           WHERE f.job_id = s.job_id AND f.version > s.version AND f.status IN ('COMPLETED', 'FAILED')) AS outcome,
         (SELECT arg_min_null(f.record_count, {{'v': f.version, 'c': f.change_id}}) FROM ev f
           WHERE f.job_id = s.job_id AND f.version > s.version AND f.status IN ('COMPLETED', 'FAILED')) AS record_count
  FROM ev s WHERE s.status = 'RUNNING'
),
d AS (SELECT * FROM r WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND outcome = 'COMPLETED')
SELECT {utc_day('started_at')} AS day, count(*) AS runs, CAST(sum(record_count) AS BIGINT) AS rows,
       sum(epoch_us(ended_at - started_at) / 1e6) AS run_seconds,
       CASE WHEN sum(epoch_us(ended_at - started_at)) > 0
            THEN sum(record_count) / sum(epoch_us(ended_at - started_at) / 1e6) END AS rows_per_second
FROM d GROUP BY 1
"""


def queue_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """Per registered job that was started: how long it waited from upload to first start.

    ``created_at`` is the PENDING insert's time; ``first_started_at`` the
    earliest RUNNING change time (UTC) of the job. One aggregation per job.
    """
    changes = tables.job_changes(spark, root)
    is_run = F.col("status") == STATUS_RUNNING
    per_job = changes.groupBy("job_id").agg(
        F.min(F.when(F.col("status") == STATUS_PENDING, parse_utc("created_at"))).alias("created_at"),
        F.min(F.when(is_run, parse_utc("updated_at"))).alias("first_started_at"))
    return (per_job.where(F.col("created_at").isNotNull() & F.col("first_started_at").isNotNull())
            .withColumn("wait_seconds",
                        seconds_between(F.col("created_at"), F.col("first_started_at"))))


QUEUE_WAIT_TIMES_SQL = f"""
WITH j AS (
  SELECT job_id,
         min({utc('created_at')}) FILTER (WHERE status = 'PENDING') AS created_at,
         min({utc('updated_at')}) FILTER (WHERE status = 'RUNNING') AS first_started_at
  FROM job_changes GROUP BY job_id
)
SELECT job_id, created_at, first_started_at,
       epoch_us(first_started_at - created_at) / 1e6 AS wait_seconds
FROM j WHERE created_at IS NOT NULL AND first_started_at IS NOT NULL
"""
