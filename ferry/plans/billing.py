"""What the service costs: its use per month at the unit prices of its parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.times import utc_date
from ferry.operators.ledger import distinct_changes
from ferry.operators.requests import distinct_calls
from ferry.plans.runs import PRICE_PER_WORKER_HOUR, WORKERS
from ferry.sources import tables

# Dollars. Free tiers, reads of the job store and logs are left out.
PRICE_PER_MILLION_REQUESTS = 3.50
PRICE_PER_FUNCTION_CALL = 0.0000002
PRICE_PER_GB_SECOND = 0.0000166667
PRICE_PER_STORED_GB_MONTH = 0.023
PRICE_PER_MILLION_WRITES = 0.625
# Memory of the functions that answer requests.
FUNCTION_GB = 0.5

_USES = ("requests", "function_ms", "run_seconds", "stored_bytes", "writes")


def _month(at: str) -> Column:
    return F.trunc(utc_date(at), "month").alias("month")


def _used(rows: DataFrame, at: str, **uses: Column) -> DataFrame:
    """``rows`` summed up by month, with every kind of use as a column and ``active`` unless it is storage."""
    sums = rows.groupBy(_month(at)).agg(*[F.sum(amount).cast("double").alias(name) for name, amount in uses.items()])
    return sums.select("month", *[F.col(u) if u in uses else F.lit(None).cast("double").alias(u) for u in _USES],
                       F.lit("stored_bytes" not in uses).alias("active"))


def monthly_bill(calls: DataFrame, run_log: DataFrame, changes: DataFrame, *listings: DataFrame) -> DataFrame:
    """Each month's cost by part, from the first to the last month with a request, a run or a change.

    Storage is billed for all objects of ``listings`` modified before the
    month's end. Every table is summed up by month before anything is joined,
    so the running total sees one row per month.
    """
    one = F.lit(1)
    used = _used(distinct_calls(calls.select("call_id", "received_at", "duration_ms")), "received_at",
                 requests=one, function_ms=F.col("duration_ms"))
    used = used.unionByName(_used(run_log, "started_at", run_seconds=F.col("execution_seconds")))
    used = used.unionByName(_used(distinct_changes(changes.select("change_id", "logged_at")), "logged_at", writes=one))
    for objects in listings:
        used = used.unionByName(_used(objects, "modified_at", stored_bytes=F.col("size_bytes")))

    active = F.when(F.col("active"), F.col("month"))
    sums = used.groupBy("month").agg(*[F.sum(u).alias(u) for u in _USES], F.min(active).alias("active"))
    # Months without any use lie between two with some: each month is followed by those up to the next one.
    by_month = Window.orderBy("month")
    following = F.lead("month").over(by_month)
    whole = by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    months = sums.select(
        "month", *[u for u in _USES if u != "stored_bytes"],
        F.sum("stored_bytes").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("stored_bytes"),
        F.min("active").over(whole).alias("first"), F.max("active").over(whole).alias("last"),
        F.sequence("month", F.coalesce(F.add_months(following, -1), "month"), F.expr("interval 1 month")).alias("span"))
    billed = months.select("*", F.posexplode("span").alias("at", "billed")).where("billed BETWEEN first AND last")

    def use(name: str) -> Column:
        return F.when(F.col("at") == 0, F.coalesce(name, F.lit(0.0))).otherwise(0.0)

    costs = {
        "requests_cost": use("requests") * PRICE_PER_MILLION_REQUESTS / 1e6,
        "functions_cost": (use("requests") * PRICE_PER_FUNCTION_CALL
                           + use("function_ms") / 1000 * FUNCTION_GB * PRICE_PER_GB_SECOND),
        "runs_cost": use("run_seconds") / 3600 * WORKERS * PRICE_PER_WORKER_HOUR,
        "storage_cost": F.coalesce("stored_bytes", F.lit(0.0)) / 2**30 * PRICE_PER_STORED_GB_MONTH,
        "ledger_cost": use("writes") * PRICE_PER_MILLION_WRITES / 1e6,
    }
    parts = billed.select(F.col("billed").alias("month"), *[cost.alias(name) for name, cost in costs.items()])
    return parts.withColumn("total_cost", sum((F.col(c) for c in costs), F.lit(0.0)))


def monthly_service_bill(spark: SparkSession, root: str) -> DataFrame:
    """What the service cost each month, part by part, from its real use."""
    return monthly_bill(tables.api_calls(spark, root), tables.read_table(spark, root, tables.RUN_LOG),
                        tables.job_changes(spark, root), tables.input_objects(spark, root),
                        tables.output_objects(spark, root))


MONTHLY_SERVICE_BILL_SQL = """
WITH calls AS (SELECT DISTINCT call_id, received_at AS t, duration_ms FROM api_calls),
writes AS (SELECT DISTINCT change_id, logged_at AS t FROM job_changes),
objects AS (SELECT modified_at AS t, size_bytes FROM input_objects
            UNION ALL SELECT modified_at, size_bytes FROM output_objects),
bounds AS (
  SELECT date_trunc('month', min(timezone('UTC', t))) AS first, date_trunc('month', max(timezone('UTC', t))) AS last
  FROM (SELECT t FROM calls UNION ALL SELECT t FROM writes UNION ALL SELECT started_at FROM run_log)
),
months AS (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS m FROM bounds),
parts AS (
  SELECT CAST(m AS DATE) AS month,
         (SELECT count(*) * 3.50 / 1e6 FROM calls WHERE date_trunc('month', timezone('UTC', t)) = m) AS requests_cost,
         (SELECT count(*) * 2e-7 + coalesce(sum(duration_ms), 0) * 0.5 / 1e3 * 1.66667e-5
          FROM calls WHERE date_trunc('month', timezone('UTC', t)) = m) AS functions_cost,
         (SELECT coalesce(sum(execution_seconds), 0) * 2 * 0.44 / 3600e0
          FROM run_log WHERE date_trunc('month', timezone('UTC', started_at)) = m) AS runs_cost,
         (SELECT coalesce(sum(size_bytes), 0) * 0.023 / 1073741824e0
          FROM objects WHERE timezone('UTC', t) < m + INTERVAL 1 MONTH) AS storage_cost,
         (SELECT count(*) * 0.625 / 1e6 FROM writes WHERE date_trunc('month', timezone('UTC', t)) = m) AS ledger_cost
  FROM months
)
SELECT *, requests_cost + functions_cost + runs_cost + storage_cost + ledger_cost AS total_cost FROM parts
"""
