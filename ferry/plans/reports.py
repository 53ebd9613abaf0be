"""The daily operations report: uploads, runs, failures, rows, storage and traffic.

Each source is reduced to one row per UTC day on its own (partial
aggregation before the shuffle), and the small daily tables are then joined
on the day; no raw rows of different sources are ever joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.times import parse_utc, utc_date
from ferry.operators.ledger import STATUS_COMPLETED, STATUS_FAILED, STATUS_RUNNING, distinct_changes
from ferry.operators.requests import distinct_calls
from ferry.sources import tables


def daily_operations_report(spark: SparkSession, root: str) -> DataFrame:
    """Uploads, runs, failures, rows converted, storage and API traffic per UTC day with any activity."""
    changes = distinct_changes(tables.job_changes(spark, root))
    uploads = (changes.where(F.col("op") == "INSERT")
               .select(utc_date(parse_utc("created_at")).alias("day"))
               .groupBy("day").agg(F.count(F.lit(1)).alias("uploads")))
    status = F.col("status")
    runs = (changes.where(status.isin(STATUS_RUNNING, STATUS_COMPLETED, STATUS_FAILED))
            .select(utc_date(parse_utc("updated_at")).alias("day"), "status", "record_count")
            .groupBy("day")
            .agg(F.count_if(status == STATUS_RUNNING).alias("runs_started"),
                 F.count_if(status == STATUS_COMPLETED).alias("runs_completed"),
                 F.count_if(status == STATUS_FAILED).alias("runs_failed"),
                 F.coalesce(F.sum(F.when(status == STATUS_COMPLETED, F.col("record_count"))),
                            F.lit(0)).alias("rows_converted")))
    inputs = (tables.input_objects(spark, root)
              .select(utc_date("modified_at").alias("day"), "size_bytes").groupBy("day")
              .agg(F.count(F.lit(1)).alias("input_objects"), F.sum("size_bytes").alias("input_bytes")))
    outputs = (tables.output_objects(spark, root)
               .select(utc_date("modified_at").alias("day"), "size_bytes").groupBy("day")
               .agg(F.count(F.lit(1)).alias("output_objects"),
                    F.sum("size_bytes").alias("output_bytes")))
    calls = distinct_calls(tables.api_calls(spark, root))
    poll = (F.col("method") == "GET") & (F.col("resource") == "/jobs")
    traffic = (calls.select(utc_date("received_at").alias("day"), "method", "resource",
                            "client_id", "duration_ms")
               .groupBy("day")
               .agg(F.count(F.lit(1)).alias("api_requests"), F.count_if(poll).alias("polls"),
                    F.approx_count_distinct("client_id", 0.01).alias("active_clients"),
                    F.percentile_approx("duration_ms", 0.95, 10000).alias("p95_ms")))
    parts = [uploads, runs, inputs, outputs, traffic]
    joined = reduce(lambda a, b: a.join(b, "day", "full_outer"), parts)
    counts = [c for c in joined.columns if c not in ("day", "p95_ms")]
    return joined.where(F.col("day").isNotNull()).fillna(0, counts).select(
        "day", "uploads", "runs_started", "runs_completed", "runs_failed",
        (F.col("runs_failed") / F.nullif(F.col("runs_completed") + F.col("runs_failed"), F.lit(0)))
        .alias("failure_rate"),
        "rows_converted", "input_objects", "input_bytes", "output_objects", "output_bytes",
        "api_requests", "polls", "active_clients", "p95_ms")
