"""Profiles of the uploaded payload rows: what the conversion must keep.

All are aggregations keyed by ``source_key``. One upload can hold a large
share of all rows; partial aggregation before the shuffle reduces it to one
row per task and key, so no task receives that upload's rows whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.sources import tables


def record_counts_per_upload(spark: SparkSession, root: str) -> DataFrame:
    """Rows per uploaded file, repeats and all-null rows included."""
    return (tables.trip_records(spark, root).groupBy("source_key")
            .agg(F.count(F.lit(1)).alias("record_count")))


RECORD_COUNTS_PER_UPLOAD_SQL = """
SELECT source_key, count(*) AS record_count FROM trip_records GROUP BY source_key
"""


def payload_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated rows per uploaded file (null equals null)."""
    payload = tables.trip_records(spark, root)
    per_row = payload.groupBy(*payload.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("source_key")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select("source_key", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated")))


PAYLOAD_DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM trip_records GROUP BY ALL)
SELECT source_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM d GROUP BY source_key
"""


def payload_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file and payload column: rows, nulls, smallest and largest value as text.

    One aggregation computes every column's statistics at once; the
    per-column rows are then made by ``stack`` on the small result.
    """
    payload = tables.trip_records(spark, root)
    cols = [c for c in payload.columns if c != "source_key"]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    stats = payload.groupBy("source_key").agg(*aggs)
    entries = ", ".join(
        f"'{c}', rows - n{i}, CAST(lo{i} AS STRING), CAST(hi{i} AS STRING)"
        for i, c in enumerate(cols))
    return stats.selectExpr(
        "source_key", "rows",
        f"stack({len(cols)}, {entries}) AS (column_name, nulls, min_text, max_text)") \
        .select("source_key", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"),
                "min_text", "max_text")


def payload_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per file: trips ending before they start, and pickups outside the file's main month."""
    payload = tables.trip_records(spark, root)
    month = F.year("pickup_at") * 12 + F.month("pickup_at") - 1
    per_month = (payload.groupBy("source_key", month.alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("dropoff_at") < F.col("pickup_at")).alias("negative"),
                      F.min("pickup_at").alias("lo"), F.max("pickup_at").alias("hi")))
    busiest = F.max(F.struct(F.col("n"), (-F.col("month")).alias("neg_month")))
    return (per_month.groupBy("source_key")
            .agg(F.sum("n").alias("rows"), F.sum("negative").alias("negative_trips"),
                 busiest.alias("main"), F.min("lo").alias("min_pickup"),
                 F.max("hi").alias("max_pickup"))
            .select("source_key", "rows", "negative_trips",
                    (F.col("rows") - F.col("main")["n"]).alias("off_month"),
                    "min_pickup", "max_pickup"))


PAYLOAD_TIME_ANOMALIES_SQL = """
WITH m AS (
  SELECT source_key, year(pickup_at) * 12 + month(pickup_at) - 1 AS month, count(*) AS n,
         count(*) FILTER (WHERE dropoff_at < pickup_at) AS negative,
         min(pickup_at) AS lo, max(pickup_at) AS hi
  FROM trip_records GROUP BY ALL
)
SELECT source_key, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(negative) AS BIGINT) AS negative_trips,
       CAST(sum(n) - arg_max(n, {'n': n, 'm': -month}) AS BIGINT) AS off_month,
       min(lo) AS min_pickup, max(hi) AS max_pickup
FROM m GROUP BY source_key
"""
