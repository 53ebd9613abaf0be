"""Jobs that bring files into the ledger and group related uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.times import parse_utc
from ferry.operators.components import connected_components, star_edges
from ferry.operators.ledger import fold_jobs, known_input_keys
from ferry.operators.ledger_store import Ledger, utc_text
from ferry.operators.objects import last_segment
from ferry.session import join_path, new_work_dir
from ferry.sources import tables

UPLOAD_PREFIX = "uploads/"


def register_files(spark: SparkSession, ledger: Ledger, objects: DataFrame) -> DataFrame:
    """Register each object under ``uploads/`` that no change knows, once.

    Every such object becomes a PENDING job with a new id, its real path as
    input key and its real size; running again after that registers nothing,
    since the ledger then knows the keys.
    """
    known = known_input_keys(ledger.changes()).withColumnRenamed("input_key", "object_key")
    fresh = (objects.where(F.col("object_key").startswith(UPLOAD_PREFIX))
             .join(known, "object_key", "left_anti"))
    tz = spark.conf.get("spark.sql.session.timeZone")
    # New ids are written once before anything shuffles them, so a retried
    # task cannot hand a file a second id.
    staged = new_work_dir(spark, "registrations")
    fresh.select(
        F.expr("uuid()").alias("job_id"), F.lit("PENDING").alias("status"),
        last_segment("object_key").alias("file_name"), F.col("size_bytes").alias("file_size"),
        F.col("object_key").alias("input_key"),
        utc_text(F.col("modified_at"), tz).alias("created_at")).write.parquet(staged)
    stored = ledger.append(spark.read.parquet(staged))
    return stored.select("input_key", "job_id", "status", "file_name", "file_size",
                         parse_utc("created_at").alias("created_at"))


def register_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Register every file in the input bucket that no job knows yet."""
    work = new_work_dir(spark, "register_landed")
    ledger = Ledger(spark, [tables.table_path(root, tables.JOB_CHANGES)], join_path(work, "ledger"))
    return register_files(spark, ledger, tables.input_objects(spark, root))


REGISTER_LANDED_FILES_CHECK_SQL = """
SELECT object_key AS input_key, 'PENDING' AS status, split_part(object_key, '/', -1) AS file_name,
       size_bytes AS file_size, modified_at AS created_at
FROM input_objects
WHERE starts_with(object_key, 'uploads/')
  AND object_key NOT IN (SELECT input_key FROM job_changes WHERE input_key IS NOT NULL)
"""


def duplicate_upload_groups(spark: SparkSession, root: str) -> DataFrame:
    """Jobs uploading the same file: same exact name, or same real size and etag, chained."""
    jobs = (fold_jobs(tables.job_changes(spark, root)).where(F.col("file_name").isNotNull())
            .select("job_id", "file_name", "input_key"))
    objs = tables.input_objects(spark, root).select(
        F.col("object_key").alias("input_key"), "size_bytes", "etag")
    by_name = jobs.select(F.col("job_id").alias("node"),
                          F.concat(F.lit("name:"), "file_name").alias("link"))
    by_object = (jobs.join(objs, "input_key")
                 .select(F.col("job_id").alias("node"),
                         F.concat(F.lit("object:"), F.col("size_bytes").cast("string"),
                                  F.lit("/"), "etag").alias("link")))
    labels = connected_components(star_edges(by_name.unionByName(by_object)))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("job_id"), F.col("component").alias("group_id"),
                    "group_size"))


