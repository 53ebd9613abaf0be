"""Bucket listings read from a file system instead of a listing table.

Spark's ``binaryFile`` source lists files in parallel; selecting only
``path``, ``length`` and ``modificationTime`` prunes the ``content`` column,
so no file is opened. The result has the columns of the service's listing
tables (``object_key`` relative to the bucket root, ``size_bytes``,
``modified_at``). The source skips empty files and names starting with ``_``
or ``.``, as every Spark file source does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as the file source reports paths."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()


def list_bucket(spark: SparkSession, bucket_root: str) -> DataFrame:
    """One row per file under ``bucket_root``: ``object_key, size_bytes, modified_at``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(bucket_root).select("path", "length", "modificationTime"))
    qualified = _qualified(spark, bucket_root).rstrip("/") + "/"
    return files.select(
        F.when(F.col("path").startswith(qualified),
               F.expr(f"substring(path, {len(qualified) + 1})")).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"))
