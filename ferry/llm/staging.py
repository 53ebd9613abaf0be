"""Intermediate tables of the text jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import new_work_dir
from ferry.sources.tables import read_table


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once below ``spark.checkpoint.dir`` and return them read back.

    Later steps then read the table instead of computing it again, also after
    an executor is lost.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def with_key(docs: DataFrame) -> DataFrame:
    """``key, doc_id, text``, where rows that agree in id and text share a key.

    The key stays usable where ids are null or repeat with another text.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
