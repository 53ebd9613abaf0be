"""Bucket listings: object keys, folders and parts.

An output key looks like ``output/<job_id>/output.json/run-<epoch ms>-part-r-<n>``
(or ``.../_SUCCESS``). "Keys under a prefix" is answered with an equi-join:
every key is expanded into its directory prefixes (one row per ``/`` in the
key, a small constant), so a prefix match becomes ``prefix == output_key``
and Spark can hash-partition it like any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTPUT_FOLDER_PATTERN = r"^(output/(.*?)/output\.json)/(.*)$"
RUN_PART_PATTERN = r"^run-(\d+)-part-r-\d+$"
MARKER = "_SUCCESS"


def last_segment(key) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.element_at(F.split(k, "/"), -1)


def with_output_parts(objects: DataFrame) -> DataFrame:
    """Output listing with ``folder`` (up to and including ``/output.json``),
    ``job_id`` (between ``output/`` and ``/output.json``) and ``name`` (the rest).

    All three are null for keys outside that layout.
    """
    k = F.col("object_key")
    matched = k.rlike(OUTPUT_FOLDER_PATTERN)
    return objects.select(
        "*",
        F.when(matched, F.regexp_extract(k, OUTPUT_FOLDER_PATTERN, 1)).alias("folder"),
        F.when(matched, F.regexp_extract(k, OUTPUT_FOLDER_PATTERN, 2)).alias("job_id"),
        F.when(matched, F.regexp_extract(k, OUTPUT_FOLDER_PATTERN, 3)).alias("name"))


def is_data_part(name) -> Column:
    """A part file: a non-empty name that does not start with ``_`` or ``.``."""
    n = F.col(name) if isinstance(name, str) else name
    return (F.length(n) > 0) & ~n.startswith("_") & ~n.startswith(".")


def is_run_part(segment) -> Column:
    s = F.col(segment) if isinstance(segment, str) else segment
    return s.startswith("run-")


def run_epoch(segment) -> Column:
    """The ``<epoch ms>`` of a ``run-<epoch ms>-part-r-<n>`` name, else null."""
    s = F.col(segment) if isinstance(segment, str) else segment
    return F.when(s.rlike(RUN_PART_PATTERN),
                  F.regexp_extract(s, RUN_PART_PATTERN, 1).cast("bigint"))


def by_prefix(objects: DataFrame) -> DataFrame:
    """One row per (directory prefix, object): ``prefix`` is the key's text
    before one of its ``/``, so an object is "under" ``p`` exactly when a row
    has ``prefix == p``."""
    segs = F.split(F.col("object_key"), "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(segs) - 1),
                           lambda n: F.array_join(F.slice(segs, 1, n), "/"))
    return (objects.where(F.instr("object_key", "/") > 0)
            .select(F.explode(prefixes).alias("prefix"), "*"))


def parts_per_key(objects: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """For each distinct value of ``keys[key_col]``: objects under ``<key>/``.

    Returns ``key_col, part_count, data_parts, run_parts, first_part, total_bytes``.
    Objects are summed up per prefix before the join, so that the prefix all
    of them share reaches it as one row.
    """
    wanted = keys.select(F.col(key_col).alias("prefix")).where(F.col("prefix").isNotNull()).distinct()
    return (by_prefix(objects.select("object_key", "size_bytes")).groupBy("prefix")
            .agg(F.count(F.lit(1)).alias("part_count"),
                 F.count_if(is_data_part(last_segment("object_key"))).alias("data_parts"),
                 F.count_if(is_run_part(last_segment("object_key"))).alias("run_parts"),
                 F.min("object_key").alias("first_part"),
                 F.sum("size_bytes").alias("total_bytes"))
            .join(wanted, "prefix")
            .withColumnRenamed("prefix", key_col))


PAR1 = bytes(b"PAR1")


def is_par1(col) -> Column:
    """True when a 4-byte binary value is the Parquet magic ``PAR1``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c == F.unhex(F.lit(PAR1.hex())), F.lit(False))
