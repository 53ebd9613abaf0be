"""Sharing out rows evenly where a few keys hold many of them, and numbering rows in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.staging import stored

# A key with more than this share of all rows is joined by broadcast. There are at most as many such keys.
HEAVY_KEYS = 1000


def joined_evenly(rows: DataFrame, groups: DataFrame, key: str, size: str, row_id: Column) -> DataFrame:
    """``rows`` left-joined with ``groups``, which has one row per ``key`` and should be a stored table.

    ``size`` counts the rows of each group. Groups with more than a thousandth of all these rows number
    fewer than a thousand, so they are broadcast; their rows go to the shuffle of the others under a key
    made of ``row_id``, which matches nothing. ``key`` is a binary column longer than 20 bytes.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [c for c in groups.columns if c != key]

    def prefixed(part: DataFrame, prefix: str) -> DataFrame:
        return part.select(*(F.col(c).alias(prefix + c) for c in part.columns))

    heavy = prefixed(groups.where(F.col(size) * HEAVY_KEYS > total), "_heavy_")
    probe = F.when(F.col(f"_heavy_{key}").isNull(), F.col(key)).otherwise(F.encode(row_id.cast("string"), "utf-8"))
    return (rows.join(F.broadcast(heavy), F.col(key) == F.col(f"_heavy_{key}"), "left").withColumn("_probe", probe)
            .join(prefixed(groups, "_light_").hint("merge"), F.col("_probe") == F.col(f"_light_{key}"), "left")
            .select(*rows.columns, *(F.coalesce(f"_heavy_{c}", f"_light_{c}").alias(c) for c in values)))


def numbered(rows: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within their group in the given order, and ``size`` of the group.

    Rows are sorted by range, so a group with many rows is spread over many tasks. Each range counts its
    own rows and adds those of the group in the ranges before it. ``name`` is that of the stored table.
    """
    ranged = stored(rows.repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), name)
    counts = ranged.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_here"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*groups, "_range", F.coalesce(F.sum("_here").over(before), F.lit(0)).alias("_before"),
                           F.sum("_here").over(Window.partitionBy(*groups)).alias("size"))
    places = Window.partitionBy(*groups, "_range").orderBy(*order)
    counts = counts.select(*(F.col(c).alias(f"_{c}") for c in groups), F.col("_range").alias("_its_range"),
                           "_before", "size")
    same = F.col("_range") == F.col("_its_range")
    for c in groups:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (ranged.withColumn("_place", F.row_number().over(places)).join(counts, same)
            .select(*rows.columns, (F.col("_before") + F.col("_place") - 1).alias("rank"), "size"))
