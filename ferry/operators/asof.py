"""Running maxima and minima in order, split into buckets.

"The largest value seen up to now" per key is a running aggregate over the
key's rows in order. Done as one window per key, a key holding a large
share of all rows would be sorted by one task. Here the window runs within
each (key, bucket), where the bucket is a coarse function of the order (the
UTC day of a time, or a block of versions). Each bucket then takes the
aggregate of the key's earlier (or later) buckets from one summary row per
key and bucket. Max and min are associative, so the parts combine exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": (F.max, F.greatest), "min": (F.min, F.least)}

# Versions per bucket when a job's changes are split by version.
VERSIONS_PER_BUCKET = 1024


def version_bucket(version: str = "version") -> Column:
    return F.floor(F.col(version) / F.lit(VERSIONS_PER_BUCKET))


def running(events: DataFrame, keys: list[str], bucket: str, order: list[str], value,
            how: str, out: str, frame: str = "upto") -> DataFrame:
    """``events`` with ``out``: ``how`` (max or min) of ``value`` over the rows of
    the same ``keys`` that come, in ``(bucket, *order)`` order:

    - ``upto``: at or before this row;
    - ``before``: strictly before this row;
    - ``after``: strictly after this row;
    - ``higher``: with a strictly higher value of the single ``order`` column;
    - ``lower``: with a strictly lower value of the single ``order`` column.

    ``bucket`` must not decrease along the order. Nulls are skipped.
    """
    agg, combine = _AGGS[how]
    v = F.col(value) if isinstance(value, str) else value
    events = events.withColumn("_v", v)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    if frame == "upto":
        within = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    elif frame == "before":
        within = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    elif frame == "after":
        within = in_bucket.rowsBetween(1, Window.unboundedFollowing)
    elif frame == "higher":
        within = in_bucket.rangeBetween(1, Window.unboundedFollowing)
    elif frame == "lower":
        within = in_bucket.rangeBetween(Window.unboundedPreceding, -1)
    else:
        raise ValueError(frame)
    if frame in ("upto", "before", "lower"):
        others = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    else:
        others = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    local = events.withColumn("_local", agg("_v").over(within))
    per_bucket = events.groupBy(*keys, bucket).agg(agg("_v").alias("_bucket_total"))
    carry = per_bucket.select(*keys, bucket, agg("_bucket_total").over(others).alias("_carry"))
    joined = local.join(carry, [*keys, bucket])
    return (joined.withColumn(out, combine(F.col("_local"), F.col("_carry")))
            .drop("_local", "_carry", "_v"))


def filled(events: DataFrame, keys: list[str], bucket: str, order: list[str], columns: list[str],
           following: str) -> DataFrame:
    """``events`` with the last set value of each of ``columns`` up to and including each row.

    Besides, ``next`` holds ``following`` of the key's next row, as a struct of
    one field that is null only where no row follows. Each bucket is swept on
    its own; what earlier buckets set last and how the later one begins comes
    from one summary row per key and bucket.
    """
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    by_bucket = Window.partitionBy(*keys).orderBy(bucket)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    place = [F.col(c) for c in order]

    def last_set(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("v"))))["v"]

    per_bucket = events.groupBy(*keys, bucket).agg(
        *[last_set(c).alias(c) for c in columns],
        F.min(F.struct(*place, F.col(following).alias("v")))["v"].alias("_first"))
    carried = per_bucket.select(
        *keys, bucket, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in columns],
        F.lead(F.struct("_first")).over(by_bucket).alias("_next_bucket"))
    others = [c for c in events.columns if c not in columns]
    local = events.select(*others, *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in columns],
                          F.lead(F.struct(F.col(following).alias("_first"))).over(in_bucket).alias("_next"))
    return local.join(carried, [*keys, bucket]).select(
        *others, *[F.coalesce(c, f"_carried_{c}").alias(c) for c in columns],
        F.coalesce("_next", "_next_bucket").alias("next"))
