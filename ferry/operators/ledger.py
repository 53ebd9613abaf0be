"""The job ledger: a change log of the job store, folded into current records.

A job record is keyed by ``job_id`` and patched in place: a ``PENDING`` insert
on upload, ``RUNNING`` on each start, ``COMPLETED`` or ``FAILED`` at the end of
each run. Every write sets ``status``; any other attribute is null when the
write did not set it, and a write never clears a value.

The fold is one aggregation keyed by ``job_id``. Each attribute is the
maximum of a ``(version, change_id, value)`` struct over the rows where the
value is set, so the result does not depend on arrival order, and repeated
deliveries of one change (identical rows) cannot change it. That lets the
fold skip a separate de-duplication shuffle; partial aggregation before the
exchange also collapses a job with very many changes on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.times import parse_utc

# Attributes carried by the fold besides status, in record order.
FOLDED_ATTRIBUTES = (
    "file_name",
    "file_size",
    "input_key",
    "created_at",
    "updated_at",
    "run_id",
    "error_message",
    "output_key",
    "record_count",
)

STATUS_PENDING = "PENDING"
STATUS_RUNNING = "RUNNING"
STATUS_COMPLETED = "COMPLETED"
STATUS_FAILED = "FAILED"
FINISHED_STATUSES = (STATUS_COMPLETED, STATUS_FAILED)



def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; copies of a change are identical rows."""
    return changes.dropDuplicates(["change_id"])


def latest(value, *order: str) -> Column:
    """The value of the highest ``order`` among rows where ``value`` is set."""
    v = F.col(value) if isinstance(value, str) else value
    key = F.struct(*[F.col(o) for o in order], v.alias("v"))
    return F.max(F.when(v.isNotNull(), key))["v"]


def latest_set(value: str) -> Column:
    """Last value written for one attribute: by version, ties to higher change_id."""
    return latest(value, "version", "change_id")


def fold_stamped(changes: DataFrame, attributes=FOLDED_ATTRIBUTES) -> DataFrame:
    """Partial fold that keeps each attribute's ``(version, change_id)`` stamp.

    Columns: ``job_id`` and, for ``status`` and every attribute, a struct
    ``(version, change_id, v)`` of the last write that set it. Stamped folds
    can be merged with :func:`merge_stamped`, which is how a stored jobs
    table is brought up to date batch by batch.
    """
    def stamp(c: str) -> Column:
        v = F.col(c)
        return F.max(F.when(v.isNotNull(), F.struct("version", "change_id", v.alias("v")))).alias(c)

    return changes.groupBy("job_id").agg(stamp("status"), *[stamp(c) for c in attributes])


def merge_stamped(*stamped: DataFrame) -> DataFrame:
    """Merge stamped folds; the later stamp wins per attribute, nulls never win."""
    union = stamped[0]
    for other in stamped[1:]:
        union = union.unionByName(other)
    cols = [c for c in union.columns if c != "job_id"]
    return union.groupBy("job_id").agg(*[F.max(c).alias(c) for c in cols])


def unstamp(stamped: DataFrame) -> DataFrame:
    """Current records from a stamped fold, times parsed as UTC."""
    out = stamped.select(
        "job_id", *[F.col(c)["v"].alias(c) for c in stamped.columns if c != "job_id"])
    return out.select(
        "job_id",
        "status",
        "file_name",
        "file_size",
        "input_key",
        parse_utc("created_at").alias("created_at"),
        parse_utc("updated_at").alias("updated_at"),
        "run_id",
        "error_message",
        "output_key",
        "record_count",
    )


def fold_jobs(changes: DataFrame) -> DataFrame:
    """Current record per job: status from the highest version (ties to the
    higher change_id), each other attribute from the highest version that set
    it; ``created_at`` and ``updated_at`` parsed as UTC."""
    return unstamp(fold_stamped(changes))


def event_time() -> Column:
    """When a change happened: ``created_at`` for a PENDING write, else ``updated_at``."""
    return F.when(F.col("status") == STATUS_PENDING,
                  parse_utc("created_at")).otherwise(parse_utc("updated_at"))


def known_input_keys(changes: DataFrame) -> DataFrame:
    """Every input key any change set, once."""
    return changes.where(F.col("input_key").isNotNull()).select("input_key").distinct()
