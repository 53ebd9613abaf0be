"""What changed when: every past state of a job's record, and the columns of successive uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.times import utc_date
from ferry.operators.asof import filled, running, version_bucket
from ferry.operators.ledger import distinct_changes, event_time
from ferry.plans.sql import CHANGES_CTE, utc
from ferry.sources import tables

# What a change may leave as it was; the status is set by every change.
KEPT_ATTRIBUTES = ["file_name", "file_size", "input_key", "run_id", "error_message", "output_key", "record_count"]


def record_history(changes: DataFrame) -> DataFrame:
    """Every job's record after each of its changes, with the time from and to which it held.

    The last value set so far is carried forward per attribute, in blocks of
    versions, so a job with very many changes is swept by many tasks.
    """
    changes = (distinct_changes(changes)
               .select("change_id", "job_id", "version", "status", *KEPT_ATTRIBUTES, event_time().alias("valid_from"))
               .withColumn("_vb", version_bucket()))
    states = filled(changes, ["job_id"], "_vb", ["version", "change_id"], KEPT_ATTRIBUTES, "valid_from")
    return states.select("change_id", "job_id", "version", "valid_from", F.col("next._first").alias("valid_to"),
                         F.col("next").isNull().alias("is_current"), "status", *KEPT_ATTRIBUTES)


def records_at(history: DataFrame, moment: Column) -> DataFrame:
    """Each job's record as it was at ``moment``; jobs without a change by then are left out."""
    columns = ["version", "change_id", "status", *KEPT_ATTRIBUTES]
    return (history.where(F.col("valid_from") <= moment).groupBy("job_id")
            .agg(F.max(F.struct(*columns)).alias("r")).select("job_id", "r.*"))


def job_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each job's record with the time it held, so that any past moment can be looked up."""
    return record_history(tables.job_changes(spark, root))


_KEPT_SQL = ",\n       ".join(f"last_value({c} IGNORE NULLS) OVER upto AS {c}" for c in KEPT_ATTRIBUTES)
JOB_HISTORY_SQL = f"""
WITH {CHANGES_CTE.strip()},
timed AS (
  SELECT *, CASE WHEN status = 'PENDING' THEN {utc('created_at')} ELSE {utc('updated_at')} END AS valid_from
  FROM changes
)
SELECT change_id, job_id, version, valid_from, lead(valid_from) OVER job AS valid_to,
       lead(change_id) OVER job IS NULL AS is_current, status,
       {_KEPT_SQL}
FROM timed
WINDOW job AS (PARTITION BY job_id ORDER BY version, change_id),
       upto AS (PARTITION BY job_id ORDER BY version, change_id ROWS UNBOUNDED PRECEDING)
"""


UPLOAD_PATTERN = r"(?s)^uploads/([^/]+)/(.+)$"


def _uploads(schemas: DataFrame) -> DataFrame:
    """The uploads among ``schemas`` whose columns are known, with their ``file_name``."""
    return (schemas.where(F.col("fields").isNotNull() & F.col("object_key").rlike(UPLOAD_PATTERN))
            .withColumn("file_name", F.regexp_extract("object_key", UPLOAD_PATTERN, 2)))


def column_changes(schemas: DataFrame) -> DataFrame:
    """Columns that an upload adds, drops or retypes against the one before it of the same file name.

    ``schemas`` holds ``object_key, modified_at, fields``. The upload before is found per day, with
    the last one of earlier days carried in, so a name that is uploaded all the time is split. Both
    lists of columns then meet in one grouping by upload and column name.
    """
    uploads = _uploads(schemas)
    placed = uploads.select("object_key", "modified_at", "file_name", utc_date("modified_at").alias("_day"))
    order = ["modified_at", "object_key"]
    pairs = (running(placed, ["file_name"], "_day", order, F.struct(*order), "max", "before", frame="before")
             .where("before IS NOT NULL")
             .select("object_key", "file_name", F.col("before.object_key").alias("previous_key")))
    fields = uploads.select(F.col("object_key").alias("_key"), "fields")

    def side(key: str, old: bool) -> DataFrame:
        columns = pairs.join(fields, F.col(key) == F.col("_key")).select(
            "object_key", "file_name", "previous_key", F.posexplode("fields").alias("at", "field"))
        entry = F.struct("at", F.col("field.type").alias("type"))
        nothing = F.lit(None).cast("struct<at:int,type:string>")
        return columns.where("field.name IS NOT NULL").select(
            "object_key", "file_name", "previous_key", F.col("field.name").alias("column_name"),
            (entry if old else nothing).alias("old"), (nothing if old else entry).alias("new"))

    both = side("previous_key", True).unionByName(side("object_key", False))
    # Of a name that is listed twice, the first entry has the smaller place.
    met = both.groupBy("object_key", "file_name", "previous_key", "column_name").agg(
        F.min("old").alias("old"), F.min("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.type").eqNullSafe(F.col("new.type")), "retyped"))
    return met.withColumn("change", change).where("change IS NOT NULL").select(
        "object_key", "file_name", "previous_key", "column_name", "change",
        F.col("old.type").alias("old_type"), F.col("new.type").alias("new_type"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per upload, the columns and types that differ from the previous upload of the same file name."""
    return column_changes(tables.read_table(spark, root, tables.FILE_SCHEMAS))


SCHEMA_DRIFT_SQL = """
WITH uploads AS (
  SELECT object_key, modified_at, fields, regexp_extract(object_key, '^uploads/([^/]+)/(.+)$', 2, 's') AS file_name
  FROM file_schemas WHERE fields IS NOT NULL AND regexp_matches(object_key, '^uploads/([^/]+)/(.+)$', 's')
),
pairs AS (
  SELECT object_key, file_name, fields, lag(object_key) OVER w AS previous_key, lag(fields) OVER w AS old_fields
  FROM uploads WINDOW w AS (PARTITION BY file_name ORDER BY modified_at, object_key)
),
new_columns AS (
  SELECT object_key, f.name AS column_name, arg_min(struct_pack(t := f.type), i) AS t
  FROM (SELECT object_key, unnest(fields) AS f, generate_subscripts(fields, 1) AS i
        FROM pairs WHERE previous_key IS NOT NULL)
  WHERE f.name IS NOT NULL GROUP BY ALL
),
old_columns AS (
  SELECT object_key, f.name AS column_name, arg_min(struct_pack(t := f.type), i) AS t
  FROM (SELECT object_key, unnest(old_fields) AS f, generate_subscripts(old_fields, 1) AS i
        FROM pairs WHERE previous_key IS NOT NULL)
  WHERE f.name IS NOT NULL GROUP BY ALL
)
SELECT object_key, p.file_name, p.previous_key, column_name,
       CASE WHEN o.t IS NULL THEN 'added' WHEN n.t IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       o.t.t AS old_type, n.t.t AS new_type
FROM new_columns n FULL JOIN old_columns o USING (object_key, column_name) JOIN pairs p USING (object_key)
WHERE o.t IS NULL OR n.t IS NULL OR o.t.t IS DISTINCT FROM n.t.t
"""


# Types whose values another type holds without loss: any mix of them is read as the wider type.
WIDER_TYPES = {"int64": ("int32", "int64"), "double": ("int32", "float", "double")}


def common_schemas(schemas: DataFrame) -> DataFrame:
    """Per file name, every column of its uploads with the type that holds all its values, null if there is none.

    ``schemas`` holds ``object_key, fields``. Of a column listed twice in one
    upload the first entry counts. The columns of an upload are picked from its own row, so the only
    shuffle is the final grouping, which starts on the map side.
    """
    uploads = _uploads(schemas).select("file_name", "fields")
    names = F.transform("fields", lambda f: f["name"])
    first = F.filter("fields", lambda f, i: F.array_position(names, f["name"]) == i + 1)
    columns = uploads.select("file_name", F.inline(first).alias("column_name", "type"))
    kind = F.col("type")
    common = F.when(F.count_if(kind.isNull()) > 0, None).when(F.min(kind) == F.max(kind), F.min(kind))
    for wider, held in WIDER_TYPES.items():
        common = common.when(F.bool_and(kind.isin(*held)), wider)
    merged = columns.groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).alias("present"), common.alias("common_type"))
    totals = uploads.groupBy("file_name").agg(F.count(F.lit(1)).alias("uploads"))
    return merged.join(totals, "file_name").select("file_name", "column_name", "uploads", "present", "common_type")


def merge_upload_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Per file name, the one schema that reads all its uploads together, and the columns that have none."""
    return common_schemas(tables.read_table(spark, root, tables.FILE_SCHEMAS))


MERGE_UPLOAD_SCHEMAS_SQL = """
WITH uploads AS (
  SELECT object_key, fields, regexp_extract(object_key, '^uploads/([^/]+)/(.+)$', 2, 's') AS file_name
  FROM file_schemas WHERE fields IS NOT NULL AND regexp_matches(object_key, '^uploads/([^/]+)/(.+)$', 's')
),
listed AS (
  SELECT file_name, object_key, unnest(fields) AS f, generate_subscripts(fields, 1) AS i FROM uploads
),
columns AS (
  SELECT file_name, f.name AS column_name, f.type AS t FROM listed WHERE f.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_key, f.name ORDER BY i) = 1
)
SELECT file_name, column_name, (SELECT count(*) FROM uploads u WHERE u.file_name = c.file_name) AS uploads,
       count(*) AS present,
       CASE WHEN count(t) < count(*) THEN NULL WHEN count(DISTINCT t) = 1 THEN min(t)
            WHEN bool_and(t IN ('int32', 'int64')) THEN 'int64'
            WHEN bool_and(t IN ('int32', 'float', 'double')) THEN 'double' END AS common_type
FROM columns c GROUP BY file_name, column_name
"""
