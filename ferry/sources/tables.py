"""The service's own tables, one Parquet file or folder per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.session import join_path

# The change log of the job store, the API request log, the listings of the
# input and output buckets, and the payload rows found in uploaded files.
JOB_CHANGES = "job_changes"
API_CALLS = "api_calls"
INPUT_OBJECTS = "input_objects"
OUTPUT_OBJECTS = "output_objects"
TRIP_RECORDS = "trip_records"
# The columns of the uploaded files.
FILE_SCHEMAS = "file_schemas"
# The job service's own log of finished runs.
RUN_LOG = "run_log"


def table_path(root: str, name: str) -> str:
    return join_path(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def job_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, JOB_CHANGES)


def api_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_CALLS)


def input_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INPUT_OBJECTS)


def output_objects(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, OUTPUT_OBJECTS)


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """All payload rows; a column that only some files hold is null in the others."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(root, TRIP_RECORDS))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for reading a table as a file stream.

    A file stream reads a folder. A table stored as a folder is streamed
    as it is; a table stored as one file is streamed from its parent folder
    with a filter on its file name.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(p).isDirectory():
        return path, None
    return root, f"{name}.parquet"
