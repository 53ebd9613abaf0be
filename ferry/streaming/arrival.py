"""Conversion on arrival: payload files become JSON Lines as they land.

A file-stream source reads new Parquet files with a fixed schema; the JSON
file sink commits each micro-batch's files in its ``_spark_metadata`` log
together with the checkpoint, so after a stop and restart every input row is
in the output exactly once. Readers of the output folder go through that
log and never see files of a batch that did not commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferry.session import JSON_OPTIONS
from ferry.sources.payload import encode_for_json, read_output


def convert_stream(spark: SparkSession, source: str, schema: StructType, output: str,
                   checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (encode_for_json(reader.parquet(source)).writeStream.format("json").options(**JSON_OPTIONS)
              .option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="5 seconds")
    return writer.start()


def converted_rows(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Rows the stream committed, typed with the input schema."""
    return read_output(spark, output, schema)
