import os

import pytest
from ferry.plans import streams
from ferry.streaming.arrival import convert_stream, converted_rows
from tests.support import assert_same


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where):
    root = request.getfixturevalue(where)
    found = streams.convert_landed_files(spark, root)
    assert_same(found.select("object_key", "status", "record_count"), root, streams.CONVERT_LANDED_FILES_SQL)
    assert found.where("(status = 'FAILED') = (coalesce(error_message, '') = '')").count() == 0


def test_typed_map_keys_survive_conversion_on_arrival(spark, scratch):
    rows = spark.sql("SELECT map(1, 'a') AS m, timestamp_ntz'2025-01-02 03:04:05.678901' AS t, CAST(1.5 AS DECIMAL(9,2)) AS d")
    rows.write.parquet(f"{scratch}/in")
    convert_stream(spark, f"{scratch}/in", rows.schema, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert converted_rows(spark, f"{scratch}/out", rows.schema).collect() == rows.collect()
