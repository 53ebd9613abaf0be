import datetime as dt

import pytest

from ferry.operators.ledger import fold_jobs
from ferry.plans import history
from ferry.sources import tables
from tests.support import assert_same, rows_of


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [(history.job_history, history.JOB_HISTORY_SQL),
                                    (history.schema_drift, history.SCHEMA_DRIFT_SQL)],
                         ids=["job_history", "schema_drift"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)


def test_current_states_are_the_current_records(spark, odd):
    changes = tables.job_changes(spark, odd)
    columns = ["job_id", "status", *history.KEPT_ATTRIBUTES]
    now = history.record_history(changes).where("is_current").select(columns)
    assert sorted(map(str, rows_of(now))) == sorted(map(str, rows_of(fold_jobs(changes).select(columns))))


def test_repeated_and_unnamed_columns(spark):
    def upload(job, day, *fields):
        return f"uploads/{job}/a/b.parquet", dt.datetime(2025, 1, day), [*fields]

    schemas = spark.createDataFrame(
        [upload("1", 1, ("a", "int32"), ("a", "string"), (None, "x"), ("b", None), ("c", "int32")),
         upload("2", 5, ("A", "int32"), ("c", "int64"), ("a", "int32"), ("b", None), (None, "y")),
         upload("3", 5), ("uploads/4/other.parquet", dt.datetime(2025, 1, 9), [("z", "x")]),
         ("uploads/none.parquet", dt.datetime(2025, 1, 9), [("z", "x")]), ("uploads/5/a/b.parquet", dt.datetime(2025, 1, 3), None)],
        "object_key string, modified_at timestamp, fields array<struct<name:string,type:string>>")
    found = sorted((r.object_key[8], r.previous_key[8], r.column_name, r.change, r.old_type, r.new_type)
                   for r in history.column_changes(schemas).collect())
    assert found == [("2", "1", "A", "added", None, "int32"), ("2", "1", "c", "retyped", "int32", "int64"),
                     ("3", "2", "A", "removed", "int32", None), ("3", "2", "a", "removed", "int32", None),
                     ("3", "2", "b", "removed", None, None), ("3", "2", "c", "removed", "int64", None)]
