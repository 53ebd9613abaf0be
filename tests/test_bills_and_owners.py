import datetime as dt

import pytest
from ferry.plans import billing, history, owners
from tests.support import assert_same, rows_of

UTC = dt.timezone.utc


@pytest.mark.parametrize("where", ["sf001", "odd"])
@pytest.mark.parametrize("fn,sql", [(billing.monthly_service_bill, billing.MONTHLY_SERVICE_BILL_SQL),
                                    (owners.assign_job_owners, owners.ASSIGN_JOB_OWNERS_SQL),
                                    (history.merge_upload_schemas, history.MERGE_UPLOAD_SCHEMAS_SQL)],
                         ids=["monthly_service_bill", "assign_job_owners", "merge_upload_schemas"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)


def test_months_without_use_are_billed_for_storage(spark):
    def at(month):
        return dt.datetime(2025, month, 15, tzinfo=UTC)

    calls = spark.createDataFrame([(1, at(3), 2000), (1, at(3), 2000)], "call_id long, received_at timestamp, duration_ms int")
    log = spark.createDataFrame([(at(6), 1800.0), (at(6), None)], "started_at timestamp, execution_seconds double")
    changes = spark.createDataFrame([], "change_id long, logged_at timestamp")
    objects = spark.createDataFrame([(at(m), 2**30) for m in (1, 4, 8)], "modified_at timestamp, size_bytes long")
    bill = {r.month.month: r for r in billing.monthly_bill(calls, log, changes, objects).collect()}
    assert sorted(bill) == [3, 4, 5, 6]
    assert [round(bill[m].storage_cost, 9) for m in (3, 4, 5, 6)] == [0.023, 0.046, 0.046, 0.046]
    assert bill[3].requests_cost == pytest.approx(3.5e-6)
    assert bill[3].functions_cost == pytest.approx(2e-7 + 1.66667e-5)
    assert [bill[m].runs_cost for m in (3, 4, 5)] == [0, 0, 0] and bill[6].runs_cost == pytest.approx(0.44)
    assert billing.monthly_bill(calls.limit(0), log.limit(0), changes, objects).count() == 0


def test_common_types(spark):
    def uploads(name, *types):
        return [(f"uploads/{i}/{name}", [("c", t)]) for i, t in enumerate(types)]

    rows = [*uploads("same", "string", "string"), *uploads("whole", "int32", "int64"), *uploads("real", "int32", "float"),
            *uploads("mixed", "int64", "double"), *uploads("unknown", None, None), *uploads("part/known", "int32", None),
            ("uploads/1/twice", [("c", "int32"), None, (None, "x"), ("c", "string"), ("C", "string")]),
            ("uploads/2/twice", []), ("uploads/3/twice", None), ("other/3/twice", [("c", "string")])]
    schemas = spark.createDataFrame(rows, "object_key string, fields array<struct<name:string,type:string>>")
    found = {r[:2]: r[2:] for r in rows_of(history.common_schemas(schemas))}
    assert found == {("same", "c"): (2, 2, "string"), ("whole", "c"): (2, 2, "int64"), ("real", "c"): (2, 2, "double"),
                     ("mixed", "c"): (2, 2, None), ("unknown", "c"): (2, 2, None), ("part/known", "c"): (2, 2, None),
                     ("twice", "c"): (2, 1, "int32"), ("twice", "C"): (2, 1, "string")}
