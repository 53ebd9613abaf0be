import pytest
from pyspark.sql import functions as F
from ferry.plans import intake, models, outputs, reports
from tests.support import assert_same, duck, rows_of


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_download_requests_resolved(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(outputs.download_requests_resolved(spark, root), root,
                outputs.DOWNLOAD_REQUESTS_RESOLVED_SQL)


def _groups_brute_force(root):
    _, rows = duck(root, """
        WITH fold AS (
          SELECT job_id,
                 arg_max(file_name, {'v': version, 'c': change_id}) FILTER (WHERE file_name IS NOT NULL) AS file_name,
                 arg_max(input_key, {'v': version, 'c': change_id}) FILTER (WHERE input_key IS NOT NULL) AS input_key
          FROM job_changes GROUP BY job_id)
        SELECT f.job_id, f.file_name, o.size_bytes, o.etag
        FROM fold f LEFT JOIN input_objects o ON o.object_key = f.input_key
        WHERE f.file_name IS NOT NULL""")
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for job, name, size, etag in rows:
        for key in [("n", name)] + ([("o", size, etag)] if size is not None else []):
            if key in first:
                a, b = find(job), find(first[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[key] = job
    members = {}
    for job in parent:
        members.setdefault(find(job), []).append(job)
    out = set()
    for group in members.values():
        if len(group) >= 2:
            for job in group:
                out.add((job, min(group), len(group)))
    return out


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_duplicate_upload_groups(spark, request, where):
    root = request.getfixturevalue(where)
    got = set(rows_of(intake.duplicate_upload_groups(spark, root)))
    assert got == _groups_brute_force(root)


def test_daily_operations_report(spark, sf001):
    got = reports.daily_operations_report(spark, sf001)
    rows = got.collect()
    days = [r.day for r in rows]
    assert len(days) == len(set(days))
    _, c = duck(sf001, "SELECT count(DISTINCT call_id) FROM api_calls")
    assert sum(r.api_requests for r in rows) == c[0][0]
    _, o = duck(sf001, "SELECT sum(size_bytes) FROM output_objects")
    assert sum(r.output_bytes for r in rows) == o[0][0]


def test_failure_model_beats_base_rate(spark, sf001):
    got = models.predict_job_failure(spark, sf001).where("split = 'test'").collect()
    assert got
    rate = sum(r.failed for r in got) / len(got)
    base = max(rate, 1 - rate)
    acc = sum((r.failure_probability >= 0.5) == r.failed for r in got) / len(got)
    assert acc >= base


def test_run_time_model_beats_mean(spark, sf001):
    scored = models.predict_run_seconds(spark, sf001)
    train_mean = scored.where("split = 'train'").agg(F.avg("seconds")).first()[0]
    test = scored.where("split = 'test'").collect()
    assert test
    sse = sum((r.seconds - r.predicted_seconds) ** 2 for r in test)
    sse_mean = sum((r.seconds - train_mean) ** 2 for r in test)
    assert sse <= sse_mean * (1 + 1e-9)


def test_running_carries_across_days(spark):
    import datetime as dt
    from ferry.functions.times import utc_date
    from ferry.operators.asof import running
    t = dt.datetime(2025, 1, 1, 23, 0, tzinfo=dt.timezone.utc)
    rows = [("a", t, 0, 5), ("a", t + dt.timedelta(days=2), 1, None), ("a", t + dt.timedelta(days=2, hours=1), 0, 3),
            ("a", t + dt.timedelta(days=2, hours=2), 1, None), ("b", t, 1, None)]
    df = spark.createDataFrame(rows, "k string, at timestamp, kind int, v int").withColumn("day", utc_date("at"))
    got = sorted((r.k, r.at, r.top, r.low) for r in
                 running(running(df, ["k"], "day", ["at", "kind"], "v", "max", "top"),
                         ["k"], "day", ["at", "kind"], "v", "min", "low")
                 .where("kind = 1").collect())
    assert [(g[0], g[2], g[3]) for g in got] == [("a", 5, 5), ("a", 5, 3), ("b", None, None)]
