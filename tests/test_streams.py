import os

import pytest
from pyspark.sql import functions as F

from ferry.plans import streams
from ferry.sources import tables
from ferry.streaming.requests import finished_windows, follow_polls, poll_counts
from tests.support import assert_same, rows_of

CASES = [
    (streams.watch_jobs, streams.WATCH_JOBS_SQL),
    (streams.upsert_jobs_snapshot, streams.UPSERT_JOBS_SNAPSHOT_SQL),
    (streams.convert_on_arrival, streams.CONVERT_ON_ARRIVAL_SQL),
    (streams.poll_rate_per_minute, streams.POLL_RATE_PER_MINUTE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)


def test_late_polls_count_and_finished_windows_never_change(spark, odd, scratch):
    calls = tables.api_calls(spark, odd)
    middle = calls.approxQuantile("call_id", [0.5], 0.01)[0]
    source, folder, ck = (os.path.join(scratch, x) for x in ("calls", "polls", "ck"))

    def follow(late):
        part = calls.where((F.col("call_id") > middle) != late)
        part.coalesce(1).write.parquet(f"{source}/{'earlier' if late else 'later'}")
        follow_polls(spark, f"{source}/*", calls.schema, folder, ck).awaitTermination()
        return part, set(rows_of(finished_windows(spark, folder)))

    # The later half comes first, the earlier half after a restart.
    later, first = follow(late=False)
    _, both = follow(late=True)
    assert_same(poll_counts(spark, folder), odd, streams.POLL_RATE_PER_MINUTE_SQL)
    assert first and first == both
    # A minute is finished by any request ten minutes after its end, not only by polls.
    minute, end = F.date_trunc("minute", "received_at"), later.agg(F.max("received_at")).first()[0]
    polls = later.where("method = 'GET' AND resource = '/jobs'").dropDuplicates(["call_id"])
    due = polls.where(minute + F.expr("INTERVAL 11 MINUTES") <= F.lit(end)).groupBy(minute.alias("w")).agg(
        F.count(F.lit(1)), F.count_distinct("client_id"))
    assert first == set(rows_of(due))
