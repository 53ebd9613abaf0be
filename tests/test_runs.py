import pytest

from ferry.plans import runs
from tests.support import assert_same

CASES = [
    (runs.job_metrics, runs.JOB_METRICS_SQL),
    (runs.peak_concurrency, runs.PEAK_CONCURRENCY_SQL),
    (runs.estimate_run_cost, runs.ESTIMATE_RUN_COST_SQL),
    (runs.hourly_backlog, runs.HOURLY_BACKLOG_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)
