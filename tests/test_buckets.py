"""Bucketed sweeps give the same answers when every key spans many buckets."""

import pytest

from ferry.operators import asof
from ferry.plans import changes, runs
from tests.support import assert_same

CASES = [
    (changes.status_transitions, changes.STATUS_TRANSITIONS_SQL),
    (changes.job_status_paths, changes.JOB_STATUS_PATHS_SQL),
    (runs.job_metrics, runs.JOB_METRICS_SQL),
    (runs.estimate_run_cost, runs.ESTIMATE_RUN_COST_SQL),
    (runs.conversion_throughput_daily, runs.CONVERSION_THROUGHPUT_DAILY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_tiny_version_blocks(spark, request, monkeypatch, where, fn, sql):
    monkeypatch.setattr(asof, "VERSIONS_PER_BUCKET", 2)
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)
