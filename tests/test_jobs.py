import pytest

from ferry.plans import jobs
from tests.support import assert_same

CASES = [
    (jobs.current_jobs, jobs.CURRENT_JOBS_SQL),
    (jobs.list_jobs, jobs.LIST_JOBS_SQL),
    (jobs.get_jobs, jobs.GET_JOBS_SQL),
    (jobs.startable_jobs, jobs.STARTABLE_JOBS_SQL),
    (jobs.finished_jobs, jobs.FINISHED_JOBS_SQL),
    (jobs.job_keys, jobs.JOB_KEYS_SQL),
    (jobs.missing_inputs, jobs.MISSING_INPUTS_SQL),
    (jobs.size_claim_mismatch, jobs.SIZE_CLAIM_MISMATCH_SQL),
    (jobs.duplicate_uploads, jobs.DUPLICATE_UPLOADS_SQL),
    (jobs.stale_pending, jobs.STALE_PENDING_SQL),
    (jobs.stuck_jobs, jobs.STUCK_JOBS_SQL),
    (jobs.top_failing_file_names, jobs.TOP_FAILING_FILE_NAMES_SQL),
    (jobs.largest_uploads, jobs.LARGEST_UPLOADS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)
