"""The physical plans keep the properties the jobs are designed around."""
from ferry.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fold_shuffles_once_after_partial_aggregation(spark, sf001):
    plan = _plan(jobs.current_jobs(spark, sf001))
    assert plan.count("Exchange hashpartitioning(job_id") == 1
    assert "partial_max" in plan


def test_prefix_match_is_an_equi_join(spark, sf001):
    from ferry.plans import outputs
    plan = _plan(outputs.resolve_outputs(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
