import pytest

from ferry.plans import outputs
from tests.support import assert_same

CASES = [
    (outputs.list_output_parts, outputs.LIST_OUTPUT_PARTS_SQL),
    (outputs.output_part_stats, outputs.OUTPUT_PART_STATS_SQL),
    (outputs.orphan_outputs, outputs.ORPHAN_OUTPUTS_SQL),
    (outputs.mixed_run_outputs, outputs.MIXED_RUN_OUTPUTS_SQL),
    (outputs.output_storage_by_day, outputs.OUTPUT_STORAGE_BY_DAY_SQL),
    (outputs.resolve_outputs, outputs.RESOLVE_OUTPUTS_SQL),
    (outputs.input_output_size_ratio, outputs.INPUT_OUTPUT_SIZE_RATIO_SQL),
    (outputs.reconcile_jobs_and_buckets, outputs.RECONCILE_JOBS_AND_BUCKETS_SQL),
    (outputs.validate_input_files, outputs.VALIDATE_INPUT_FILES_SQL),
    (outputs.unregistered_inputs, outputs.UNREGISTERED_INPUTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, fn, sql):
    root = request.getfixturevalue(where)
    assert_same(fn(spark, root), root, sql)


def test_prefix_expansion_is_exact(spark):
    from ferry.operators.objects import by_prefix
    df = spark.createDataFrame([("output/a b/output.json/run-1-part-r-00000", 3)],
                               "object_key string, size_bytes long")
    got = sorted(r.prefix for r in by_prefix(df).collect())
    assert got == ["output", "output/a b", "output/a b/output.json"]
