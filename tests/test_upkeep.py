import pytest
from ferry.plans import upkeep
from tests.support import assert_same


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(upkeep.prune_outputs(spark, root), root, upkeep.PRUNE_OUTPUTS_SQL)
