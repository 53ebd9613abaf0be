"""Notices come out the same whatever arrives first, in whatever pieces, with a restart in between."""

import os

import pytest
from ferry.plans import streams
from tests.support import assert_same


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(streams.notify_run_results(spark, root), root, streams.NOTIFY_RUN_RESULTS_SQL)
