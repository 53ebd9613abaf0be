"""Cases with fixed expected values: writers that compete, midnight, long chains, extra columns."""

import datetime as dt
from ferry.operators.components import connected_components


def test_chain_of_many_links_is_one_component(spark):
    order = [(i * 389) % 701 for i in range(701)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert {found[n] for n in range(701)} == {0}
    assert found[1001] == 1000
