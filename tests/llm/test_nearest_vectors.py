import numpy as np
import pytest

from ferry.llm import nearest_vectors as search

SCHEMA = "id long, vector array<long>"


def _expected(rows, queries, k):
    found = set()
    for q, a in dict(queries).items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def _found(table, queries, k):
    return {(r.query_id, r["rank"], r.id, r.score) for r in search.nearest_vectors(table, queries, k).collect()}


def _clusters(size, rng):
    centres = rng.integers(-400, 400, (20, 8))
    return centres[rng.integers(0, 20, size)] + rng.integers(-3, 4, (size, 8))


def test_clustered_vectors_need_few_groups():
    rng = np.random.default_rng(3)
    rows = _clusters(4000, rng)
    pivots = rows[:60].astype(float)
    far = ((rows[:, None] - pivots) ** 2).sum(axis=2)
    cell = far.argmin(axis=1)
    sizes, radii = np.bincount(cell, minlength=60), np.zeros(60)
    np.maximum.at(radii, cell, np.sqrt(far.min(axis=1)))
    needed = search.groups_needed(rows[:200], pivots, sizes, radii, 10)
    assert needed.mean() < 0.2
    best = np.argsort(-(rows[:200] @ rows.T), axis=1, kind="stable")[:, :10]
    assert needed[np.arange(200)[:, None], cell[best]].all()


@pytest.mark.parametrize("clustered", [True, False])
def test_many_groups_in_several_parts_match_all_products(spark, monkeypatch, clustered):
    monkeypatch.setattr(search, "ROOTS_PER_PIVOT", 1)
    monkeypatch.setattr(search, "PART_ROWS", 50)
    rng = np.random.default_rng(5)
    vectors = _clusters(900, rng) if clustered else rng.integers(-60, 60, (900, 8))
    vectors[100:400] = vectors[0]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(40, [9] * 8)] * 30  # ids that repeat
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    queries = [(i, v) for i, v in rows if i % 20 == 0 and i != 40]
    assert _found(table, spark.createDataFrame(queries, SCHEMA), 7) == _expected(rows, queries, 7)


def test_odd_rows(spark):
    rows = [(1, [2, 3]), (2, [5]), (3, []), (None, [1, 1]), (4, None), (5, [1, None]), (6, [2, 3])]
    table = spark.createDataFrame([(*r, 7, 8.0) for r in rows], SCHEMA + ", score long, distance double")
    whole = [r for r in rows if r[0] in (1, 2, 3, 6)]
    assert _found(table, table, 9) == _expected(whole, whole, 9)
    nothing = table.limit(0)
    assert _found(nothing, table, 3) == _found(table, nothing, 3) == _found(nothing, nothing, 3) == set()
