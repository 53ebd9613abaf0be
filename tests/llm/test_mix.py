"""Mixing sources to target weights."""

from itertools import product

import numpy as np

from ferry.llm.balanced_mix import land, mix_sources


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    # Made-up texts: three sources, one of them null, with a wordless and a missing text.
    rows = [(i, " ".join(["word"] * (1 + i % 7)), ("a", "b", None)[i % 3]) for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, " ", "a"), (901, None, "b")], "doc_id long, text string, source string")
    first, again = (sorted(mix_sources(docs).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again and len(first) == 902
    for source in ("a", "b", None):
        mine = [r for r in first if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= 7
        assert all(0 <= r.copies <= 3 for r in mine)
    assert [r.copies for r in first[900:]] == [0, 0]


def test_no_documents_give_no_mix(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).isEmpty()


def test_small_sources_land_on_their_targets(spark):
    # Made-up texts: few documents a source, one of them far longer than the others.
    sizes = {"a": [1200, 7, 12, 30, 44, 3, 90], "b": [2500, 610, 45, 61, 2], "c": [800, 801, 90, 17, 3, 1]}
    rows = [(i, "word " * n, source) for source, some in sizes.items() for i, n in enumerate(some)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in sizes:
        mine = [r for r in mixed if r.source == source]
        nearest = min(abs(sum(k * r.size for k, r in zip(some, mine)) - mine[0].target)
                      for some in product(range(4), repeat=len(mine)))
        assert abs(sum(r.size * r.copies for r in mine) - mine[0].target) <= nearest + 1
        assert all(0 <= r.copies <= 3 for r in mine)


def test_landing_finds_the_nearest_sum():
    rng = np.random.default_rng(3)
    for _ in range(100):
        sizes, copies = rng.integers(1, 40, 5), rng.integers(0, 4, 5)
        wanted = int(rng.integers(0, 3 * sizes.sum() + 10))
        least = min(abs(sum(k * s for k, s in zip(some, sizes)) - wanted) for some in product(range(4), repeat=5))
        found = land(copies.astype(float), sizes, wanted)
        assert abs((found * sizes).sum() - wanted) == least and 0 <= found.min() and found.max() <= 3
