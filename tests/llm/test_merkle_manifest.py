from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from ferry.llm import merkle_manifest
from ferry.llm.merkle_manifest import addresses, folded, verify_rows

SCHEMA = "doc_id long, lang string, text string, digest string"
COLUMNS = ["doc_id", "lang", "text"]


def _hash(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def _roots(rows):
    """Root per language and of the whole, straight from the definition."""
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        trees.setdefault(row[1], []).append(_leaf(row))
    subroots = {lang: _root(leaves) for lang, leaves in trees.items()}
    return subroots, _root([subroots[x] for x in sorted(subroots, key=lambda x: (x is not None, (x or "").encode()))])


def _table(spark, rows):
    return spark.createDataFrame([(*r, "another column") for r in rows], SCHEMA)


def test_addresses_fill_the_block_and_keep_subtrees_together():
    for height in range(1, 12):
        places = np.concatenate(addresses(height))
        assert sorted(places) == list(range(2 ** height - 1))
    # Four levels: the top two, then four subtrees of two levels in a row.
    assert [list(p) for p in addresses(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def test_roots_and_proofs(spark):
    rows = [(i, ("de", "en", None, "é")[i % 4 if i < 40 else 1], f"text {i % 9}") for i in range(333)]
    rows += [(1000, "lone", None), (1001, "", ""), (1002, "de", "long " * 100_000)]
    changed = [(i, lang, text + "!" if i % 10 == 0 and text else text) for i, lang, text in rows if i != 7]
    found = {r.doc_id: r for r in verify_rows(_table(spark, rows), _table(spark, changed), COLUMNS, "lang").collect()}
    subroots, root = _roots(rows)
    assert len(found) == len(rows)
    for row in rows:
        r = found[row[0]]
        assert (r.leaf, r.subroot, r.root) == (_leaf(row), subroots[row[1]], root)
        assert folded(bytes.fromhex(r.leaf), bytes(r.proof)).hex() == root
        same = row in changed
        assert r.verified == same and (r.folded_root == root) == same
    assert found[7].folded_root is None


def test_a_tree_of_many_blocks(spark):
    rows = [(i, "en" if i % 50 else "de", str(i)) for i in range(2 * 2 ** merkle_manifest.LEVELS + 77)]
    docs = _table(spark, rows)
    found = verify_rows(docs, docs, COLUMNS, "lang")
    subroots, root = _roots(rows)
    assert {(r.subroot, r.root, r.verified) for r in found.select("subroot", "root", "verified").distinct().collect()} \
        == {(s, root, True) for s in subroots.values()}
    assert found.select(F.count_distinct("leaf")).first()[0] == len(rows)


def test_odd_rows(spark):
    rows = [(None, None, None), (None, "en", "a"), (5, "en", "a"), (5, "en", "a"), (5, "en", "b")]
    docs = _table(spark, rows)
    found = verify_rows(docs, docs, COLUMNS, "lang").collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert {r.root for r in found} == {_roots(rows)[1]}
    none = docs.limit(0)
    assert verify_rows(none, none, COLUMNS, "lang").collect() == []
