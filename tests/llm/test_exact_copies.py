import hashlib
from collections import defaultdict

from ferry.llm.exact_copies import DigestIndex

SCHEMA = "doc_id long, text string, keep_id string, digest string"


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted((i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def _added(index, spark, rows):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA)
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in index.add(docs).collect())


def test_copies_match_plain_grouping_and_hot_texts(spark, scratch):
    rows = [(i, "the same text") for i in range(3000)]
    rows += [(3000 + i, f"text {i % 700}") for i in range(2000)]
    rows += [(6000, None), (6001, ""), (6002, " "), (6003, "é"), (6004, "é"), (6005, "long " * 100_000)]
    index = DigestIndex(spark, f"{scratch}/index", "digests_of_one_batch", 4)
    assert _added(index, spark, rows) == _expected(rows)


def test_later_batches_meet_the_index(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", "digests_of_batches", 4)
    first = [(1, "a"), (2, "a"), (3, "b")]
    assert [r[:4] for r in _added(index, spark, first)] == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    # A stop after the append, then the same batch again: the answer is the same.
    assert [r[:4] for r in _added(index, spark, first)] == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    # The same files under another table name, as in a later session.
    again = DigestIndex(spark, f"{scratch}/index", "digests_reopened", 4)
    later = _added(again, spark, [(9, "a"), (8, "c"), (7, "c")])
    assert [r[:4] for r in later] == [(7, 8, 2, False), (8, 8, 2, True), (9, 2, 1, False)]
    assert again.entries().count() == 3


def test_empty_table_and_null_ids(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", "digests_of_odd_rows", 4)
    assert _added(index, spark, []) == []
    docs = spark.createDataFrame([(None, "x"), (5, "x"), (None, "y"), (None, "y")], "doc_id long, text string")
    found = sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in index.add(docs).collect())
    assert found == [("5", "5", True), ("None", "5", False), ("None", "None", True), ("None", "None", True)]


def test_index_is_neither_shuffled_nor_read_by_python(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", "digests_planned", 8)
    new = spark.createDataFrame([(b"x",)], "digest binary").join(index.entries().hint("merge"), "digest", "left_anti")
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1
