"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two documents are linked when
their sets overlap by at least the threshold (intersection over union), and
groups are the connected components of these links.

Candidates come from hash tables. A table's key joins one value of a left
collection with one of a right collection, each value made of two minimum
hashes. Eight values on each side give 64 tables from 32 minimum hashes
instead of 256. A pair with similarity s shares a left and a right value
with probability ``(1 - (1 - s^2)^8)^2``: 0.9994 at 0.8.

Every link is confirmed on the full shingle sets. Equal sets are joined
before the tables are built. Each bucket's members are first compared with
one leader, which joins most copies of a text. Then members of a bucket that
are still in different groups are compared with each other inside the task,
on counts of their shingles by hash. These give an upper bound of the
overlap, so a pair below the threshold is dropped for good. Of the rest each
document names its closest few partners, more in every round until no
document has partners left to name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.exchange import slices
from ferry.llm.staging import documents, stored
from ferry.llm.texts import (
    SPACED,
    find_words,
    long_lists,
    lower_ascii,
    mixed,
    spans_hash,
    text_blocks,
    word_hashes,
)
from ferry.operators.components import connected_components

VALUES_PER_SIDE = 8
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (4 * VALUES_PER_SIDE, 2)).astype(np.uint64)
_SIGNATURES = ("doc_id long, n_shingles long, set_a long, set_b long, lefts array<long>, rights array<long>, "
               "counts binary")
# Shingles are counted in so many parts of the hash range.
PARTS = 128
# Members of a bucket that one task compares at once; larger buckets are dealt out in squares.
BLOCK_ROWS = 2048


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of every document, flat, and their number per document."""
    starts, ends, firsts = find_words(lower_ascii(data), offsets, SPACED)
    hashes = word_hashes(lower_ascii(data), starts, ends)
    sets = []
    sizes = np.diff(firsts)
    ends_at = np.minimum(np.arange(len(hashes)) + words, np.repeat(firsts[1:], sizes))
    shingles = spans_hash(hashes, np.arange(len(hashes)), ends_at)
    for first, size in zip(firsts, sizes):
        sets.append(np.unique(shingles[first:first + max(size - words + 1, min(size, 1))]))
    counts = np.array([len(s) for s in sets], np.int64)
    return np.concatenate(sets), counts


def _signatures(words: int):
    def sign(batches):
        for rows, data, offsets in text_blocks(batches):
            shingles, counts = _shingle_sets(data, offsets, words)
            filled = np.flatnonzero(counts)
            at = np.concatenate(([0], np.cumsum(counts[filled])[:-1])).astype(np.int64)
            sums = np.zeros((2, len(counts)), np.uint64)
            smallest = np.zeros((len(filled), len(_SEEDS)), np.uint64)
            if len(filled):
                sums[0, filled] = np.add.reduceat(shingles, at)
                sums[1, filled] = np.add.reduceat(mixed(shingles), at)
                for i, (flip, times) in enumerate(_SEEDS):
                    smallest[:, i] = np.minimum.reduceat((shingles ^ flip) * (times | np.uint64(1)), at)
            row = np.repeat(np.arange(len(counts)), counts)
            held_in = np.bincount(row * PARTS + (shingles % np.uint64(PARTS)).astype(np.int64),
                                  minlength=len(counts) * PARTS).astype(np.int32)
            values = mixed(smallest[:, ::2] + mixed(smallest[:, 1::2]))
            held = np.where(counts > 0, VALUES_PER_SIDE, 0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)),
                 long_lists(np.ascontiguousarray(values[:, :VALUES_PER_SIDE]).ravel(), held),
                 long_lists(np.ascontiguousarray(values[:, VALUES_PER_SIDE:]).ravel(), held),
                 slices(held_in, np.arange(len(counts) + 1) * PARTS)],
                names=["doc_id", "n_shingles", "set_a", "set_b", "lefts", "rights", "counts"])
    return sign


def _linked(words: int, percent: int):
    """Keep the pairs ``a, b`` whose texts' shingle sets overlap by at least ``percent``."""
    def confirm(batches):
        for batch in batches:
            known: dict[int, np.ndarray] = {}
            keep = []
            ids = [batch.column(c).to_numpy() for c in ("a", "b")]
            for side, name in zip(ids, ("text_a", "text_b")):
                todo = np.array([i for i in np.unique(side, return_index=True)[1] if side[i] not in known], int)
                part = pa.RecordBatch.from_arrays([pa.array(side[todo]), batch.column(name).take(pa.array(todo))],
                                                  names=["id", "text"])
                for rows, data, offsets in text_blocks([part]):
                    shingles, counts = _shingle_sets(data, offsets, words)
                    known.update(zip(rows.column("id").to_pylist(), np.split(shingles, np.cumsum(counts)[:-1])))
            for a, b in zip(*ids):
                a, b = known[a], known[b]
                both = np.concatenate((a, b))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ids], names=["a", "b"]).filter(pa.array(keep))
    return confirm


def _partners(percent: int, most: int):
    """Per member of a square, up to ``most`` partners in other groups that may be similar enough."""
    def compare(square: dict[str, np.ndarray]):
        node, group, size, upper = (square[c] for c in ("node", "component", "n_shingles", "upper"))
        left, right, counts = square["lefts"], square["rights"], square["counts"]
        i, j = square["i"][0], square["j"][0]
        columns = np.flatnonzero(square["lower"])
        for start in range(0, len(node), 256):
            rows = np.arange(start, min(start + 256, len(node)))
            rows = rows[upper[rows]]
            a, b = rows[:, None], columns[None, :]
            open_ = (group[a] != group[b]) & (node[a] < node[b] if square["same"][0] else True)
            open_ &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            # Pairs that meet in several tables are looked at in the first.
            for values, table in ((left, i), (right, j)):
                for earlier in range(table):
                    open_ &= values[a, earlier] != values[b, earlier]
            a, b = np.nonzero(open_)
            a, b = rows[a], columns[b]
            bound = np.concatenate([np.minimum(counts[a[x:x + 4096]], counts[b[x:x + 4096]]).sum(axis=1)
                                    for x in range(0, len(a), 4096)] or [np.empty(0, np.int64)])
            kept = (100 + percent) * bound >= percent * (size[a] + size[b])
            a, b, bound = a[kept], b[kept], bound[kept]
            order = np.lexsort((-bound / (size[a] + size[b]), a))
            a, b = a[order], b[order]
            rank = np.arange(len(a)) - np.searchsorted(a, a)
            named = rank < most
            if named.any():
                first, second = node[a[named]], node[b[named]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(first, second)), pa.array(np.maximum(first, second)),
                     pa.array(np.isin(a[named], a[~named]))], names=["a", "b", "more"])

    def squares(batches):
        """Gather the rows of each square; they come one after another."""
        waiting: list[pa.RecordBatch] = []

        def whole():
            rows = pa.Table.from_batches(waiting).combine_chunks()
            square = {c: rows[c].to_numpy() for c in ("node", "component", "n_shingles", "upper", "lower", "same",
                                                      "i", "j")}
            for side in ("lefts", "rights"):
                square[side] = rows[side].combine_chunks().flatten().to_numpy().reshape(-1, VALUES_PER_SIDE)
            square["counts"] = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32).reshape(-1, PARTS)
            return square

        last = None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "across", "down")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start == end:
                    continue
                if waiting and tuple(keys[start]) != last:
                    yield whole()
                    waiting.clear()
                last = tuple(keys[start])
                waiting.append(batch.slice(start, end - start))
        if waiting:
            yield whole()

    def name(batches):
        for square in squares(batches):
            yield from compare(square)
    return name


def _squares(members: DataFrame) -> DataFrame:
    """Deal each bucket's members to squares of two blocks, so that every two members meet once."""
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    placed = members.join(sizes, "bucket").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(
        "bucket", F.least("block", "other").alias("across"), F.greatest("block", "other").alias("down"),
        (F.col("block") <= F.col("other")).alias("upper"), (F.col("block") >= F.col("other")).alias("lower"),
        (F.col("block") == F.col("other")).alias("same"), "node", "component", "n_shingles", "i", "j")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component`` after joining the groups that the new links ``a, b`` connect."""
    if links.isEmpty():
        return labels
    for end in ("a", "b"):
        group = labels.select(F.col("node").alias(end), F.col("component").alias("_group"))
        links = links.join(group, end).withColumn(end, F.col("_group")).drop("_group")
    roots = connected_components(links.where("a <> b")).select(
        F.col("node").alias("component"), F.col("component").alias("_root"))
    return stored(labels.join(roots, "component", "left")
                  .select("node", F.coalesce("_root", "component").alias("component")), "near_labels")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest doc_id that can be reached over links, and
    ``kept`` marks the one document that stands for its group. A text of fewer
    than ``words`` words is one shingle. Texts that are null or hold no word
    have no shingle and link with nothing. Rows with a null doc_id link with
    their equals but never stand for a group. Rows that repeat a doc_id are
    one document. Other columns are ignored.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(_signatures(words), _SIGNATURES), "near_signatures")
    full = signed.where("n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    nodes = full.groupBy(*same).agg(F.min("doc_id").alias("node"),
                                    *(F.first(c).alias(c) for c in ("lefts", "rights", "counts")))
    nodes = stored(nodes.where("node IS NOT NULL"), "near_sets")

    keys = (nodes.select("node", F.posexplode("lefts").alias("i", "x"), "rights")
            .select("node", "i", "x", F.posexplode("rights").alias("j", "y"))
            .select(F.xxhash64("i", "j", "x", "y").alias("bucket"), "node", "i", "j"))
    crowded = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(keys.join(crowded, "bucket"), "near_buckets")
    weights = stored(members.groupBy("node").agg(F.sum("size").alias("weight")), "near_weights")
    texts = stored(docs.select(F.col("doc_id").alias("node"), "text").join(weights.select("node"), "node")
                   .dropDuplicates(["node"]), "near_texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
                      .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
                      .mapInArrow(_linked(words, percent), "a long, b long"), "near_links")

    # The leader is the member found in the fullest buckets: the text that the others were copied from.
    leaders = (members.join(weights, "node").groupBy("bucket")
               .agg(F.max(F.struct("weight", "node")).getField("node").alias("leader")))
    tried = stored(members.join(leaders, "bucket").where("node <> leader")
                   .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct(),
                   "near_pairs")
    labels = _joined(weights.select("node", F.col("node").alias("component")), confirmed(tried))
    most = 32
    while True:
        labelled = members.select("bucket", "node", "i", "j").join(labels, "node")
        mixed_up = (labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
                    .where("least < most").select("bucket"))
        members = stored(labelled.join(mixed_up, "bucket"), "near_open")
        squares = _squares(members.join(nodes.select("node", "n_shingles"), "node")).join(
            nodes.select("node", "lefts", "rights", "counts"), "node")
        named = stored(squares.repartition("bucket", "across", "down").sortWithinPartitions("bucket", "across", "down")
                       .mapInArrow(_partners(percent, most), "a long, b long, more boolean"), "near_named")
        pairs = stored(named.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), "near_pairs")
        labels = _joined(labels, confirmed(pairs))
        if named.where("more").isEmpty():
            break
        tried = tried.union(pairs)
        members = members.drop("component")
        most *= 32
    groups = (nodes.select(*same, "node").join(labels, "node", "left")
              .select(*same, F.coalesce("component", "node").alias("component_id")))
    return (signed.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity of 0.8 or more."""
    return near_duplicate_groups(documents(spark, root), words=4, percent=80)
