"""Score documents with a masked language model: how well each word follows from both sides.

A small network sees the two words on either side of a hidden one and gives
a probability to every word. The sum of the log-probabilities of all words,
each hidden in turn, is the document's pseudo-log-likelihood.

The network's words are a fixed number of buckets. A word's probability is
that of its bucket, given the neighbours, times the word's share of all words
of the corpus in that bucket. So a rare word stays unlikely in any company.
The shares come from counts of every distinct word. Tasks look them up in
bulk: a block of documents asks once for each of its words.

Each pass of the training hides every word of the whole corpus once, in
random order. Tasks train copies of the network on shuffled parts of it, and
the copies are averaged after each pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.exchange import slices
from ferry.llm.staging import documents, stored
from ferry.llm.texts import SPACED, find_words, lower_ascii, text_blocks, word_hashes

GROUPS = 32  # words are predicted in two steps: the group, then the word in it
BUCKETS = GROUPS * 32
GAP = BUCKETS  # stands for the words before the first and after the last
SIDES = (-2, -1, 1, 2)
WIDTH = 32
PASSES = 2
RATE = 0.03
_BATCH = 2048
_BLOCKS = "doc_ids array<long>, firsts array<long>, words binary, vocabulary binary"

Network = dict[str, np.ndarray]


class Learned(NamedTuple):
    """A trained network and how often each word occurs in the corpus.

    ``words`` has a row per part of the hash range, ``part, hashes, times``,
    and ``totals`` the number of words in each bucket.
    """

    network: Network
    totals: np.ndarray
    words: DataFrame
    parts: int


def new_network(counts: np.ndarray | None = None) -> Network:
    """A network that knows only how often each word occurs, if ``counts`` are given."""
    rng = np.random.default_rng(3)
    counts = (np.ones(BUCKETS) if counts is None else counts + 1.0).reshape(GROUPS, -1)

    def small(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.1).astype(np.float32)

    return {"words": small(len(SIDES), BUCKETS + 1, WIDTH), "group": small(WIDTH, GROUPS),
            "group_bias": np.log(counts.sum(axis=1)).astype(np.float32), "member": small(GROUPS, WIDTH, BUCKETS // GROUPS),
            "member_bias": np.log(counts).astype(np.float32)}


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Chances from the scores in each column, in place."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores


def _step(net: Network, near: np.ndarray, words: np.ndarray, slopes: Network | None = None) -> np.ndarray:
    """Log-probability of each word given its neighbours; also the gradients, if ``slopes`` is given.

    Words are columns, in order of their group, so that sums over scores add whole rows.
    """
    order = np.argsort(words, kind="stable")
    near, sorted_words = near[order].astype(np.intp), words[order]
    hidden = np.ascontiguousarray(np.tanh(sum(net["words"][i].take(near[:, i], axis=0) for i in range(len(SIDES)))).T)
    group, member = np.divmod(sorted_words, BUCKETS // GROUPS)
    at = np.arange(len(words))
    cuts = np.searchsorted(group, np.arange(GROUPS + 1))
    spans = [(g, slice(cuts[g], cuts[g + 1])) for g in np.flatnonzero(np.diff(cuts))]
    groups = _softmax(net["group"].T @ hidden + net["group_bias"][:, None])
    members = net["member_bias"].T.take(group, axis=1)
    for g, own in spans:
        members[:, own] += net["member"][g].T @ hidden[:, own]
    members = _softmax(members)
    found = np.log(groups[group, at] + 1e-12) + np.log(members[member, at] + 1e-12)
    if slopes is not None:
        groups[group, at] -= 1
        members[member, at] -= 1
        slopes["group"], slopes["group_bias"] = hidden @ groups.T, groups.sum(axis=1)
        slopes["member"], slopes["member_bias"] = np.zeros_like(net["member"]), np.zeros_like(net["member_bias"])
        back = net["group"] @ groups
        for g, own in spans:
            slopes["member"][g] = hidden[:, own] @ members[:, own].T
            slopes["member_bias"][g] = members[:, own].sum(axis=1)
            back[:, own] += net["member"][g] @ members[:, own]
        back = np.ascontiguousarray((back * (1 - hidden * hidden)).T)
        slopes["words"], weights = np.empty_like(net["words"]), back.ravel().astype(np.float64)
        for i, sums in enumerate(slopes["words"]):
            # Every number of every word has its own bin: far fewer steps than a sum per word and number.
            bins = near[:, i, None] * WIDTH + np.arange(WIDTH)
            sums[:] = np.bincount(bins.ravel(), weights, sums.size).reshape(sums.shape)
    result = np.empty_like(found)
    result[order] = found
    return result


def _padded(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with two gaps before each document and at the end, and the place of each word."""
    places = np.arange(len(ids)) + 2 * np.repeat(np.arange(1, len(firsts)), np.diff(firsts))
    padded = np.full(len(ids) + 2 * len(firsts), GAP, np.int16)
    padded[places] = ids
    return padded, places


def _near(padded: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.stack([padded[places + side] for side in SIDES], axis=1)


def _encode(batches):
    """Blocks of documents: sorted hashes of their distinct words, and each word as a place among these."""
    for rows, data, offsets in text_blocks(batches):
        data = lower_ascii(data)
        starts, ends, firsts = find_words(data, offsets, SPACED)
        vocabulary, words = np.unique(word_hashes(data, starts, ends), return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([firsts.tolist()], pa.list_(pa.int64())), pa.array([words.astype(np.int32).tobytes()]),
             pa.array([vocabulary.tobytes()])], names=["doc_ids", "firsts", "words", "vocabulary"])


def _encoded(docs: DataFrame) -> DataFrame:
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(docs.select("doc_id", "text").mapInArrow(_encode, _BLOCKS)
                  .withColumn("block", F.monotonically_increasing_id()).repartition(parts), "encoded_documents")


def _rows(batches) -> Iterator[dict]:
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


def _decode(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's words, the bucket of each word of its vocabulary, and the number of words before each document."""
    buckets = (np.frombuffer(row["vocabulary"], np.uint64) % np.uint64(BUCKETS)).astype(np.int16)
    return np.frombuffer(row["words"], np.int32), buckets, np.array(row["firsts"])


def _count(batches):
    counts = np.zeros(BUCKETS, np.int64)
    for row in _rows(batches):
        words, buckets, _ = _decode(row)
        counts += np.bincount(buckets[words], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["word", "times"])


def _send(batches, parts: int):
    """The distinct words of each block and how often it has them, a row per part of the hash range."""
    for row in _rows(batches):
        hashes = np.frombuffer(row["vocabulary"], np.uint64)
        if len(hashes):
            times = np.bincount(np.frombuffer(row["words"], np.int32))
            part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]]), pa.array(np.full(len(cuts) - 1, row["block"])), slices(hashes, cuts),
                 slices(times, cuts)], names=["part", "block", "hashes", "times"])


def _sent(blocks: DataFrame, parts: int) -> DataFrame:
    return blocks.mapInArrow(partial(_send, parts=parts), "part int, block long, hashes binary, times binary")


def _add_up(batches):
    for row in _rows(batches):
        hashes = np.frombuffer(b"".join(x["hashes"] for x in row["sent"]), np.uint64)
        times = np.frombuffer(b"".join(x["times"] for x in row["sent"]), np.int64)
        words, which = np.unique(hashes, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["part"]], pa.int32()), pa.array([words.tobytes()]),
             pa.array([np.bincount(which, weights=times).astype(np.int64).tobytes()])],
            names=["part", "hashes", "times"])


def _look_up(batches):
    """How often the corpus has the words that each block asks for; 1 for a word it doesn't have."""
    for row in _rows(batches):
        known = np.frombuffer(row["hashes"] or b"", np.uint64)
        ends = np.append(known, np.uint64(0))
        times = np.append(np.frombuffer(row["times"] or b"", np.int64), 1)
        for asked in row["asked"]:
            hashes = np.frombuffer(asked["hashes"], np.uint64)
            at = np.searchsorted(known, hashes)
            yield pa.RecordBatch.from_arrays(
                [pa.array([asked["block"]]), pa.array([row["part"]], pa.int32()),
                 pa.array([np.where(ends[at] == hashes, times[at], 1).tobytes()])], names=["block", "part", "times"])


def _with_times(blocks: DataFrame, learned: Learned) -> DataFrame:
    """The blocks, and in ``found`` how often the corpus has each word of their vocabulary, in parts."""
    asked = (_sent(blocks, learned.parts).groupBy("part")
             .agg(F.collect_list(F.struct("block", "hashes")).alias("asked")))
    found = (asked.join(learned.words, "part", "left").mapInArrow(_look_up, "block long, part int, times binary")
             .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "times"))).alias("found")))
    return blocks.join(found, "block", "left")


def train(net: Network, parts, number: int) -> Network:
    """One pass of Adagrad steps over every word of parts of the corpus, each padded with gaps."""
    net = {k: v.copy() for k, v in net.items()}
    sums = {k: np.full_like(v, 1e-8) for k, v in net.items()}
    rooms = {k: np.empty_like(v) for k, v in net.items()}
    for padded in parts:
        rng = np.random.default_rng([number, len(padded), int(padded[:1000].sum())])
        places = np.flatnonzero(padded != GAP)
        rng.shuffle(places)
        for start in range(0, len(places), _BATCH):
            chosen = places[start:start + _BATCH]
            slopes: Network = {}
            _step(net, _near(padded, chosen), padded[chosen], slopes)
            for name, slope in slopes.items():
                slope /= len(chosen)
                sums[name] += np.square(slope, out=rooms[name])
                slope /= np.sqrt(sums[name], out=rooms[name])
                slope *= RATE
                net[name] -= slope
    return net


def _pack(net: Network) -> bytes:
    return np.concatenate([v.ravel() for v in net.values()]).tobytes()


def _unpack(data: bytes) -> Network:
    flat, net, at = np.frombuffer(data, np.float32), new_network(), 0
    for name, values in net.items():
        net[name] = flat[at:at + values.size].reshape(values.shape)
        at += values.size
    return net


def _train_copy(batches, net, number: int):
    rows = _rows(batches)
    first = next(rows, None)
    if first is not None:
        blocks = (_decode(row) for some in ([first], rows) for row in some)
        padded = (_padded(buckets[words], firsts)[0] for words, buckets, firsts in blocks)
        copy = train(_unpack(net.value), padded, number)
        yield pa.RecordBatch.from_arrays([pa.array([_pack(copy)]), pa.array([1])], names=["net", "copies"])


def _average(batches):
    total, copies = None, 0
    for batch in batches:
        for net, count in zip(batch.column("net").to_pylist(), batch.column("copies").to_pylist()):
            values = np.frombuffer(net, np.float32) * np.float32(count)
            total, copies = values if total is None else total + values, copies + count
    if copies:
        yield pa.RecordBatch.from_arrays([pa.array([(total / np.float32(copies)).tobytes()]), pa.array([copies])],
                                         names=["net", "copies"])


def _learn(blocks: DataFrame) -> Learned:
    spark = blocks.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = stored(_sent(blocks, parts).groupBy("part").agg(F.collect_list(F.struct("hashes", "times")).alias("sent"))
                   .mapInArrow(_add_up, "part int, hashes binary, times binary"), "word_counts")
    counts = (blocks.mapInArrow(_count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
              .orderBy("word").toArrow())["times"].to_numpy()
    net = _pack(new_network(counts))
    for number in range(PASSES):
        copies = blocks.mapInArrow(partial(_train_copy, net=spark.sparkContext.broadcast(net), number=number),
                                   "net binary, copies long")
        means = copies.repartition(math.isqrt(parts) + 1).mapInArrow(_average, "net binary, copies long").toArrow()
        net = next((b.column("net")[0].as_py() for b in _average(means.combine_chunks().to_batches())), net)
    return Learned(_unpack(net), counts, words, parts)


def learn_network(docs: DataFrame) -> Learned:
    """Train on all texts of ``docs``. The driver gets the square root of the number of copies at most."""
    return _learn(_encoded(docs))


def _score(batches, net, totals: np.ndarray):
    network = _unpack(net.value)
    for row in _rows(batches):
        words, buckets, firsts = _decode(row)
        times = np.frombuffer(b"".join(x["times"] for x in row["found"] or ()), np.int64)
        # One more word in each bucket stands for all that the corpus doesn't have.
        shares = np.log(times) - np.log(totals[buckets] + 1)
        ids = buckets[words]
        padded, places = _padded(ids, firsts)
        found = shares[words]
        for start in range(0, len(ids), 1 << 14):
            own = slice(start, min(start + (1 << 14), len(ids)))
            found[own] += _step(network, _near(padded, places[own]), ids[own])
        sums = np.concatenate(([0.0], np.cumsum(found)))
        yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(firsts)),
                                          pa.array(sums[firsts[1:]] - sums[firsts[:-1]])],
                                         names=["doc_id", "n_words", "log_likelihood"])


def _scored(blocks: DataFrame, learned: Learned) -> DataFrame:
    net = blocks.sparkSession.sparkContext.broadcast(_pack(learned.network))
    return (_with_times(blocks, learned)
            .mapInArrow(partial(_score, net=net, totals=learned.totals),
                        "doc_id long, n_words long, log_likelihood double")
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))


def score_documents(docs: DataFrame, learned: Learned) -> DataFrame:
    """``doc_id, n_words, log_likelihood, per_word`` for every row of ``docs``.

    Null and wordless texts have no words, a log-likelihood of 0 and a null
    ``per_word``. Other columns are ignored.
    """
    return _scored(_encoded(docs), learned)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """The pseudo-log-likelihood of every document under a network trained on all of them."""
    blocks = _encoded(documents(spark, root))
    return _scored(blocks, _learn(blocks))
