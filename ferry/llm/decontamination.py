"""Find benchmark passages in training documents with suffix arrays.

Each task builds suffix arrays over the words of its documents and looks up
every suffix of the benchmark texts by binary search. The suffixes that
agree on a whole window of words are its verbatim copies, with their places
in the documents. Neighbouring windows add up to the longest match.

The benchmark is the query set: it is searched in blocks of bounded size,
each broadcast in turn, against all documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.staging import documents
from ferry.llm.suffixes import pack, search, suffix_order
from ferry.llm.texts import (
    ALPHANUMERIC,
    find_words,
    in_spans,
    lower_ascii,
    text_blocks,
    window_starts,
    word_hashes,
)
from ferry.sources.tables import read_table

# Benchmark text searched, and broadcast, at once.
BLOCK_BYTES = 8 << 20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = lower_ascii(data)
    starts, ends, firsts = find_words(data, offsets, ALPHANUMERIC)
    return word_hashes(data, starts, ends), firsts


def _queries(ids: list, texts: list[str], window: int, short_items: bool) -> dict:
    """The benchmark block's windows, each distinct one once, and the items that hold it."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    hashes, firsts = np.empty(0, np.uint64), np.zeros(1, np.int64)
    for _, data, offsets in text_blocks([batch], limit=1 << 40):
        hashes, firsts = _words(data, offsets)
    sizes = np.diff(firsts)
    starts = window_starts(firsts, window)
    if short_items:
        starts = np.concatenate((starts, firsts[:-1][(sizes > 0) & (sizes < window)]))
    if not len(starts):
        return {"low": np.empty((0, 1), np.uint64)}
    vocabulary, words = np.unique(hashes, return_inverse=True)
    bits = max(int(len(vocabulary) + 1).bit_length(), 8)
    held = 64 // bits
    width = -(-window // held)
    items = np.searchsorted(firsts, starts, "right") - 1
    lengths = np.minimum(sizes[items], window)
    at = np.arange(width * held)
    symbols = np.where(at < lengths[:, None],
                       words[np.minimum(starts[:, None] + at, len(words) - 1)] + 1, 0)
    symbols, which = np.unique(symbols.astype(np.uint64), axis=0, return_inverse=True)
    shifts = np.array([bits * (held - 1 - i) for i in range(held)], np.uint64)
    top = np.uint64((1 << bits) - 1)

    def packed(rows: np.ndarray) -> np.ndarray:
        return (rows.reshape(len(rows), width, held) << shifts).sum(axis=2, dtype=np.uint64)

    order = np.argsort(which, kind="stable")
    return {"vocabulary": vocabulary, "bits": bits, "held": held, "width": width, "ids": np.array(ids, object),
            "low": packed(symbols), "high": packed(np.where(symbols == 0, top, symbols)),
            "lengths": (symbols > 0).sum(axis=1), "items": items[order],
            "item_from": np.searchsorted(which[order], np.arange(len(symbols) + 1))}


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes of the ranges ``starts[i] ... starts[i] + counts[i] - 1``."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def _search(batches, block, last: bool):
    queries = block.value
    for rows, data, offsets in text_blocks(batches):
        hashes, firsts = _words(data, offsets)
        hits, items = [np.empty(0, np.int64)] * rows.num_rows, [[]] * rows.num_rows
        if len(hashes) and len(queries["low"]):
            at = np.minimum(np.searchsorted(queries["vocabulary"], hashes), len(queries["vocabulary"]) - 1)
            words = np.where(queries["vocabulary"][at] == hashes, at + 1, 0)
            # One zero between documents and enough at the end: no match reaches over a zero.
            doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
            spread = np.zeros(len(words) + len(firsts) + queries["width"] * queries["held"], np.uint64)
            spread[np.arange(len(words)) + doc] = words
            place = np.zeros(len(spread), np.int64)
            place[np.arange(len(words)) + doc] = np.arange(len(words))
            symbols, held = pack(spread, queries["bits"])
            order = suffix_order(symbols, held, queries["width"] * held)
            order = order[np.searchsorted(spread[order], 1):]
            first, after = search(symbols, held, order, queries["low"], queries["high"])
            found = np.flatnonzero(after > first)
            times = (after - first)[found]
            starts = place[order[_ranges(first[found], times)]]
            windows = np.repeat(found, times)
            covered = np.flatnonzero(in_spans(len(words), starts, starts + queries["lengths"][windows]))
            cuts = np.searchsorted(covered, firsts)
            hits = [covered[a:b] - f for a, b, f in zip(cuts[:-1], cuts[1:], firsts)]
            pairs = np.unique(doc[starts] * len(queries["low"]) + windows)
            at, windows = np.divmod(pairs, len(queries["low"]))
            counts = np.diff(queries["item_from"])[windows]
            named = np.repeat(at, counts) * len(queries["ids"]) + queries["items"][
                _ranges(queries["item_from"][windows], counts)]
            at, named = np.divmod(np.unique(named), len(queries["ids"]))
            cuts = np.searchsorted(at, np.arange(rows.num_rows + 1))
            items = [queries["ids"][named[a:b]].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.nulls(rows.num_rows, pa.string()) if last else rows.column("text"),
             pa.array(np.diff(firsts)),
             pa.array([(a or []) + b.tolist() for a, b in zip(rows.column("hits").to_pylist(), hits)],
                      pa.list_(pa.int32())),
             pa.array([(a or []) + b for a, b in zip(rows.column("items").to_pylist(), items)],
                      pa.list_(pa.string()))],
            names=["doc_id", "text", "n_words", "hits", "items"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                      short_items: bool = True) -> DataFrame:
    """``doc_id, n_words, hits, items`` for every row of ``docs``.

    ``hits`` are the places of the words inside any verbatim copy of
    ``window`` consecutive benchmark words, and ``items`` the benchmark items
    copied, both in order. An item of fewer words must be copied whole, or
    matches nothing without ``short_items``. Null and wordless texts match
    nothing, on either side. An item with a null id marks words but is not
    listed. An empty benchmark marks nothing. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(
        "text IS NOT NULL").distinct().checkpoint()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        queries = spark.sparkContext.broadcast(
            _queries(block["item_id"].to_pylist(), block["text"].to_pylist(), window, short_items))
        rows = rows.mapInArrow(partial(_search, block=queries, last=number == blocks - 1), rows.schema)
    return rows.select("doc_id", "n_words", F.array_sort(F.array_distinct("hits")).alias("hits"),
                       F.array_sort(F.array_compact(F.array_distinct("items"))).alias("items"))


def documents_against_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and the items they come from."""
    found = benchmark_matches(documents(spark, root), read_table(spark, root, "benchmark"), window=10)
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
