"""Find which fingerprints occur more than once anywhere in a corpus.

Tasks send packed arrays of fingerprints to buckets of the hash range, one
Spark row per task and bucket instead of one per fingerprint. A fingerprint
that repeats within a task is already known to repeat: it is sent on once,
so a passage held by a third of all documents costs each task one entry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fingerprints a task gathers before it sends them on.
BATCH = 1_000_000
BUCKETS_PER_PARTITION = 8
_SENT = "bucket int, hashes binary, keys binary, places binary"
_ONE = np.uint64(1)

Found = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def slices(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column holding the bytes of ``values[cuts[i]:cuts[i + 1]]`` in row i."""
    data = pa.py_buffer(np.ascontiguousarray(values))
    offsets = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, offsets, data])


def by_key(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Distinct keys, and the packed places of each."""
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, int)
    return keys[cuts[:-1]], slices(places, cuts)


def _sent(found: Found, buckets: int) -> Iterator[pa.RecordBatch]:
    names = ["bucket", "hashes", "keys", "places"]
    waiting: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        hashes, keys, places = (np.concatenate(x) for x in zip(*waiting))
        waiting.clear()
        order = np.argsort(hashes)
        hashes, keys, places = hashes[order] & ~_ONE, keys[order], places[order]
        first = np.concatenate(([True], hashes[1:] != hashes[:-1]))
        again = ~first
        if again.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(hashes[0] % np.uint64(buckets))], pa.int32()), pa.nulls(1, pa.binary()),
                 pa.array([keys[again].tobytes()]), pa.array([places[again].tobytes()])], names=names)
        hashes[:-1] |= again[1:]
        hashes, keys, places = hashes[first], keys[first], places[first]
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]]), *(slices(x, cuts) for x in (hashes, keys, places))], names=names)

    for part in found:
        if len(part[0]):
            waiting.append(part)
        if sum(len(x[0]) for x in waiting) >= BATCH:
            yield from flush()
    if waiting:
        yield from flush()


def _met(batches) -> Iterator[pa.RecordBatch]:
    def settle(rows: list[tuple[bytes, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        if not rows:
            return
        hashes, keys, places = (np.frombuffer(b"".join(r[i] for r in rows), t)
                                for i, t in enumerate((np.uint64, np.int64, np.int32)))
        order = np.argsort(hashes)
        hashes = hashes[order]
        same = (hashes[1:] | _ONE) == (hashes[:-1] | _ONE)
        repeats = (hashes & _ONE).astype(bool)
        repeats[1:] |= same
        repeats[:-1] |= same
        if repeats.any():
            yield told(keys[order[repeats]], places[order[repeats]])

    def told(keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        ids, packed = by_key(keys, places)
        return pa.RecordBatch.from_arrays([pa.array(ids), packed], names=["key", "places"])

    bucket, rows = None, []
    for batch in batches:
        for number, *row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if row[0] is None:
                yield told(np.frombuffer(row[1], np.int64), np.frombuffer(row[2], np.int32))
                continue
            if number != bucket:
                yield from settle(rows)
                bucket, rows = number, []
            rows.append(row)
    yield from settle(rows)


def repeated_places(rows: DataFrame, fingerprints: Callable[[Iterator[pa.RecordBatch]], Found]) -> DataFrame:
    """``key, places`` of every fingerprint that occurs more than once in ``rows``.

    ``fingerprints`` turns record batches of ``rows`` into arrays of 64-bit
    hashes, the 64-bit key of the document each belongs to, and its 32-bit
    place there. ``places`` is a list of packed 32-bit arrays.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = parts * BUCKETS_PER_PARTITION

    def send(batches):
        return _sent(fingerprints(batches), buckets)

    return (rows.mapInArrow(send, _SENT).repartition(parts, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(_met, "key long, places binary")
            .groupBy("key").agg(F.collect_list("places").alias("places")))


def unpacked(places: pa.Array) -> list[np.ndarray]:
    """Per row of a ``places`` column, all places as one array."""
    return [np.frombuffer(b"".join(x or ()), np.int32) for x in places.to_pylist()]
