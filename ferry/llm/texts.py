"""Whole texts as flat byte arrays: words, and fingerprints of words and word windows.

A batch of documents is one array of UTF-8 bytes plus the offset of each
document. Every separator of a word is an ASCII character, so words can be
cut in the bytes exactly as in the characters. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes, so that the arrays
# derived from them stay small; a longer single text is one block.
BLOCK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)

# True for bytes of a word when words end at the white space 0x20 and 0x09-0x0D.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# True for digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def text_blocks(batches, column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into blocks ``(rows, bytes, offsets)`` of about ``limit`` bytes of text."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        start = 0
        ends = np.cumsum(lengths)
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            rows = batch.slice(start, stop - start)
            offsets = np.concatenate(([0], ends[start:stop] - done)).astype(np.int64)
            yield rows, flat_bytes(rows.column(column)), offsets
            start = stop


def compressed(batches) -> Iterator[pa.RecordBatch]:
    """``key, doc_id, size, packed``: each text compressed by itself, so that moving it costs less."""
    for batch in batches:
        texts = [None if x is None else pa.compress(x, codec="zstd", asbytes=True)
                 for x in batch.column("text").cast(pa.large_binary()).to_pylist()]
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("doc_id"), sizes, pa.array(texts, pa.binary())],
                                         names=["key", "doc_id", "size", "packed"])


def decompressed(batches, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches with ``text``, a binary column, in place of ``size, packed``; about ``limit`` bytes of text in each."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        blocks = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)) if len(sizes) else []
        for start, stop in pairwise(cuts):
            rows = batch.slice(start, stop - start)
            texts = [None if x is None else pa.decompress(x, int(n), codec="zstd", asbytes=True)
                     for x, n in zip(rows.column("packed").to_pylist(), sizes[start:stop])]
            yield rows.drop_columns(["size", "packed"]).append_column("text", pa.array(texts, pa.large_binary()))


def flat_bytes(texts: pa.Array) -> np.ndarray:
    """The texts' UTF-8 bytes one after another."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if data is None:
        return np.empty(0, np.uint8)
    ends = np.frombuffer(offsets, np.int64)
    return np.frombuffer(data, np.uint8)[ends[texts.offset]:ends[texts.offset + len(texts)]]


def find_words(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each document."""
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers_up_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD)
    down = np.full(size, np.uint64(pow(int(_ODD), -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of ``values[start:end]`` for every span, equal for equal content."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers_up_to(1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of every word."""
    return spans_hash(_BYTE_CODES[data], starts, ends)


def window_starts(firsts: np.ndarray, size: int) -> np.ndarray:
    """Index of every run of ``size`` consecutive words that lies within one document."""
    counts = np.maximum(np.diff(firsts) - size + 1, 0)
    shift = firsts[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.arange(counts.sum()) + np.repeat(shift, counts)


def in_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every index below ``size`` that some span ``[start, end)`` covers."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true flags."""
    change = np.diff(np.concatenate(([0], flags.view(np.int8), [0])))
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def long_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column holding ``counts[i]`` of the values in row i."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))
