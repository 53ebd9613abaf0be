"""Suffix arrays against sorting, and repeated strings over several arrays against counting."""

import numpy as np
import pyarrow as pa
import pytest

from ferry.llm import repeated_strings, suffixes
from ferry.llm.texts import in_spans


@pytest.mark.parametrize("size", [1, 2, 50, 3000])
def test_order_and_common_prefixes(size):
    data = np.random.default_rng(size).integers(97, 99, size).astype(np.uint8)
    text = data.tobytes()
    packed, held = suffixes.pack(data, 8)
    order = suffixes.suffix_order(packed, held, size)
    assert order.tolist() == sorted(range(size), key=lambda i: text[i:])

    def shared(i, j):
        count = 0
        while max(i, j) + count < size and text[i + count] == text[j + count]:
            count += 1
        return count

    expected = [0] + [shared(order[i], order[i - 1]) for i in range(1, size)]
    assert suffixes.common_prefixes(packed, order).tolist() == expected


@pytest.mark.parametrize("array_bytes", [400, 5000, 1 << 20])
def test_strings_that_repeat_across_arrays(monkeypatch, array_bytes):
    monkeypatch.setattr(repeated_strings, "ARRAY_BYTES", array_bytes)
    rng = np.random.default_rng(0)
    passages = ["".join(rng.choice(list("abcdefgh "), 150)) for _ in range(4)]
    texts = ["".join(passages[i] for i in rng.integers(0, 4, 3)) + str(n) for n in range(12)] + ["a" * 300, None, ""]
    length = 100
    counts: dict[str, int] = {}
    for text in texts:
        for i in range(len(text or "") - length + 1):
            counts[text[i:i + length]] = counts.get(text[i:i + length], 0) + 1
    places = [np.arange(max(len(t or "") - 40, 0), dtype=np.int32).tobytes() for t in texts]
    rows = pa.RecordBatch.from_arrays(
        [pa.array(range(len(texts)), pa.int64()), pa.array(texts), pa.array([[p] for p in places])],
        names=["key", "text", "places"])
    pieces = sorted((r for b in repeated_strings._pieces([rows], length, 1) for r in b.to_pylist()),
                    key=lambda r: r["bucket"])
    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in list(pieces[0])[1:])])
    covered = {n: np.zeros(len(t or ""), bool) for n, t in enumerate(texts)}
    for batch in repeated_strings._repeats([pa.RecordBatch.from_pylist(pieces, schema=schema)], length):
        for row in batch.to_pylist():
            spans = np.frombuffer(row["places"], np.int32)
            covered[row["key"]] |= in_spans(len(covered[row["key"]]), spans[::2], spans[1::2])
    for n, text in enumerate(texts):
        starts = np.array([i for i in range(len(text or "") - length + 1) if counts[text[i:i + length]] > 1], int)
        assert covered[n].tolist() == in_spans(len(covered[n]), starts, starts + length).tolist(), n


def test_common_prefix_after_a_pair_that_shares_nothing():
    packed, _ = suffixes.pack(np.frombuffer(b"axyzbxyz", np.uint8), 8)
    # Sorted by three bytes only, so the last two may stand in either order.
    assert suffixes.common_prefixes(packed, np.array([0, 4, 1, 5])).tolist() == [0, 0, 0, 3]
