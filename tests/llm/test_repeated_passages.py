"""How repeated passages are looked up: few places a text, and none missed."""

import numpy as np
import pyarrow as pa

from ferry.llm.repeated_passages import _looked_up
from ferry.llm.texts import compressed, decompressed


def _batch(*texts):
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.RecordBatch.from_arrays([ids, ids, pa.array(texts, pa.string())], names=["key", "doc_id", "text"])


def test_few_places_are_looked_up_and_copies_choose_the_same():
    # Invented words; the second text holds 60 words of the first.
    rng = np.random.default_rng(4)
    first, other = ([f"w{n}" for n in rng.integers(0, 10**6, 20_000)] for _ in range(2))
    passage = first[5000:5060]
    (hashes, keys, _), = _looked_up([_batch(" ".join(first), " ".join(other[:300] + passage + other[300:600]))], 35)
    assert (keys == 0).sum() < len(first) / 8
    assert len(np.intersect1d(hashes[keys == 0], hashes[keys == 1])) >= 2


def test_compressed_texts_come_back_whole():
    texts = ["one two", None, "", "é" * 50, "x" * 500]
    back = list(decompressed(compressed([_batch(*texts)]), limit=100))
    assert [t.as_py() for b in back for t in b.column("text")] == [None if t is None else t.encode() for t in texts]
    assert len(back) > 1
