"""Remove passages of many words that occur more than once, found by recompression.

Recompression rewrites a word sequence in rounds. A round first joins runs
of one symbol, then pairs of a left symbol followed by a right symbol, where
a symbol's side is drawn from its name. A name depends only on the words
below the symbol, so every task gives equal word sequences equal names, and
no table of names has to be shared. Whether two neighbours are joined
depends on those two alone. Inside two copies of a passage the symbols are
therefore the same, except near its ends.

Only symbols of limited length are joined, which bounds how far the ends
reach in. So every window of ``window`` words holds symbols that its own
words determine. The one with the smallest name is looked up across all
documents, together with the words around it that are sure to belong to the
window. Where it is shared, the windows that chose it are compared exactly.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.exchange import repeated_places, unpacked
from ferry.llm.staging import documents, stored, with_key
from ferry.llm.texts import (
    SPACED,
    compressed,
    decompressed,
    find_words,
    in_spans,
    mixed,
    runs_of,
    spans_hash,
    text_blocks,
    window_starts,
    word_hashes,
)

# Longest symbols, in words, that each round may join.
ROUNDS = (1, 2)
# Stands where no symbol starts; larger than any name.
NO_NAME = np.uint64(2**64 - 1)


def plan(window: int) -> tuple[tuple[int, ...], int, int, int]:
    """How to look for windows of this many words: ``rounds, margin, longest, width``.

    ``margin`` is how many words beside a border can decide whether it
    stands, and ``longest`` the length of the longest symbol that is not a
    run. Symbols that start at one of the ``width`` words after a window's first
    margin lie whole between its margins, and unless there is a run, at least one does. Short windows take fewer rounds.
    """
    rounds = ROUNDS
    while True:
        margin = 2 * sum(rounds)
        longest = 2 * rounds[-1] if rounds else 1
        width = window - 2 * margin - longest + 1
        if width >= longest or not rounds:
            return rounds, margin, longest, width
        rounds = rounds[:-1]


def recompress(hashes: np.ndarray, borders: np.ndarray, rounds: tuple[int, ...]) -> np.ndarray:
    """Borders of the symbols left after all rounds; ``borders`` never join across documents.

    ``hashes`` are the words' fingerprints, ``borders`` the indexes where a document starts.
    """
    fixed = np.zeros(len(hashes) + 1, bool)
    fixed[borders] = fixed[-1] = True
    cuts = np.arange(len(hashes) + 1)
    for number, longest in enumerate(rounds):
        for joins_runs in (True, False):
            names = spans_hash(hashes, cuts[:-1], cuts[1:])
            short = np.diff(cuts) <= longest
            if joins_runs:
                joined = names[:-1] == names[1:]
            else:
                left = (mixed(names + np.uint64(number)) & np.uint64(1)).astype(bool)
                joined = left[:-1] & ~left[1:]
            joined &= short[:-1] & short[1:] & ~fixed[cuts[1:-1]]
            cuts = cuts[np.concatenate(([True], ~joined, [True]))]
    return cuts


def _words(data, offsets):
    starts, ends, firsts = find_words(data, offsets, SPACED)
    return word_hashes(data, starts, ends), firsts


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick``, a minimum or maximum, of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _names(hashes: np.ndarray, cuts: np.ndarray, longest: int) -> np.ndarray:
    """Per word the name of the symbol that starts there, or ``NO_NAME``, also for long runs."""
    names = np.full(len(hashes), NO_NAME)
    short = np.diff(cuts) <= longest
    starts = cuts[:-1][short]
    names[starts] = spans_hash(hashes, starts, cuts[1:][short]) >> np.uint64(1) | np.uint64(1)
    return names


def _looked_up(batches, window: int):
    """Per document, the symbol with the smallest name of every window, with its surroundings."""
    rounds, margin, longest, width = plan(window)
    for rows, data, offsets in text_blocks(batches):
        hashes, firsts = _words(data, offsets)
        if not len(hashes):
            continue
        cuts = recompress(hashes, firsts[:-1], rounds)
        names = _names(hashes, cuts, longest)
        first = window_starts(firsts, window) + margin
        # A symbol is the smallest of some window if its name is the largest of the smallest names around it.
        smallest = np.zeros(len(hashes) + width - 1, np.uint64)
        smallest[first + width - 1] = _sliding(np.minimum, names, width)[first] if len(first) else 0
        chosen = np.flatnonzero((names == _sliding(np.maximum, smallest, width)) & (names != NO_NAME))
        ends = cuts[np.searchsorted(cuts, chosen) + 1]
        # A long run repeats within itself, so it is reported as met twice.
        runs = np.flatnonzero(np.diff(cuts) > longest)
        hits = np.concatenate((spans_hash(hashes, chosen - margin, ends + margin),
                               np.repeat(spans_hash(hashes, cuts[runs], cuts[runs + 1]), 2)))
        places = np.concatenate((chosen, np.repeat(cuts[runs], 2)))
        doc = np.searchsorted(firsts, places, "right") - 1
        yield hits, rows.column("key").to_numpy()[doc], (places - firsts[doc]).astype(np.int32)


def _windows(batches, window: int):
    """Fingerprints of all windows whose looked-up symbol is shared, and of those that touch a long run."""
    rounds, margin, longest, width = plan(window)
    for rows, data, offsets in text_blocks(decompressed(batches)):
        hashes, firsts = _words(data, offsets)
        starts = window_starts(firsts, window)
        if not len(starts):
            continue
        cuts = recompress(hashes, firsts[:-1], rounds)
        names = _names(hashes, cuts, longest)
        symbols = np.concatenate([x + f for x, f in zip(unpacked(rows.column("places")), firsts)]).astype(np.int64)
        shared = np.full(len(names), NO_NAME)
        shared[symbols] = names[symbols]
        smallest = _sliding(np.minimum, shared, width)[starts + margin]
        met = (smallest == _sliding(np.minimum, names, width)[starts + margin]) & (smallest != NO_NAME)
        runs = np.flatnonzero(np.diff(cuts) > longest)
        if len(runs):
            met |= in_spans(len(hashes), np.maximum(cuts[runs] - window + 1, 0), cuts[runs + 1])[starts]
        starts = starts[met]
        doc = np.searchsorted(firsts, starts, "right") - 1
        yield (spans_hash(hashes, starts, starts + window), rows.column("key").to_numpy()[doc],
               (starts - firsts[doc]).astype(np.int32))


def _cut(batches, window: int):
    """Drop every word that a repeated window covers."""
    for batch in decompressed(batches):
        counts, removed, digests = [], [], []
        for text, starts in zip(batch.column("text"), unpacked(batch.column("places"))):
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            if len(starts):
                gone = in_spans(len(words), starts, starts + window)
                words = [w for a, b in zip(*runs_of(~gone)) for w in words[a:b]]
            removed.append(counts[-1] - len(words))
            digests.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(digests, pa.large_binary()).cast(pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``.

    A word goes when it lies in ``window`` consecutive words of its document
    that also start anywhere else, in the same document too. All copies go,
    the first as well. The words kept are joined by single spaces. Null and
    empty texts have no words; repeated rows are copies of each other.
    """
    docs = with_key(docs)
    symbols = repeated_places(docs, partial(_looked_up, window=window))
    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.mapInArrow(compressed, f"key long, doc_id {kind}, size long, packed binary")
    spotted = stored(packed.join(symbols, "key", "left"), "passages")
    clean, suspect = spotted.where("places IS NULL"), spotted.where("places IS NOT NULL")
    repeats = repeated_places(suspect, partial(_windows, window=window))
    suspect = suspect.drop("places").join(repeats, "key", "left")
    return (clean.unionByName(suspect)
            .mapInArrow(partial(_cut, window=window), "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents with passages of 35 words that occur more than once removed; the kept text as a digest."""
    kept = remove_repeated_passages(documents(spark, root), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
