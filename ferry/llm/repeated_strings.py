"""Remove long byte strings that occur more than once, found with suffix arrays.

Two equal strings must meet in one suffix array. To bring them together,
every string of the wanted length is tied to an anchor: of the short grams
inside it, the one with the smallest fingerprint. Equal strings have equal
anchors at equal distances, and share at least half of what lies beyond the
anchor, on its left or on its right. Anchors that share neither half with
any other place in the corpus are dropped. Around the rest, the text that an
anchor's own strings cover goes to the shard of the anchor's fingerprint.

Each shard first merges equal pieces: all strings in them repeat. To find
what the other pieces share, it builds a suffix array (Larsson-Sadakane),
takes common prefixes by Kasai's rule, and reads repeated strings off the
runs of suffixes that share the wanted length. A shard with more text than
one array should hold builds several and merges them by binary search.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.exchange import BUCKETS_PER_PARTITION, by_key, repeated_places, slices, unpacked
from ferry.llm.staging import documents, stored, with_key
from ferry.llm.suffixes import common_prefixes, pack, suffix_order
from ferry.llm.texts import in_spans, mixed, runs_of, spans_hash, text_blocks, window_starts

GRAM_BYTES = 32
# Text that one suffix array holds.
ARRAY_BYTES = 1 << 20
# Ends a piece of text in a suffix array; UTF-8 never holds this byte.
_END = 0xFF
_PLACE_BITS = np.uint64(31)
_PIECES = ("bucket int, anchors binary, keys binary, starts binary, sizes binary, offsets binary, "
           "contents binary, text binary")


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    size = len(values)
    rows = np.full(-(-size // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:size] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:size - width + 1], ahead[width - 1:size])


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pairs of 32-bit places as single values."""
    return starts.astype(np.int64) | ends.astype(np.int64) << 32


def _grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return spans_hash(data.astype(np.uint64) + np.uint64(1), at, at + GRAM_BYTES)


def _tied(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every anchor, and the first and last start of the strings of ``length`` bytes tied to it.

    These starts follow each other, since the smallest gram never moves back from one string to the next.
    """
    strings = window_starts(offsets, length)
    if not len(strings):
        return strings, strings, strings
    at = np.arange(len(data) - GRAM_BYTES + 1)
    ranked = (_grams(data, at) >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    places = _smallest(ranked, length - GRAM_BYTES + 1)[strings] & np.uint64((1 << 31) - 1)
    new = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1], [True])))
    return places[new[:-1]].astype(np.int64), strings[new[:-1]], strings[new[1:] - 1]


def _anchors(batches, length: int):
    """The anchor of every string of ``length`` bytes: the text to its left and to its right, each place once."""
    half = (length - GRAM_BYTES + 1) // 2
    for rows, data, offsets in text_blocks(batches):
        places = _tied(data, offsets, length)[0]
        if not len(places):
            continue
        doc = np.searchsorted(offsets, places, "right") - 1
        symbols = data.astype(np.uint64) + np.uint64(1)
        left, right = places - half >= offsets[doc], places + GRAM_BYTES + half <= offsets[doc + 1]
        found = np.concatenate((
            spans_hash(symbols, places[left] - half, places[left] + GRAM_BYTES),
            mixed(spans_hash(symbols, places[right], places[right] + GRAM_BYTES + half))))
        doc, places = (np.concatenate((x[left], x[right])) for x in (doc, places))
        yield found, rows.column("key").to_numpy()[doc], (places - offsets[doc]).astype(np.int32)


def _pieces(batches, length: int, buckets: int):
    """The strings tied to every shared anchor, as one piece of text, dealt to the buckets of the anchors' fingerprints.

    Where the same piece comes up again in a block of documents it is sent
    once. The other copies are known to repeat: they go as spans without text.
    The text is most of what is sent, so it is compressed.
    """
    names = ["bucket", "anchors", "keys", "starts", "sizes", "offsets", "contents", "text"]
    for rows, data, offsets in text_blocks(batches):
        places = [np.unique(x) for x in unpacked(rows.column("places"))]
        doc = np.repeat(np.arange(rows.num_rows), [len(x) for x in places])
        shared = np.concatenate(places).astype(np.int64) + offsets[doc]
        anchors, starts, last = _tied(data, offsets, length)
        chosen = np.isin(anchors, shared, assume_unique=True)
        anchors, starts, ends = anchors[chosen], starts[chosen], last[chosen] + length
        doc = np.searchsorted(offsets, anchors, "right") - 1
        # The smallest fingerprints were chosen, so they are scrambled once more to spread evenly.
        hashes = mixed(_grams(data, anchors))
        content = mixed(spans_hash(data.astype(np.uint64) + np.uint64(1), starts, ends)
                        ^ (anchors - starts).astype(np.uint64))
        order = np.lexsort((content, hashes))
        first = np.concatenate(([True], (hashes[order][1:] != hashes[order][:-1])
                                | (content[order][1:] != content[order][:-1])))
        again = order[~first]
        keys = rows.column("key").to_numpy()[doc]
        local = (starts - offsets[doc]).astype(np.int32)
        sizes = (ends - starts).astype(np.int32)
        if len(again):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(hashes[again[0]] % np.uint64(buckets))], pa.int32()), pa.nulls(1, pa.binary()),
                 *(pa.array([x[again].tobytes()]) for x in (keys, local, sizes)), *[pa.nulls(1, pa.binary())] * 3],
                names=names)
        met = np.append(~first[1:], False)[first]
        order = order[first]
        bucket = ((hashes[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
        before = np.concatenate(([0], np.cumsum(sizes[order])))
        text = data[np.arange(before[-1]) + np.repeat(starts[order] - before[:-1], sizes[order])]
        # The sign of an offset tells that the piece came up more than once.
        offset = (anchors - starts)[order].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]]), slices(hashes[order], cuts), slices(keys[order], cuts),
             slices(local[order], cuts), slices(sizes[order], cuts),
             slices(np.where(met, ~offset, offset), cuts), slices(content[order], cuts),
             pa.array([pa.compress(text[a:b], codec="zstd", asbytes=True) for a, b in pairwise(before[cuts])], pa.binary())],
            names=names)


def _classes(text: np.ndarray, pieces: dict, length: int) -> tuple[np.ndarray, ...]:
    """Every string of ``length`` bytes in an array's pieces: place, piece, and sorted class.

    Strings are in one class when they are equal and lie at the same distance
    from equal anchors.
    """
    packed, held = pack(text, 8)
    order = suffix_order(packed, held, length)
    strings = np.zeros(len(text), bool)
    sizes = np.maximum(pieces["size"] - length + 1, 0)
    strings[np.repeat(pieces["from"] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = True
    order = order[strings[order]]
    new = common_prefixes(packed, order) < length
    run = np.cumsum(new)
    piece = np.searchsorted(pieces["from"], order, "right") - 1
    # A string without its equal here only matters where another array may go on with its anchor.
    anchor = pieces["anchor"][piece]
    kept = ~(new & np.append(new[1:], True)) | (anchor == pieces["anchor"][0]) | (anchor == pieces["anchor"][-1])
    order, run, piece = order[kept], run[kept], piece[kept]
    distance = order - pieces["from"][piece] - pieces["offset"][piece]
    by = np.lexsort((run, distance, pieces["anchor"][piece]))
    order, run, piece, distance = order[by], run[by], piece[by], distance[by]
    anchor = pieces["anchor"][piece]
    new = np.ones(len(order), bool)
    new[1:] = (run[1:] != run[:-1]) | (distance[1:] != distance[:-1]) | (anchor[1:] != anchor[:-1])
    return order, piece, np.flatnonzero(new), distance, packed


def _merged(a: dict, b: dict, length: int) -> None:
    """Mark the classes that two arrays share: binary search of each class of ``b`` among those of ``a``."""
    steps = [*range(0, length - 7, 8), length - 8]
    first, last = np.zeros(len(b["heads"]), np.int64), np.full(len(b["heads"]), len(a["heads"]), np.int64)
    met = np.full(len(b["heads"]), -1, np.int64)
    while (going := np.flatnonzero(first < last)).size:
        middle = (first[going] + last[going]) // 2
        less, equal = np.zeros(len(going), bool), np.ones(len(going), bool)
        for name in ("anchor", "distance"):
            x, y = a[name][middle], b[name][going]
            less |= equal & (x < y)
            equal &= x == y
        for step in steps:
            x, y = a["packed"][a["heads"][middle] + step], b["packed"][b["heads"][going] + step]
            less |= equal & (x < y)
            equal &= x == y
        met[going[equal]] = middle[equal]
        first[going] = np.where(less, middle + 1, first[going])
        last[going] = np.where(equal, first[going], np.where(less, last[going], middle))
    b["met"] |= met >= 0
    a["met"][met[met >= 0]] = True


def _array(pieces: dict, length: int) -> dict:
    """One suffix array over ``pieces`` and its classes of equal strings, with those that repeat marked."""
    size = pieces["size"].astype(np.int64)
    spread = np.full(size.sum() + len(size), _END, np.uint8)
    spread[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = pieces["text"]
    info = pieces | {"size": size, "from": np.cumsum(size + 1) - size - 1}
    order, piece, new, distance, packed = _classes(spread, info, length)
    counts = np.diff(np.append(new, len(order)))
    return {"heads": order[new], "anchor": pieces["anchor"][piece[new]], "distance": distance[new], "packed": packed,
            "met": counts > 1, "counts": counts, "order": order, "pieces": info}


def _found(array: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Document keys and spans that the repeated strings of an array cover, outside pieces known to repeat."""
    flags = np.zeros(len(array["packed"]), bool)
    flags[array["order"]] = np.repeat(array["met"], array["counts"])
    starts, ends = runs_of(flags)
    pieces = array["pieces"]
    piece = np.searchsorted(pieces["from"], starts, "right") - 1
    shift = pieces["start"][piece] - pieces["from"][piece]
    own = ~pieces["known"][piece]
    return pieces["key"][piece][own], _spans(starts + shift, ends - 1 + length + shift)[own]


def _open_pieces(pieces: dict) -> np.ndarray:
    """Distinct pieces, in order of anchor, of the anchors where one is not known to repeat and has company."""
    order = np.lexsort((pieces["content"], pieces["anchor"]))
    anchor, content = pieces["anchor"][order], pieces["content"][order]
    other = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    new = other | np.concatenate(([True], content[1:] != content[:-1]))
    alone = new & np.append(new[1:], True)
    pieces["known"][order] |= ~alone
    order, other = order[new], np.flatnonzero(other[new])
    held = np.diff(np.append(other, len(order)))
    unknown = np.add.reduceat((~pieces["known"][order]).astype(np.int64), other)
    return order[np.repeat((held > 1) & (unknown > 0), held)]


def _repeats(batches, length: int):
    """Spans of repeated strings, per document, from the pieces of each bucket."""
    fields = {"anchor": np.uint64, "key": np.int64, "start": np.int32, "size": np.int32, "offset": np.int32,
              "content": np.uint64, "text": np.uint8}

    def told(keys: np.ndarray, spans: np.ndarray):
        ids, packed = by_key(keys, spans)
        return pa.RecordBatch.from_arrays([pa.array(ids), packed], names=["key", "places"])

    def settle(rows: list[tuple]):
        if not rows:
            return
        pieces = {name: np.concatenate([np.frombuffer(r[i], kind) for r in rows])
                  for i, (name, kind) in enumerate(fields.items()) if name != "text"}
        pieces["text"] = np.concatenate([np.frombuffer(pa.decompress(
            r[-1], int(np.frombuffer(r[3], np.int32).sum(dtype=np.int64)), codec="zstd"), np.uint8) for r in rows])
        pieces["known"] = pieces["offset"] < 0
        pieces["offset"] = np.where(pieces["known"], ~pieces["offset"], pieces["offset"])
        size = pieces["size"].astype(np.int64)
        begin = np.cumsum(size) - size
        order = _open_pieces(pieces)
        whole = pieces["known"] & (size >= length)
        if whole.any():
            yield told(pieces["key"][whole], _spans(pieces["start"], pieces["start"] + size)[whole])
        part = np.cumsum(size[order]) // ARRAY_BYTES
        arrays: list[dict] = []
        for number in np.unique(part):
            own = order[part == number]
            ends = np.cumsum(size[own])
            chosen = {name: pieces[name][own] for name in (*fields, "known") if name != "text"}
            chosen["text"] = pieces["text"][np.arange(ends[-1]) + np.repeat(begin[own] - ends + size[own], size[own])]
            array = _array(chosen, length)
            # Only an anchor cut in two by the size of the arrays has strings in both.
            shared = []
            for other in arrays:
                if other["pieces"]["anchor"][-1] == chosen["anchor"][0]:
                    _merged(other, array, length)
                    shared.append(other)
                else:
                    yield told(*_found(other, length))
            arrays = [*shared, array]
        for array in arrays:
            yield told(*_found(array, length))

    bucket, rows = None, []
    for batch in batches:
        for number, *row in zip(*(batch.column(i).to_pylist() for i in range(8))):
            if row[0] is None:
                keys, starts, sizes = (np.frombuffer(x, t) for x, t in zip(row[1:4], (np.int64, np.int32, np.int32)))
                whole = sizes >= length
                yield told(keys[whole], _spans(starts, starts + sizes)[whole])
                continue
            if number != bucket:
                yield from settle(rows)
                bucket, rows = number, []
            rows.append(row)
    yield from settle(rows)


def _cut(batches):
    """Drop every byte that a repeated string covers."""
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, covered in zip(batch.column("text").cast(pa.large_binary()), unpacked(batch.column("places"))):
            text = text.as_py() or b""
            sizes.append(len(text))
            gone = in_spans(len(text), covered[::2], covered[1::2]) if len(covered) else np.zeros(0, bool)
            spans.append(len(runs_of(gone)[0]))
            if len(gone):
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            removed.append(sizes[-1] - len(text))
            kept.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
             pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A byte of the UTF-8 text goes when a string of ``length`` bytes around it
    also starts anywhere else, in the same document too; all copies go.
    ``kept`` holds the other bytes in order and ``n_spans`` counts the runs
    removed. A cut can fall inside a character. Null texts count as empty;
    repeated rows are copies of each other. ``length`` must be over 32.
    """
    docs = with_key(docs)
    anchors = repeated_places(docs, partial(_anchors, length=length))
    spotted = stored(docs.join(anchors, "key", "left"), "strings")
    clean, suspect = spotted.where("places IS NULL"), spotted.where("places IS NOT NULL")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repeats = (suspect.mapInArrow(partial(_pieces, length=length, buckets=parts * BUCKETS_PER_PARTITION), _PIECES)
               .repartition(parts, "bucket").sortWithinPartitions("bucket")
               .mapInArrow(partial(_repeats, length=length), "key long, places binary")
               .groupBy("key").agg(F.collect_list("places").alias("places")))
    suspect = suspect.drop("places").join(repeats, "key", "left")
    return clean.unionByName(suspect).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """All documents with strings of 200 bytes that occur more than once removed; the kept bytes as a digest."""
    kept = remove_repeated_strings(documents(spark, root), length=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
