"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1. An n-gram's vector binds the
vectors of its letters: each is shifted by the letter's place, and all are
multiplied. A text bundles, that is adds, the vectors of its n-grams; a
language bundles all of its texts. A text belongs to the language whose
vector points most nearly the same way.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.staging import documents
from ferry.llm.texts import flat_bytes, text_blocks

DIMENSIONS = 1024
LETTERS = 64  # code 0 stands for everything between words
UNKNOWN = "und"
# Texts turned into vectors at once.
_TEXTS = 256


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A code for every character: a-z have their own, other letters share the rest, all else is 0."""
    codes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            codes[point] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return codes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(5).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The vector of each three-letter gram."""
    letters = _letter_vectors()
    first, second, third = grams // LETTERS**2, grams // LETTERS % LETTERS, grams % LETTERS
    return letters[first] * np.roll(letters, 1, axis=1)[second] * np.roll(letters, 2, axis=1)[third]


def _grams(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All three-letter grams of the texts and the row each belongs to; words are set apart by one gap."""
    texts = rows.column("text")
    points = np.frombuffer(flat_bytes(texts).tobytes().decode().encode("utf-32-le"), np.uint32)
    lengths = np.asarray(pc.fill_null(pc.utf8_length(texts), 0), np.int64)
    # Each text stands between two gaps, so a single letter makes a gram too.
    row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 2)
    codes = np.zeros(len(row), np.int32)
    codes[np.arange(len(points)) + 2 * np.repeat(np.arange(len(lengths)), lengths) + 1] = _letter_codes()[points]
    kept = codes > 0
    kept[1:] |= (codes[:-1] > 0) | (row[1:] != row[:-1])
    kept[:1] = True
    codes, row = codes[kept], row[kept]
    grams = codes[:-2] * LETTERS**2 + codes[1:-1] * LETTERS + codes[2:]
    own = (row[:-2] == row[2:]) & (codes[1:-1] > 0)
    return grams[own], row[:-2][own]


def _count(batches):
    """Grams counted per language."""
    for rows, _, _ in text_blocks(batches):
        grams, row = _grams(rows)
        names = rows.column("lang").dictionary_encode()
        pairs, counts = np.unique(names.indices.to_numpy()[row].astype(np.int64) * LETTERS**3 + grams,
                                  return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(pairs // LETTERS**3)), pa.array(pairs % LETTERS**3), pa.array(counts)],
            names=["lang", "gram", "times"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order of name and one unit vector for each, from rows ``text, lang``.

    The driver gets at most 64^3 counts per language.
    """
    counts = (labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
              .mapInArrow(_count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")).toArrow())
    langs = sorted(counts["lang"].unique().to_pylist())
    grams, which = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    table = np.zeros((len(langs), len(grams)), np.float32)
    table[np.searchsorted(langs, counts["lang"].to_pylist()) if langs else [], which] = counts["times"].to_numpy()
    table /= np.maximum(table.sum(axis=1, keepdims=True), 1)
    vectors = np.zeros((len(langs), DIMENSIONS), np.float32)
    for start in range(0, len(grams), 4096):
        vectors += table[:, start:start + 4096] @ gram_vectors(grams[start:start + 4096]).astype(np.float32)
    return langs, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _predict(batches, langs: list[str], profiles: np.ndarray):
    for rows, _, _ in text_blocks(batches):
        grams, row = _grams(rows)
        best = np.full(rows.num_rows, -1)
        score = np.zeros(rows.num_rows)
        distinct, which = np.unique(grams, return_inverse=True)
        vectors = gram_vectors(distinct).astype(np.float32)
        for start in range(0, rows.num_rows if langs else 0, _TEXTS):
            first, last = np.searchsorted(row, (start, start + _TEXTS))
            size = min(_TEXTS, rows.num_rows - start)
            counts = np.bincount((row[first:last] - start) * len(distinct) + which[first:last],
                                 minlength=size * len(distinct)).reshape(size, len(distinct))
            texts = counts.astype(np.float32) @ vectors
            near = (texts @ profiles.T) / np.maximum(np.linalg.norm(texts, axis=1, keepdims=True), 1e-9)
            best[start:start + size] = np.where(counts.sum(axis=1) > 0, near.argmax(axis=1), -1)
            score[start:start + size] = np.clip(near.max(axis=1), 0, 1)
        names = np.array([*langs, UNKNOWN], object)[best]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()),
                                          pa.array(np.where(best < 0, 0.0, score))], names=["doc_id", "lang", "score"])


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang, score`` for every row of ``docs``, learned from ``labelled`` rows ``text, lang``.

    ``score`` is the cosine, from 0 to 1. The language is ``und``, at score 0,
    where the text is null or has no letter, or where nothing is labelled.
    Only the text decides; other columns are ignored.
    """
    langs, profiles = learn_languages(labelled)
    return docs.select("doc_id", "text").mapInArrow(partial(_predict, langs=langs, profiles=profiles),
                                                    "doc_id long, lang string, score double")


def held_out() -> Column:
    """True for the third of the documents that language learning never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = documents(spark, root)
    found = identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score")
