"""From raw documents to a training mix: five stages, each over all that the one before kept.

Ids may be null or shared by different documents. So the stages tell rows by a
key made of all their columns, which stands in for the id in the operators.
Only fully repeated rows share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.balanced_mix import mix_sources
from ferry.llm.decontamination import benchmark_matches
from ferry.llm.language import UNKNOWN, identify_languages
from ferry.llm.near_duplicates import near_duplicate_groups
from ferry.llm.repeated_lines import remove_repeated_lines
from ferry.llm.staging import documents, stored
from ferry.sources.tables import read_table


def _key(docs: DataFrame) -> Column:
    # Hashes pass over nulls, so what is null is hashed as well.
    return F.xxhash64(*docs.columns, *(F.isnull(c) for c in docs.columns))


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the key in place of the id."""
    return docs.withColumn("doc_id", _key(docs))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is a ``doc_id`` of ``kept``."""
    keys = kept.select(F.col("doc_id").alias("_key"))
    return docs.withColumn("_key", _key(docs)).join(keys, "_key", "left_semi").select(docs.columns)


def _distinct(docs: DataFrame) -> DataFrame:
    """One of each set of repeated rows, with its ``_key``."""
    return docs.withColumn("_key", _key(docs)).dropDuplicates(["_key"])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: those whose text is null or has no letter."""
    return _only(docs, identify_languages(_by_key(docs), docs).where(F.col("lang") != UNKNOWN))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut later copies of line runs; documents of which nothing else was left go."""
    cut = remove_repeated_lines(docs).select(F.col("key").alias("_key"), F.col("text").alias("_text"), "n_removed")
    rest = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(cut.dropDuplicates(["_key"]), "_key").where(
        (F.col("n_removed") == 0) | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
    return rest.select(*(F.col("_text").alias("text") if c == "text" else
                         F.length("_text").cast("long").alias("n_chars") if c == "n_chars" else F.col(c)
                         for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity of 0.8 or more.

    It is the one with the smallest id. Of repeated rows one is kept.
    """
    groups = (near_duplicate_groups(_by_key(docs), words=5, percent=80).groupBy(F.col("doc_id").alias("_key"))
              .agg(F.min("component_id").alias("component_id")))
    ids = docs.select(_key(docs).alias("_key"), "doc_id").groupBy("_key").agg(F.min("doc_id").alias("doc_id"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_key"))
    kept = groups.join(ids, "_key").groupBy("component_id").agg(first.getField("_key").alias("_key"))
    return _distinct(docs).join(kept, "_key", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Shorter items drop nothing: clean documents hold short answers such as "yes" too.
    """
    found = benchmark_matches(_by_key(docs), read_table(spark, root, "benchmark"), window=10, short_items=False)
    return _only(docs, found.where(F.size("hits") == 0))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: each document with the number of times to take it, those taken at all.

    Repeated rows become one, to be taken as often as all of them.
    """
    copies = (mix_sources(_by_key(docs)).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_key"), "source_size", "target").agg(F.sum("copies").alias("copies")))
    return _distinct(docs).join(copies, "_key").select(*docs.columns, "source_size", "target", "copies")


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, each written before the next reads it."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline_{name.replace(' ', '_')}")
    return docs
