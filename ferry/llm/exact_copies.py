"""Find exact copies of texts against a persistent index of digests, with DataFrame functions only.

The index is a table of SHA-256 digests, bucketed and sorted by digest, with
the row that stays for each text. New documents meet it in a sort-merge
anti-join: only the digests are shuffled, never the texts, and the index is
not shuffled at all. What is new is appended.

What stays is read from the index after the append. So adding the same
documents again, as after a stop, gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.spread import joined_evenly
from ferry.llm.staging import documents, stored
from ferry.session import new_work_dir


class DigestIndex:
    """The digests of all texts seen so far, kept below ``path``.

    ``table`` names the index in the session's catalog; a later session finds the
    same files again under the same path. ``buckets`` holds for a new index and
    must be given again when an old one is opened.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark, self.table = spark, table
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """``doc_id, keep_id, group_size, kept, digest`` of every row of ``docs``; new texts join the index.

        Texts are equal when all their bytes are; null counts as empty, and long texts count whole.
        ``keep_id`` is the row that stays: the one an earlier call kept, else the largest ``doc_id`` of
        these rows. ``group_size`` counts these rows that have the text. Rows repeated with their id are
        kept or dropped together, and a null id stays only where all ids of its text are null. An empty
        table gives an empty result; other columns are ignored.
        """
        digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
        digests = stored(docs.select("doc_id", digest.alias("digest")), "text_digests")
        groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                                      F.count(F.lit(1)).alias("group_size")), "digest_groups")
        new = groups.join(self.entries().hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        kept = stored(groups.drop("keep_id").join(self.entries().hint("merge"), "digest"), "digests_kept")
        return (joined_evenly(digests, kept, "digest", "group_size", F.xxhash64("doc_id"))
                .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "digest"))


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with the same text, added to a new index."""
    path = new_work_dir(spark, "digest_index")
    index = DigestIndex(spark, path, "digest_index_" + path.rsplit("/", 1)[-1])
    return index.add(documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
