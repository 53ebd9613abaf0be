"""Delete later copies of repeated line runs, with DataFrame functions only.

A document is a sequence of line ids, the lines' fingerprints. Prefix
doubling names the runs that start at each line: the name of 2n lines is
made of the names of its two halves. Fingerprints stand in for sorted ranks,
because only equality counts. A run of any other length is named by two such
runs that overlap. Starts that share a name form one interval of the suffix
array, with that run as common prefix. All but the first are later copies.

A run counts once it holds a number of words. Every such run is made up of
shortest ones: those that just reach the number, seen forward from their
first line or backward from their last. Only these are looked up, so each
line gives two rows, however long the runs are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.staging import documents, stored, with_key


def _short_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``key, doc_id, name, lines`` of the shortest runs of ``min_words`` words from and up to each line.

    ``lines`` holds ``key, doc_id, line, id, words``, each with at least one word, so
    no run looked at is longer than ``min_words`` lines.
    """
    order = Window.partitionBy("key").orderBy("line")
    lines = (lines.withColumn("upto", F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("before", F.col("upto") - F.col("words")).withColumn("n", F.row_number().over(order))
             .withColumn("name0", F.col("id")))
    levels = min_words.bit_length()
    for k in range(1, levels):
        half = 1 << (k - 1)
        lines = lines.withColumn(
            f"name{k}", F.xxhash64(f"name{k - 1}", F.lead(f"name{k - 1}", half).over(order)))
    reach = min_words - 1
    # The sums grow with every line, so these frames hold at most ``min_words`` lines.
    ahead = Window.partitionBy("key").orderBy("before").rangeBetween(0, reach)
    behind = Window.partitionBy("key").orderBy("upto").rangeBetween(-reach, 0)
    lines = (lines.withColumn("ahead", F.collect_list(F.struct("line", "upto", *(f"name{k}" for k in range(levels))))
                              .over(ahead))
             .withColumn("behind", F.collect_list(F.struct("line", "before", *(f"name{k}" for k in range(levels))))
                         .over(behind)))

    def named(run: str, enough: Column) -> Column:
        size = F.size(run)
        name = F.lit(None).cast("long")
        for k in range(levels):
            last = F.element_at(run, F.greatest(size - (1 << k) + 1, F.lit(1)))
            name = F.when(size >= 1 << k, F.xxhash64(size, F.element_at(run, 1)[f"name{k}"], last[f"name{k}"])
                          ).otherwise(name)
        return F.when(enough, F.struct(name.alias("name"), F.col(f"{run}.line").alias("lines")))

    runs = F.array_distinct(F.array_compact(F.array(
        named("ahead", F.element_at("ahead", -1)["upto"] - F.col("before") >= min_words),
        named("behind", F.col("upto") - F.element_at("behind", 1)["before"] >= min_words))))
    return lines.select("key", "doc_id", F.explode(runs).alias("run")).select("key", "doc_id", "run.*")


def remove_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``key, doc_id, text, n_lines, n_removed``: every text without later copies of repeated line runs.

    Consecutive lines go when together they have ``min_words`` words or more
    and come up earlier, that is in a document with a smaller doc_id or higher
    up in the same one. The first copy stays whole: within a document, only
    runs that start after its end are later copies. Lines without words are passed
    over in the comparison and stay. Null texts stay null, with no lines; a
    text whose lines all go becomes empty. Rows that agree in id and text
    count as one document, so none is a copy of the other. Other columns are
    ignored.
    """
    keyed = with_key(docs)
    split = F.split("text", "\n")
    lines = (keyed.dropDuplicates(["key"]).select("key", "doc_id", F.posexplode(split).alias("line", "text"))
             .select("key", "doc_id", "line", F.xxhash64("text").alias("id"),
                     F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).where("words > 0"))
    runs = stored(_short_runs(lines, min_words), "line_runs")
    place = F.struct("doc_id", "key", F.element_at("lines", 1).alias("line"), F.element_at("lines", -1).alias("end"))
    firsts = (runs.groupBy("name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("name", "first"))
    later = F.when(F.col("key") == F.col("first.key"), F.element_at("lines", 1) > F.col("first.end")
                   ).otherwise(place > F.col("first"))
    gone = (runs.join(firsts, "name").where(later)
            .groupBy("key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("lines")))).alias("gone")))
    # What stays between two deleted lines is one slice, so long texts are put together in one go.
    cuts = F.concat(F.array(F.lit(-1)), F.coalesce("gone", F.array().cast("array<int>")), F.array(F.size("all")))
    kept = F.expr("flatten(transform(sequence(0, size(cuts) - 2), "
                  "i -> slice(all, cuts[i] + 2, cuts[i + 1] - cuts[i] - 1)))")
    return (keyed.join(gone, "key", "left").withColumn("all", split).withColumn("cuts", cuts)
            .select("key", "doc_id", F.when(F.col("text").isNotNull(), F.array_join(kept, "\n")).alias("text"),
                    F.greatest(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
                    F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of line runs of ten words or more."""
    return remove_repeated_lines(documents(spark, root)).select("doc_id", "n_lines", "n_removed", "text")
