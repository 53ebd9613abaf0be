"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source is taken ``target / source size`` times on
average. The whole part of that rate is taken outright. The fraction left is
the document's chance to be taken once more. The cube method turns these
chances into yes or no while it keeps two totals of every source in balance,
words and documents. It moves the chances along directions that change
neither total, until one after the other reaches 0 or 1.

Documents are balanced in groups of bounded size. What a group leaves
undecided goes on to the next level. The last group of a source ends with the
landing: of its smallest documents as few as possible are taken more or less
often, so that the source's words come as near to the target as they can.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.staging import documents, stored

# Documents balanced together in one group.
GROUP_ROWS = 4096
# Each level leaves at most one in so many documents open.
FEWER = 512
MOST_COPIES = 3
# The landing tries so many of the smallest documents first, and more while it misses by a larger share than this.
LANDING_ROWS = 32
NEAR = 0.001
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source, given ``source, source_size, rows``: adds ``target``.

    Sources in order of code points, null last, get the weights in turn. The
    sum of all sizes is shared by weight; no target exceeds ``most`` times its
    source, and what is over is shared among the others by weight.
    """
    ordered = stored(sizes.orderBy(F.col("source").asc_nulls_last())
                     .withColumn("place", F.monotonically_increasing_id()), "mix_sources")
    part = F.shiftright("place", 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per partition of the sorted sources.
    before = counts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    turn = F.pmod(F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1), F.lit(len(weights)))
    weighed = ordered.withColumn("part", part).join(F.broadcast(before), "part").select(
        "source", "source_size", "rows", F.element_at(F.lit(list(weights)), (turn + 1).cast("int")).alias("weight"))
    weighed = stored(weighed, "mix_weights")

    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:  # ends when no further source reaches its limit
        full = most * F.col("source_size") <= share * F.col("weight")
        row = weighed.agg(F.count_if(full), F.sum(F.when(full, most * F.col("source_size")).otherwise(0)),
                          F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if row[0] == capped or not row[2]:
            break
        capped, share = row[0], (total - row[1]) / row[2]
    return weighed.select("source", "source_size", "rows",
                          F.least(F.lit(share) * F.col("weight"), most * F.col("source_size").cast("double"))
                          .alias("target"))


def _direction(sizes: np.ndarray) -> np.ndarray:
    """A change of all chances, by 1 for the first, that keeps their sum and the words they stand for.

    The others share the change as evenly as possible. Where their sizes
    leave no way to keep both totals, the words are kept.
    """
    first, rest = sizes[0], sizes[1:]
    mean = rest.mean()
    spread = ((rest - mean) ** 2).sum()
    if spread > 0:
        others = -1 / len(rest) - (first - mean) * (rest - mean) / spread
    else:
        others = np.full(len(rest), -first / rest.sum())
    return np.concatenate(([1.0], others))


def fly(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Flight phase: chances after which at most one is still between 0 and 1.

    ``sizes`` must not increase: each document in turn is settled against the
    smaller ones, so what stays open is small.
    """
    settled = chances.astype(float)
    moving = np.flatnonzero((settled > 0) & (settled < 1))
    now, weights = settled[moving], sizes[moving].astype(float)
    while len(moving) > 1:
        change = _direction(weights)
        with np.errstate(divide="ignore", invalid="ignore"):
            up, down = (1 - now) / np.abs(change), now / np.abs(change)
        rises = change > 0
        ahead, back = np.where(rises, up, down).min(), np.where(rises, down, up).min()
        now = now + change * (ahead if rng.random() * (ahead + back) < back else -back)
        now[now < 1e-9], now[now > 1 - 1e-9] = 0, 1
        open_ = (now > 0) & (now < 1)
        settled[moving] = now
        moving, now, weights = moving[open_], now[open_], weights[open_]
    return settled


def _nearest_copies(sizes: list[int], copies: list[int], wanted: int, most: int) -> list[int]:
    """Copies from 0 to ``most`` of each document whose words come nearest to ``wanted``, close to ``copies``."""
    # Bit n of an entry says whether the documents before it can have n words in all.
    reached = [1]
    for size in sizes:
        sums = reached[-1]
        for k in range(1, most + 1):
            sums |= reached[-1] << (k * size)
        reached.append(sums)
    below = (reached[-1] & ((1 << (wanted + 1)) - 1)).bit_length() - 1
    above = reached[-1] >> wanted
    above = wanted + (above & -above).bit_length() - 1 if above else below
    total = below if wanted - below <= above - wanted or above < wanted else above
    found = []
    for size, sums, now in zip(reversed(sizes), reversed(reached[:-1]), reversed(copies)):
        k = min((k for k in range(most + 1) if k * size <= total and sums >> (total - k * size) & 1),
                key=lambda k: abs(k - now))
        found.append(k)
        total -= k * size
    return found[::-1]


def land(copies: np.ndarray, sizes: np.ndarray, wanted: float, most: int = MOST_COPIES) -> np.ndarray:
    """Landing phase: whole numbers of copies whose words come near to ``wanted``.

    ``copies`` are those after the flight; what is still a fraction is dropped first.
    """
    copies, tried = np.floor(copies + 1e-9).astype(int), LANDING_ROWS
    order = np.argsort(sizes, kind="stable")
    while (missing := wanted - (copies * sizes).sum()) and abs(missing) >= 1:
        some = order[:tried]
        goal = max(0, round(missing + (copies[some] * sizes[some]).sum()))
        copies[some] = _nearest_copies(sizes[some].tolist(), copies[some].tolist(), goal, most)
        if tried >= len(sizes) or abs(wanted - (copies * sizes).sum()) <= NEAR * wanted:
            break
        tried *= 4
    return copies


def _balance(seed: int, level: int, last: bool, most: int):
    """A function that decides one group, and at the last level also what the flight leaves open."""
    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=False, kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, level, int(rows["key"].min()) & (2**63 - 1)])
        before, sizes, whole = (rows[c].to_numpy() for c in ("chance", "size", "whole"))
        chances = fly(before, sizes, rng)
        if last:
            chances = (land(whole + chances, sizes, ((whole + before) * sizes).sum(), most) - whole).astype(float)
        return rows.assign(chance=chances)
    return balance


def _sample(rows: DataFrame, targets: DataFrame, seed: int, most: int) -> DataFrame:
    """Turn every ``chance`` into a whole number, level by level; ``rows`` bounds the open rows of the source."""
    most_rows, all_rows, sources = (x or 0 for x in targets.agg(
        F.max("rows"), F.sum("rows"), F.count(F.lit(1))).first())
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled, level, last = [], 0, False
    while not last:
        last = most_rows <= GROUP_ROWS
        group = F.pmod(F.xxhash64("key", F.lit(level)), F.ceil(F.col("rows") / GROUP_ROWS))
        # Groups take long for their few bytes, so they are spread by number, not merged by size.
        spread = max(1, min(partitions, sources + all_rows // GROUP_ROWS))
        grouped = rows.withColumn("group", group).repartition(spread, "source_key", "group")
        decided = stored(grouped.groupBy("source_key", "group")
                         .applyInPandas(_balance(seed, level, last, most), grouped.schema).drop("group"), "mix_flight")
        settled.append(decided if last else decided.where("chance IN (0, 1)"))
        # A group of 4096 leaves one open at most, so this bound falls by far more than it must.
        rows = decided.where("chance NOT IN (0, 1)").withColumn("rows", F.ceil(F.col("rows") / FEWER).cast("long"))
        most_rows, all_rows, level = -(-most_rows // FEWER), all_rows // FEWER, level + 1
    return reduce(DataFrame.union, settled)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often to take each document.

    ``size`` is the number of words. Null and wordless texts have size 0 and
    are not taken. Reruns over the same rows give the same copies. Repeated
    rows are sampled as documents of their own. An empty table gives an empty
    result. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", "text").alias("key"),
                               F.monotonically_increasing_id().alias("row")), "mix_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sizes, weights, most)
    rated = stored(sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
                   .select("d.*", "source_size", "target", "rows",
                           F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                           .otherwise(0.0).alias("rate")), "mix_rates")
    chances = rated.where("size > 0").select("row", "key", "size", (F.col("rate") % 1).alias("chance"),
                                             F.floor("rate").alias("whole"),
                                             F.xxhash64("source").alias("source_key"), "rows")
    once_more = _sample(chances, targets, seed, most).select("row", "chance")
    return rated.join(once_more, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor("rate") + F.col("chance").cast("long")).otherwise(0).alias("copies"))


def documents_mixed_by_source(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the words a mix of the sources at weights 5, 2 and 1 takes from each."""
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
