"""Exact top-k search by inner product as a Voronoi join.

Vectors are grouped by the nearest of some pivots. For each query, a group's
size and radius bound the inner products with all its members from below and
from above. The lower bounds give a score that k vectors reach for sure, and a
query goes only to the groups whose upper bound reaches it. There it is solved
locally, a block of queries against a block of vectors.

Clustered vectors leave most groups out. Where vectors are spread evenly over many
dimensions, no bound of this kind excludes anything, and all blocks are compared.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.staging import stored
from ferry.sources.tables import read_table

# There is one pivot for this many times the square root of the number of vectors. So the pivots stay small
# enough for every task, 2,000 for a billion vectors, while groups multiply with the data.
ROOTS_PER_PIVOT = 16
# Most rows of a block.
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
# Rows of a group that go to one task; larger groups are dealt to several.
PART_ROWS = 16 * BLOCK_ROWS


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of equal length; shorter ones end in zeros."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    rows = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _fit(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, max(width - rows.shape[1], 0))))[:, :max(width, rows.shape[1])]


def _placed(batches, pivots: np.ndarray):
    """The nearest pivot of every vector and the distance to it."""
    for whole in batches:
        for at in range(0, whole.num_rows, QUERY_BLOCK_ROWS):
            batch = whole.slice(at, QUERY_BLOCK_ROWS)
            rows = _matrix(batch.column("vector")).astype(float)
            width = max(rows.shape[1], pivots.shape[1])
            rows, centres = _fit(rows, width), _fit(pivots, width)
            cell = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            distance = np.sqrt(((rows - centres[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(cell, pa.int32()), pa.array(distance)],
                names=["id", "vector", "cell", "distance"])


def groups_needed(queries: np.ndarray, pivots: np.ndarray, sizes: np.ndarray, radii: np.ndarray, k: int) -> np.ndarray:
    """For each query, which groups may hold one of the ``k`` vectors of largest inner product."""
    width = max(queries.shape[1], pivots.shape[1])
    queries, pivots = _fit(queries, width).astype(float), _fit(pivots, width)
    length = np.linalg.norm(queries, axis=1)[:, None]
    middle = queries @ pivots.T
    # Room for rounding errors.
    off = length * (radii + 1e-9 * (radii + np.linalg.norm(pivots, axis=1)))
    low = np.where(sizes > 0, middle - off, -np.inf)
    order = np.argsort(-low, axis=1)
    held = np.cumsum(sizes[order], axis=1)
    enough = (held >= k).argmax(axis=1)[:, None]
    sure = np.where(held[:, -1:] >= k, np.take_along_axis(np.take_along_axis(low, order, axis=1), enough, axis=1), -np.inf)
    return (middle + off >= sure) & (sizes > 0)


def _asked(batches, pivots: np.ndarray, groups: np.ndarray, radii: np.ndarray, k: int):
    """Each block of queries with all parts of the groups that one of them needs.

    ``groups`` holds the size, the first part and the number of parts of each pivot's group.
    """
    sizes, first, parts = groups
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            queries = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
            needed = np.flatnonzero(groups_needed(queries, pivots, sizes, radii, k).any(axis=0))
            wanted = [p for g in needed for p in range(first[g], first[g] + parts[g])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["ids"]]), pa.array([row["vectors"]]), pa.array([wanted], pa.list_(pa.int32()))],
                names=["query_ids", "queries", "parts"])


def _blocks(batches, most: int):
    """Rows that come sorted by part, packed into blocks of one part: ids and vectors in order of id."""
    part, ids, rows = None, [], []

    def block():
        if not ids:
            return
        width = max(r.shape[1] for r in rows)
        numbers, vectors = np.concatenate(ids), np.concatenate([_fit(r, width) for r in rows])
        order = np.argsort(numbers, kind="stable")
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([numbers[order].tobytes()]), pa.array([vectors[order].tobytes()])],
            names=["part", "ids", "vectors"])

    for batch in batches:
        parts = batch.column("part").to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], parts[1:] != parts[:-1]))) if len(parts) else []
        for start, end in zip(starts, [*starts[1:], len(parts)]):
            for at in range(start, end, most):
                some = batch.slice(at, min(most, end - at))
                if parts[at] != part or sum(map(len, ids)) + some.num_rows > most:
                    yield from block()
                    part, ids, rows = int(parts[at]), [], []
                ids.append(some.column("id").to_numpy())
                rows.append(_matrix(some.column("vector")))
    yield from block()


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where that is exact too."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**52 else a @ b.T


def _solve(batches, k: int):
    """The best ``k`` vectors of a block for each query of a block; ties go to the smaller id."""
    for batch in batches:
        for row in batch.to_pylist():
            queries, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
            a = np.frombuffer(row["queries"], np.int64).reshape(len(queries), -1)
            b = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
            width = max(a.shape[1], b.shape[1])
            scores = _products(_fit(a, width), _fit(b, width))
            # Columns are in order of id, so a stable sort by falling score settles ties.
            own = queries[:, None] == ids
            keep = min(k + int(own.sum(axis=1).max(initial=0)), len(ids))
            least = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1:keep]
            above, level = scores > least, (scores == least)
            level &= np.cumsum(level, axis=1) <= keep - above.sum(axis=1, keepdims=True)
            at, found = np.nonzero((above | level) & ~own)
            yield pa.RecordBatch.from_arrays([pa.array(queries[at]), pa.array(ids[found]), pa.array(scores[at, found])],
                                             names=["query_id", "id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` vectors of largest inner product.

    Both tables hold ``id`` and ``vector``, an array of whole numbers. Ties go
    to the smaller id, and a query never finds its own id. Rows with a null
    id, a null vector or a null in it take no part. Vectors that share an id
    are separate; queries that share one are looked up once. Fewer than
    ``k`` vectors give as many rows, and an empty table none. Vectors of
    different lengths are compared as if the shorter ended in zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    vectors, queries = (rows.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(whole)
                        for rows in (vectors, queries.dropDuplicates(["id"])))
    count = ceil(sqrt(vectors.count()) / ROOTS_PER_PIVOT)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(max(count, 1)).toArrow()
    pivots = np.unique(_matrix(drawn["vector"].combine_chunks()).astype(float), axis=0)
    if not len(pivots):
        pivots = np.zeros((1, 1))

    def grouped(rows: DataFrame, purpose: str, most: int) -> tuple[DataFrame, DataFrame, np.ndarray, np.ndarray]:
        """The rows placed and packed into blocks of each part; and the groups' sizes, parts and radii."""
        placed = stored(rows.mapInArrow(partial(_placed, pivots=pivots),
                                        "id long, vector array<long>, cell int, distance double"), purpose)
        sizes, radii = np.zeros(len(pivots), int), np.zeros(len(pivots))
        for r in placed.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("distance").alias("radius")).collect():
            sizes[r["cell"]], radii[r["cell"]] = r["size"], r["radius"]
        parts = 1 + sizes // PART_ROWS
        first = np.cumsum(parts) - parts
        shares = spark.createDataFrame([(i, int(f), int(n)) for i, (f, n) in enumerate(zip(first, parts))],
                                       "cell int, first int, parts int")
        part = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int").alias("part")
        blocks = (placed.join(F.broadcast(shares), "cell").select(part, "id", "vector").repartition("part")
                  .sortWithinPartitions("part").mapInArrow(partial(_blocks, most=most), "part int, ids binary, vectors binary"))
        return placed, blocks, np.stack((sizes, first, parts)), radii

    data, blocks, groups, radii = grouped(vectors, "vector_groups", BLOCK_ROWS)
    asked = grouped(queries, "query_groups", QUERY_BLOCK_ROWS)[1]
    # A query passes over its own id, so as many more vectors are asked for as share one.
    own = data.groupBy("id").count().agg(F.max("count")).first()[0] or 0
    asked = asked.mapInArrow(partial(_asked, pivots=pivots, groups=groups, radii=radii, k=k + own),
                             "query_ids binary, queries binary, parts array<int>")
    best = (blocks.join(asked.select("query_ids", "queries", F.explode("parts").alias("part")), "part")
            .select("query_ids", "queries", "ids", "vectors")
            .mapInArrow(partial(_solve, k=k), "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product in steps of 1/64."""
    rows = read_table(spark, root, "embeddings").where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    vectors = rows.select(F.col("vec_id").alias("id"),
                          F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = nearest_vectors(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
