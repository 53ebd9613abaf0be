"""A Merkle tree over a dataset: one root stands for every row, and each row has a short proof.

Rows are the leaves of one tree per group; the group roots are the leaves of a
top tree. Two neighbours at a time are hashed into their parent, the last one
alone where their number is odd.

Trees are cut into aligned subtrees of ten levels, the blocks. Spark builds all
blocks of a tier at once and goes on with their roots as the leaves of the
next tier. Within a block, digests lie in van Emde Boas order: the block is
split at half its height, and the top half and each subtree below it are laid
out in the same way, one after another. So the way from a leaf to the block's
root, with all siblings on it, touches few stretches of memory, whatever the
size of a cache line or page. The address of a node follows from its depth
and index alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.spread import numbered
from ferry.llm.staging import stored

# Levels above the leaves of a block, which has up to 2 ** LEVELS leaves.
LEVELS = 10
DIGEST = 32
# A step of a proof: where the sibling stands, then its digest, all zeros where there is none.
ALONE, LEFT, RIGHT = 0, 1, 2
STEP = 1 + DIGEST

_PROOFS = "tree string, rank long, proof binary, subroot binary"
_BLOCKS = "tree string, block long, blocks long, leaves long, nodes binary, root binary"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row as hex text: each value's UTF-8 byte count, a colon and the value; ``-`` for null."""
    def spelled(c: str) -> Column:
        text = F.col(c).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*(spelled(c) for c in columns)).cast("binary"), 256)


def parent(*digests: bytes) -> bytes:
    return sha256(b"".join(d.hex().encode() for d in digests)).digest()


@lru_cache(maxsize=64)
def addresses(height: int) -> tuple[np.ndarray, ...]:
    """For each depth of a tree of ``height`` levels, the place of every node in van Emde Boas order."""
    if height == 1:
        return (np.zeros(1, np.int64),)
    top = height // 2
    upper, lower = addresses(top), addresses(height - top)
    # Below the top half hang 2 ** top subtrees, stored one after another.
    starts = (2 ** top - 1) + np.arange(2 ** top) * (2 ** (height - top) - 1)
    return upper + tuple((starts[:, None] + depth).ravel() for depth in lower)


def _height(leaves: int, blocks: int) -> int:
    """Levels above the leaves: all of them unless the block is a whole tree."""
    return LEVELS if blocks > 1 else int(leaves - 1).bit_length()


def laid_out(level: list[bytes], blocks: int) -> tuple[bytes, bytes]:
    """The block over these leaves in van Emde Boas order, and its root."""
    height = _height(len(level), blocks)
    nodes = np.zeros((2 ** (height + 1) - 1, DIGEST), np.uint8)
    for places in reversed(addresses(height + 1)):
        nodes[places[:len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, DIGEST)
        root = level[0]
        level = [parent(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return nodes.tobytes(), root


def siblings(nodes: bytes, leaves: int, blocks: int, leaf: int) -> bytes:
    """The proof steps from one leaf of a block up to the block's root."""
    height = _height(leaves, blocks)
    steps = bytearray()
    for places in reversed(addresses(height + 1)[1:]):
        other = leaf ^ 1
        if other < leaves:
            at = int(places[other]) * DIGEST
            steps.append(LEFT if leaf & 1 else RIGHT)
            steps += nodes[at:at + DIGEST]
        else:
            steps += bytes(STEP)
        leaf, leaves = leaf >> 1, (leaves + 1) >> 1
    return bytes(steps)


def folded(digest: bytes, proof: bytes) -> bytes:
    """The root that follows from a leaf and its proof."""
    for at in range(0, len(proof), STEP):
        side, other = proof[at], proof[at + 1:at + STEP]
        digest = parent(other, digest) if side == LEFT else parent(digest, other) if side == RIGHT else parent(digest)
    return digest


def _build(leaves: pd.DataFrame) -> pd.DataFrame:
    leaves = leaves.sort_values("rank")
    first = leaves.iloc[0]
    blocks = -(-int(first["size"]) // 2 ** LEVELS)
    nodes, root = laid_out(list(leaves["digest"]), blocks)
    return pd.DataFrame([(first["tree"], first["block"], blocks, len(leaves), nodes, root)],
                        columns=["tree", "block", "blocks", "leaves", "nodes", "root"])


def grow_trees(leaves: DataFrame) -> list[DataFrame]:
    """The tiers of blocks over ``tree, rank, size, digest``, from the leaves up.

    A tier holds the trees that have more than one block in the tier below it.
    """
    tiers = []
    while True:
        blocked = leaves.select("tree", "rank", "size", "digest", F.shiftright("rank", LEVELS).alias("block"))
        tier = stored(blocked.groupBy("tree", "block").applyInPandas(_build, _BLOCKS), "merkle_blocks")
        tiers.append(tier)
        above = tier.where("blocks > 1")
        if above.isEmpty():
            return tiers
        leaves = above.select("tree", F.col("block").alias("rank"), F.col("blocks").alias("size"),
                              F.col("root").alias("digest"))


def _leaf_proofs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for b in batch.itertuples():
            proofs = [siblings(b.nodes, b.leaves, b.blocks, leaf) + b.proof for leaf in range(b.leaves)]
            first = b.block << LEVELS
            yield pd.DataFrame({"tree": b.tree, "rank": range(first, first + b.leaves), "proof": proofs,
                                "subroot": b.subroot})


def prove_blocks(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest tier with ``proof``, the steps from each block's root to the top.

    ``above`` holds ``tree, subroot, proof``: each tree's own root and the steps that follow it. Every tier hands down
    what its blocks' leaves need, so a block's siblings are looked up once for all rows below it.
    """
    proven = None
    for tier in reversed(tiers):
        whole = tier.where("blocks = 1").join(above, "tree")
        if proven is not None:
            handed = proven.mapInPandas(_leaf_proofs, _PROOFS)
            whole = whole.unionByName(tier.where("blocks > 1").join(
                handed.withColumnRenamed("rank", "block"), ["tree", "block"]))
        proven = whole
    return proven


def _prove_rows(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    b = block.iloc[0]
    proofs = [siblings(b.nodes, b.leaves, b.blocks, int(rank) % 2 ** LEVELS) + b.proof for rank in rows["rank"]]
    found = [None if now is None else folded(now, proof) for now, proof in zip(rows["now"], proofs)]
    return rows[["doc_id", "digest"]].assign(subroot=b.subroot, proof=proofs, folded=found)


def _numbered_copies(docs: DataFrame, digest: str) -> DataFrame:
    """Rows that share their id are told apart by their place among them in order of digest."""
    copies = Window.partitionBy("doc_id").orderBy(digest)
    return docs.withColumn("_copy", F.row_number().over(copies))


def verify_rows(published: DataFrame, current: DataFrame, columns: list[str], group: str) -> DataFrame:
    """Check every row of ``current`` against the manifest of ``published``.

    Returns, per published row, ``doc_id, leaf, subroot, root, proof, folded_root, verified``. ``proof`` holds the
    siblings' digests from the row to the root, 33 bytes each: where the sibling stands, then its digest.
    ``folded_root`` is what the current row of that ``doc_id`` gives with the published siblings; ``verified``
    is true where that is the root. A row that is gone has no ``folded_root`` and is not verified; rows that were added
    are not listed. All but the proof are hex text or booleans.

    ``columns`` go into the digests whole, however long; null differs from empty text. Trees are made per ``group``, a
    text column, null first. Their leaves ascend by ``doc_id``, null first, ties by digest. Of rows that share an id,
    the n-th of one table is held against the n-th of the other, in order of digest. No rows give no rows. Further
    columns are ignored.
    """
    # Null becomes empty text and everything else starts with "=", which keeps the order and lets trees be joined.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    digest = F.unhex(row_digest(columns))
    now = _numbered_copies(current.select("doc_id", digest.alias("now")), "now")
    rows = _numbered_copies(published.select("doc_id", tree.alias("tree"), digest.alias("digest")), "digest")
    now = now.select(F.col("doc_id").alias("_id"), F.col("_copy").alias("_its_copy"), "now")
    rows = rows.join(now, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_copy") == F.col("_its_copy")), "left")
    rows = stored(numbered(rows.select("doc_id", "tree", "digest", "now"), ["tree"], ["doc_id", "digest"],
                           "merkle_rows"), "merkle_leaves")
    tiers = grow_trees(rows)
    roots = tiers[0].where("blocks = 1").select("tree", "root")
    for tier in tiers[1:]:
        roots = roots.unionByName(tier.where("blocks = 1").select("tree", "root"))
    roots = stored(numbered(roots, [], ["tree"], "merkle_roots"), "merkle_subroots")
    top = grow_trees(roots.select(F.lit("").alias("tree"), "rank", "size", F.col("root").alias("digest")))
    start = roots.sparkSession.createDataFrame([("", b"", b"")], "tree string, subroot binary, proof binary")
    above = (prove_blocks(top, start).mapInPandas(_leaf_proofs, _PROOFS).select("rank", "proof").join(roots, "rank")
             .select("tree", F.col("root").alias("subroot"), "proof"))
    proven = stored(prove_blocks(tiers, stored(above, "merkle_tops")), "merkle_proofs")
    id_type = published.schema["doc_id"].dataType.simpleString()
    found = (rows.withColumn("block", F.shiftright("rank", LEVELS)).groupBy("tree", "block")
             .cogroup(proven.groupBy("tree", "block"))
             .applyInPandas(_prove_rows, f"doc_id {id_type}, digest binary, subroot binary, proof binary, folded binary"))
    summit = top[-1].where("blocks = 1").first()
    root = F.lit(bytes(summit.root).hex() if summit else None).cast("string")
    return (found.select("doc_id", _hex("digest").alias("leaf"), _hex("subroot").alias("subroot"), root.alias("root"),
                         "proof", _hex("folded").alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def _hex(digest: str) -> Column:
    return F.lower(F.hex(digest))


def proof_digest() -> Column:
    """One digest for a whole ``proof``: SHA-256 of the siblings' hex text, from the row up."""
    steps = F.sequence(F.lit(0), (F.length("proof") / STEP).cast("int") - 1)
    step = F.transform(F.when(F.length("proof") > 0, steps).otherwise(F.array().cast("array<int>")),
                       lambda i: F.substring("proof", i * STEP + 1, F.lit(STEP)))
    met = F.filter(step, lambda s: F.substring(s, 1, 1) != F.lit(bytes([ALONE])))
    text = F.array_join(F.transform(met, lambda s: F.lower(F.hex(F.substring(s, 2, DIGEST)))), "")
    return F.sha2(text.cast("binary"), 256)
