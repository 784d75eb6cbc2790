"""A Merkle manifest: one digest that vouches for a whole dataset, and a proof for every row.

The rows of each group, such as a language, are the leaves of a binary hash tree, and the groups'
roots are the leaves of one more tree. A row's proof lists the digests beside its path to the
root, so anyone who knows the root can check the row without the rest of the dataset.

Trees are built in blocks. Each node then holds the segment of a proof that leads to the top of its
block, and points to that top. Pointer jumping completes the proofs: nodes are joined with the
nodes that they point to and take over their segments and pointers, which doubles the distance
covered with every join.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators.common import broadcast_checked
from meteolake.operators.ordering import group_offsets
from meteolake.session import checkpoint_root, work_dir

#: Levels of a tree that one block spans; a block has at most 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 8
#: Nodes above the blocks of leaves that are broadcast at most, a few KB each.
BROADCAST_NODES = 10_000

STEPS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def record_digest(*values: Column | str) -> Column:
    """The SHA-256, in hex, of some values: each as its length in bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and the steps of a proof lead to."""
    return F.aggregate(steps, leaf, lambda low, s: F.sha2(F.concat(s["before"], low, s["after"]).cast("binary"), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof, from the leaf to the root, as one text."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``tree``, the number of the row's group, ``place``, its own number in it, and the group's ``size``.

    The sorted rows are cut into ranges and checkpointed, so their row numbers stay as they are. A
    small table, with a row for each group in each range, turns them into places.
    """
    held = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint()
    held = held.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33))
    runs = held.groupBy(F.col(group).alias("name"), "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("name")
    before = F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("name", F.col("range").alias("of"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    trees = group_offsets(runs.select("name", F.lit(1).alias("_n")).distinct(), "name").select(F.col("name").alias("known"), F.col("_offset").alias("tree"))
    runs = runs.join(broadcast_checked(trees), F.col("name").eqNullSafe(F.col("known")))
    placed = held.join(broadcast_checked(runs), (F.col("range") == F.col("of")) & F.col(group).eqNullSafe(F.col("name")))
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "first", "name", "of", "shift", "known")


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """Build the blocks of a level: adds each node's ``steps`` to the top of its block, ``up`` and ``top``, that node and its digest.

    ``nodes`` has ``tree``, ``level``, ``place``, ``size`` (the tree's nodes on this level) and ``digest``.
    """

    def climb(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests, nodes = block["digest"].to_pylist(), range(len(block))
        before, after = [], []
        for k in range(min(levels, (block["size"][0].as_py() - 1).bit_length())):
            padded = [*digests, ""]
            before.append([padded[(i >> k) - 1] if i >> k & 1 else "" for i in nodes])
            after.append(["" if i >> k & 1 else padded[(i >> k) + 1] for i in nodes])
            digests = [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        sides = [pa.array(chain.from_iterable(zip(*side)), pa.string()) for side in (before, after)]
        ends = pa.array(np.arange(len(block) + 1) * len(before), pa.int32())
        steps = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["before", "after"]))
        return block.append_column("steps", steps).append_column("top", pa.array(digests * len(block)))

    block = F.floor(F.col("place") / 2**levels)
    up = F.struct("tree", (F.col("level") + 1).alias("level"), F.col("block").alias("place"))
    nodes = nodes.withColumn("block", block)
    schema = T.StructType([*nodes.schema.fields, T.StructField("steps", STEPS), T.StructField("top", T.StringType())])
    return nodes.groupBy("tree", "block").applyInArrow(climb, schema).withColumn("up", up)


def _tops(climbed: DataFrame, levels: int) -> DataFrame:
    """The next level: the top of every block."""
    first = climbed.where(F.col("place") % 2**levels == 0)
    return first.select(F.col("up").alias("node"), "up.*", F.ceil(F.col("size") / 2**levels).alias("size"), F.col("top").alias("digest"))


def _jumped(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Let nodes take over the segment and the pointer of the nodes that they point to."""
    far = above.select(F.col("node").alias("up"), *[F.col(c).alias(f"far_{c}") for c in ("up", "steps", "top")])
    others = [c for c in nodes.columns if c not in ("up", "steps", "top")]
    return nodes.join(far, "up").select(*others, F.col("far_up").alias("up"), F.concat("steps", "far_steps").alias("steps"), F.col("far_top").alias("top"))


def _chains(nodes: DataFrame, levels: int) -> DataFrame:
    """All nodes from this level up, each with the steps to its tree's root; ``up`` and ``top`` are that root and its digest."""
    found, rounds = [], 0
    while True:
        nodes = nodes.checkpoint()
        # A root points to itself, so a jump from it changes nothing.
        roots = nodes.where("size = 1").withColumns({"up": F.col("node"), "steps": F.array().cast(STEPS), "top": F.col("digest")})
        found.append(roots.select("node", "up", "steps", "top"))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            break
        climbed = _climbed(nodes, levels).checkpoint()
        found.append(climbed.select("node", "up", "steps", "top"))
        nodes = _tops(climbed, levels)
        rounds += 1
    chains = found[0]
    for more in found[1:]:
        chains = chains.union(more)
    for _ in range(max(0, rounds - 1).bit_length()):
        chains = _jumped(chains, chains).checkpoint()
    return chains


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``proof`` to every row: its group's ``subroot``, the dataset's ``root`` and the ``steps`` between.

    ``digest`` is the row's leaf digest in hex. Leaves ascend by ``order``, rows that tie by their
    digest; groups ascend by name, null first. In each tree two neighbouring nodes have the digest of
    their joined digests above them; a last node without a neighbour is hashed alone, and a tree of
    one leaf is that leaf. All other columns stay as they are, save an earlier ``proof``. No rows
    give no rows. Pass only the columns that are needed: they are shuffled and stored.

    The nodes above the leaves' blocks, few beside the leaves, jump until they reach the root. The
    leaves follow with one join, in which no node has more than one block of them.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    given = [c for c in rows.columns if c != "proof"]
    leaves = rows.select(F.struct(*given).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    leaves = _placed(leaves, "group", ["order", "digest"]).drop("group", "order").withColumn("level", F.lit(0))
    stored = work_dir(spark, "manifest-leaves")
    _climbed(leaves, levels).write.mode("overwrite").parquet(stored)
    leaves = spark.read.parquet(stored)

    chains = _chains(_tops(leaves, levels), levels)
    subroots = chains.where(F.col("node") == F.col("up")).select("node", F.col("node.tree").alias("place"), F.col("top").alias("digest"))
    trees = subroots.count()
    summit = subroots.select("node", F.lit(-1).cast("long").alias("tree"), F.lit(0).alias("level"), "place", F.lit(trees).cast("long").alias("size"), "digest")
    chains = _jumped(chains.withColumn("subroot", F.col("top")), _chains(summit, levels))
    above = chains.select("subroot", "node", "up", "steps", "top").checkpoint()
    far = broadcast_checked(above.select(F.col("node").alias("up"), "subroot", F.col("top").alias("root"), F.col("steps").alias("more")), BROADCAST_NODES)
    proof = F.struct("subroot", "root", F.concat("steps", "more").alias("steps"))
    return leaves.select("row", "up", "steps").join(far, "up").select("row.*", proof.alias("proof"))
