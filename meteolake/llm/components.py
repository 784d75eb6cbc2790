"""Groups of linked rows, and even work for blocks of very different sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by the pairs (a, b): the smallest node each one reaches."""
    root = np.arange(n)
    while True:
        left, right = root[a], root[b]
        if np.array_equal(left, right):
            return root
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(shorter := root[root], root):
            root = shorter


def spread_blocks(rows: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """Split blocks of more than ``limit`` rows into parts that together hold every pair of rows.

    A block of rows that agree in ``keys`` is cut into slices of about half the limit by the
    hash of ``member``; each pair of slices, and each slice with itself, is one part. Adds
    ``slice`` (the row's own), ``part_a`` and ``part_b`` (the part's two slices, 0 and 0 for an
    ordinary block). Only blocks over the limit are broadcast, so that table is at most
    rows / limit long.
    """
    hot = rows.groupBy(*keys).count().where(F.col("count") > limit)
    hot = hot.select(*keys, F.ceil(F.col("count") / (limit / 2)).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64(member), F.coalesce("slices", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    return (
        rows.join(F.broadcast(hot), keys, "left")
        .withColumn("slice", own)
        .withColumn("other", other)
        .withColumn("part_a", F.least("slice", "other"))
        .withColumn("part_b", F.greatest("slice", "other"))
        .drop("slices", "other")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it reaches.

    ``links`` has two columns of one type, a link per row in any direction. Alternates the
    large-star and small-star steps of Kiveris et al. (2014) until nothing changes: each step
    points nodes at their smallest neighbour, so the number of links never grows and no group
    has to meet in one task. Every round is checkpointed to shared storage. Returns ``node`` and
    ``component`` for every linked node but the smallest of each group; null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    stars = (
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct().checkpoint()
    )
    seen = None
    while (state := _fingerprint(stars)) != seen:
        seen = state
        both = stars.union(stars.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (
            both.join(least, "node")
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("low", "node").alias("near"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("near").alias("low"))
        moved = large.join(least, "node").where(F.col("near") != F.col("low"))
        stars = moved.select(F.col("near").alias("node"), F.col("low").alias("near")).union(least).distinct().checkpoint()
    return stars.select("node", F.col("near").alias("component"))


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())
