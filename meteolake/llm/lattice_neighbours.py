"""Near-duplicate embeddings found by hashing to the E8 lattice.

Vectors are projected at random to groups of eight dimensions, and each group is decoded to its
nearest point of the E8 lattice, the densest packing there is in eight dimensions. The points of
a table's groups name a cell. Near vectors mostly share a cell in one of several tables; a vector
is also looked up in the neighbouring cells that it nearly fell into. Every pair that meets is
then checked by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import connected_components, local_roots, spread_blocks
from meteolake.session import checkpoint_root

#: With these, a pair meets with a chance of about 0.998 at a cosine of 0.9 and 0.999 at 0.92.
TABLES = 32
GROUPS = 2
SCALE = 0.5
SEED = 20
#: Vectors of one cell that a task compares at once; larger cells are split.
CELL_ROWS = 2_000


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum (the lattice D8)."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=-1, keepdims=True)
    step = np.where(np.take_along_axis(off, worst, -1) < 0, -1.0, 1.0)
    odd = near.sum(axis=-1, keepdims=True) % 2 != 0
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + odd * step, -1)
    return near


def decode_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest lattice point of each row of eight, the best one of the other half, and how much farther that is.

    E8 is D8 and D8 moved by one half in every coordinate. Points come doubled, as whole numbers.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    to_whole, to_half = ((x - whole) ** 2).sum(axis=-1), ((x - half) ** 2).sum(axis=-1)
    first = (to_whole <= to_half)[..., None]
    near, other = np.where(first, whole, half), np.where(first, half, whole)
    return (2 * near).astype(np.int64), (2 * other).astype(np.int64), np.abs(to_whole - to_half)


@lru_cache(maxsize=4)
def _projections(size: int, tables: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(SEED)
    axes = rng.normal(size=(size, tables * groups * 8))
    return axes, rng.integers(1, 1 << 62, (groups, 8)) * 2 + 1


def cells(vectors: np.ndarray, tables: int = TABLES, groups: int = GROUPS, scale: float = SCALE) -> np.ndarray:
    """For each unit vector and table: its own cell, then a neighbouring cell for each group."""
    axes, odd = _projections(vectors.shape[1], tables, groups)
    near, other, farther = decode_e8((vectors @ axes * scale).reshape(len(vectors), tables, groups, 8))
    with np.errstate(over="ignore"):
        own, moved = (near * odd).sum(axis=-1), (other * odd).sum(axis=-1)
        home = own.sum(axis=-1, keepdims=True)
        return np.concatenate([home, home - own + moved], axis=-1)


def _vectors(column: pa.Array) -> np.ndarray:
    """Lists of one length as unit vectors in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def lattice_cells(embedding: Column | str) -> Column:
    """The cells of a vector in all tables, its own first in each, as an array<long>."""

    @F.arrow_udf("array<long>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            sizes = column.value_lengths().to_numpy()
            found = np.zeros((len(column), TABLES * (GROUPS + 1)), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                found[rows] = cells(_vectors(column.take(pa.array(rows)))).reshape(len(rows), -1)
            ends = np.arange(len(column) + 1, dtype=np.int32) * found.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return of(embedding)


def _meets_first(a: np.ndarray, b: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Whether this is the first cell in which two vectors with these cells meet, so each pair counts once."""
    last = np.iinfo(np.int64).max
    left = np.where((a[:, :, :1] == b).any(axis=2), a[:, :, 0], last)
    right = np.where((b[:, :, :1] == a).any(axis=2), b[:, :, 0], last)
    meeting = np.minimum(left, right)
    met = (left != last) | (right != last)
    return (met.argmax(axis=1) == table) & (meeting[:, table] == cell)


def _cell_links(cosine: float):
    """Compare the vectors of each cell; rows come sorted by cell."""
    names = ["node", "links", "near"]

    def compare(table: int, cell: int, split: bool, rows: pa.RecordBatch) -> pa.RecordBatch | None:
        own = rows["own"].to_numpy(zero_copy_only=False)
        vectors = _vectors(rows["embedding"])
        i, j = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
        keep = own[i] | own[j]
        if split:
            slices = rows["slice"].to_numpy()
            keep &= slices[i] != slices[j]
        i, j = i[keep], j[keep]
        if not len(i):
            return None
        linked, at = np.unique(np.concatenate([i, j]), return_inverse=True)
        places = cells(vectors[linked])
        a, b = at[: len(i)], at[len(i) :]
        first = [_meets_first(places[a[k : k + 100_000]], places[b[k : k + 100_000]], table, cell) for k in range(0, len(i), 100_000)]
        a, b = (x[np.concatenate(first)] for x in (a, b))
        node, copies = (rows[c].to_numpy()[linked] for c in ("node", "copies"))
        links = np.zeros(len(linked), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        near = node[local_roots(len(linked), a, b)]
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, links, near)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _and_end(batches):
            held = held if batch is None else pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            if held is None or not len(held):
                continue
            keys = np.column_stack([held[c].to_numpy() for c in ("size", "table", "cell", "part_a", "part_b")])
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            edges = np.concatenate([[0], edges, [len(held)] if batch is None else []]).astype(int)
            whole = held.combine_chunks().to_batches()[0]
            for lo, hi in zip(edges[:-1], edges[1:]):
                if hi - lo > 1:
                    _, table, cell, part_a, part_b = (int(x) for x in keys[lo])
                    found = compare(table, cell, part_a != part_b, whole.slice(lo, hi - lo))
                    if found:
                        yield found
            held = held.slice(edges[-1])

    return run


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what the links join.

    ``vectors`` has ``vec_id`` (an integer) and ``embedding`` (an array of numbers). Returns a row for each
    row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    reachable) and ``kept``. Vectors that are null, empty, zero, or hold null or non-finite numbers
    link with nothing, and vectors of different lengths never link. Equal vectors are folded into
    one before the search and count each other as links. No link is below the limit; a few near it
    can be missed (see ``TABLES``).
    """
    checkpoint_root(vectors.sparkSession)
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, x).alias("embedding"))
    distinct = vectors.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    per_table = GROUPS + 1
    placed = (
        distinct.where("node is not null")
        .select("node", "copies", "embedding", F.size("embedding").alias("size"), F.posexplode(lattice_cells("embedding")).alias("at", "cell"))
        .withColumn("table", F.floor(F.col("at") / per_table).cast("int"))
        .withColumn("own", F.col("at") % per_table == 0)
        .drop("at")
    )
    key = ["size", "table", "cell"]
    found = (
        spread_blocks(placed, key, "node", CELL_ROWS)
        .repartition(*key, "part_a", "part_b")
        .sortWithinPartitions(*key, "part_a", "part_b")
        .mapInArrow(_cell_links(cosine), "node long, links long, near long")
        .checkpoint()
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "near"))
    named = distinct.join(links, "node", "left").join(groups, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return vectors.join(named, "embedding", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )
