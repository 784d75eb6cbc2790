"""Near-duplicate groups from 64-bit similarity fingerprints.

A text's fingerprint sums up its word shingles, so texts that share most shingles differ in few
bits. Fingerprints within a bit distance are found by a self-join of a binary trie: pairs of
nodes are walked down together, the bits in which they differ are added up, and a pair of
subtrees is dropped as soon as it has spent the allowed distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import connected_components, local_roots, spread_blocks
from meteolake.llm.words import raw_texts, word_lists
from meteolake.session import checkpoint_root

SEED = 42
#: Distinct fingerprints of one block that a task joins at once; larger blocks are split.
BLOCK_ROWS = 200_000
#: Node pairs with at most this many key pairs are compared key by key.
LEAF_PAIRS = 64
_COMPARED_AT_ONCE = 1 << 22


def simhash(raw: bytes, width: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words are separated by ASCII white space, A-Z count as a-z. A bit is set if more than half of
    the XXH64 hashes of all ``width``-word shingles, repeats included, have it. A text of fewer
    words is one shingle; a text without words gives 0.
    """
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in word_lists(raw.lower()):
        run = tail + words
        if len(run) >= width:
            more, n = _bit_counts(map(b" ".join, zip(*(run[k:] for k in range(width)))))
            ones, total = ones + more, total + n
        tail = run[max(0, len(run) - width + 1) :]
    if not total and tail:
        ones, total = _bit_counts([b" ".join(tail)])
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def _bit_counts(shingles) -> tuple[np.ndarray, int]:
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64), len(hashes)


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The text's fingerprint as a bigint column; a null text counts as an empty one."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(raw, shingle_words) for raw in raw_texts(texts)], pa.int64())

    return of(text)


def trie_pairs(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, top: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of keys that lie in one block and differ in at most ``distance`` bits.

    ``keys`` are unsigned and ascending within each block ``starts[i]:ends[i]``, whose keys agree
    in the bits above ``top``. Each block is a trie; the walk begins with every trie paired with
    itself.
    """
    a0, a1, b0, b1 = starts, ends, starts, ends
    spent = np.zeros(len(starts), np.int64)
    for bit in range(top, -1, -1):
        small = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS
        yield from _compared(keys, a0[small], a1[small], b0[small], b1[small], distance)
        a0, a1, b0, b1, spent = (x[~small] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            return
        before = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (before[a1] - before[a0]), b1 - (before[b1] - before[b0])
        other = a0 != b0
        a0, a1, b0, b1, spent = (
            np.concatenate(x)
            for x in (
                (a0, am, a0, am[other]),
                (am, a1, am, a1[other]),
                (b0, bm, bm, b0[other]),
                (bm, b1, b1, bm[other]),
                (spent, spent, spent + 1, spent[other] + 1),
            )
        )
        kept = (spent <= distance) & (a0 < a1) & (b0 < b1)
        a0, a1, b0, b1, spent = (x[kept] for x in (a0, a1, b0, b1, spent))
    yield from _compared(keys, a0, a1, b0, b1, distance)


def _compared(keys, a0, a1, b0, b1, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = (a1 - a0) * (b1 - b0)
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(0, sizes.sum(), _COMPARED_AT_ONCE), "left")
    for lo, hi in zip(cuts, [*cuts[1:], len(sizes)]):
        n = sizes[lo:hi]
        node = np.repeat(np.arange(lo, hi), n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        i, j = a0[node] + at // (b1 - b0)[node], b0[node] + at % (b1 - b0)[node]
        close = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= distance)
        yield i[close], j[close]


def _joined(top: int, distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join sorted rows (block, part, key, node) block by block; return a spanning forest of the links."""

    def borders(block: np.ndarray, part: np.ndarray) -> np.ndarray:
        return np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0)) + 1

    def links(block: np.ndarray, part: np.ndarray, keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        edge = borders(block, part)
        starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [len(block)]])
        many = ends - starts > 1
        found = list(trie_pairs(keys.view(np.uint64), starts[many], ends[many], top, distance))
        i, j = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in found)]) for k in (0, 1))
        root = local_roots(len(nodes), i, j)
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            held = [np.concatenate([h, batch.column(k).to_numpy(zero_copy_only=False)]) for k, h in enumerate(held)]
            if len(held[0]) >= BLOCK_ROWS and len(edge := borders(*held[:2])):
                yield links(*(h[: edge[-1]] for h in held))
                held = [h[edge[-1] :] for h in held]
        if len(held[0]):
            yield links(*held)

    return run


def fingerprint_links(prints: DataFrame, distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has ``fingerprint`` (distinct) and ``node``. Two such fingerprints agree in at
    least one of ``distance`` + 1 bit fields, so the trie is built once with each field at its
    top, and only the subtrees below one value of that field are joined.
    """
    fields = distance + 1
    width = 64 // fields
    turns = [F.struct(F.lit(k).alias("turn"), _rotated("fingerprint", k * width).alias("key")) for k in range(fields)]
    rows = (
        prints.select("node", F.explode(F.array(*turns)).alias("t"))
        .select("t.turn", F.shiftrightunsigned("t.key", 64 - width).alias("head"), "t.key", "node")
        .transform(lambda x: spread_blocks(x, ["turn", "head"], "key", block_rows))
    )
    block = F.col("head") * fields + F.col("turn")
    part = F.shiftleft(F.col("part_a").cast("long"), 32) + F.col("part_b")
    return (
        rows.select(block.alias("block"), part.alias("part"), "key", "node")
        .repartition("block", "part")
        .sortWithinPartitions("block", "part", "key")
        .mapInArrow(_joined(63 - width, distance), "a long, b long")
    )


def _rotated(col: str, by: int) -> Column:
    return F.shiftleft(col, by).bitwiseOR(F.shiftrightunsigned(col, 64 - by)) if by else F.col(col)


def near_duplicate_groups(docs: DataFrame, shingle_words: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are joined by chains of links.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of the group. Ids are integers. Null and empty texts share
    fingerprint 0 and so form a group; a row with a null id joins its group but never names it.
    Copies are folded into one fingerprint before the join, whatever their number.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(distinct.where("node is not null"), distance))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint").select("doc_id", hexed.alias("fingerprint"), "component_id")
