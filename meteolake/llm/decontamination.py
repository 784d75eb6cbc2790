"""Find benchmark passages in documents by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words. A window can only occur where its
rarest shingle occurs, so each window is looked up by that one shingle (its prefix in order of
rarity), placed by the shingle's position in the window, dropped if it would overhang the
document, and then compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.words import raw_texts, word_lists
from meteolake.session import checkpoint_root

#: Words of benchmark text that one pass over the documents looks for; more text takes more passes.
INDEX_WORDS = 1_000_000
#: Words of a shingle.
SHINGLE = 3
#: ASCII letters and digits and everything beyond ASCII belong to words; A-Z count as a-z.
_FOLD = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
FOUND = "n_words long, spans array<long>, items array<string>"


def _word_ids(raw: bytes, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The text's words as numbers; 0 for words that no benchmark item has."""
    lists = word_lists(raw.translate(_FOLD))
    return np.concatenate([np.fromiter((vocabulary.get(w, 0) for w in words), np.int64, len(words)) for words in lists])


def _shingles(ids: np.ndarray, width: int, base: int) -> np.ndarray:
    """One number for each shingle of ``width`` word numbers; -1 where a word is 0.

    Equal shingles have equal numbers. Others may share one in a huge vocabulary, which only
    costs a comparison more.
    """
    n = max(0, len(ids) - width + 1)
    code, known = np.zeros(n, np.int64), np.ones(n, bool)
    for k in range(width):
        code, known = code * base + ids[k : k + n], known & (ids[k : k + n] > 0)
    return np.where(known, code & np.iinfo(np.int64).max, -1)


@dataclass
class PassageIndex:
    """The windows of a bounded set of benchmark items, grouped by length."""

    items: list[str | None]
    vocabulary: dict[bytes, int]
    #: window length -> (word numbers, one row a window; the item of each row)
    windows: dict[int, tuple[np.ndarray, np.ndarray]]
    #: window length -> (sorted prefix shingles, their windows, their places in them)
    prefixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: list[tuple[str | None, bytes]], size: int) -> PassageIndex:
        vocabulary: dict[bytes, int] = {}
        by_length: dict[int, list] = {}
        for item, (_, raw) in enumerate(rows):
            words = [w for words in word_lists(raw.translate(_FOLD)) for w in words]
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
            length = min(size, len(ids))
            for at in range(len(ids) - length + 1 if ids else 0):
                by_length.setdefault(length, []).append((*ids[at : at + length], item))
        windows = {n: np.unique(np.array(w, np.int64), axis=0) for n, w in by_length.items()}
        return cls([r[0] for r in rows], vocabulary, {n: (w[:, :-1], w[:, -1]) for n, w in windows.items()})

    def codes(self, ids: np.ndarray, length: int) -> np.ndarray:
        """The shingles from which windows of ``length`` words are looked up."""
        return _shingles(ids, min(SHINGLE, length), len(self.vocabulary) + 1)

    def shingles(self) -> np.ndarray:
        """All shingles of all windows, ascending."""
        codes = [self.codes(row, length) for length, (words, _) in self.windows.items() for row in words]
        return np.unique(np.concatenate([np.zeros(0, np.int64), *codes]))

    def order(self, shingles: np.ndarray, seen: np.ndarray) -> None:
        """Choose the prefix of every window: its rarest shingle, ``seen`` so often in all documents."""
        for length, (words, _) in self.windows.items():
            codes = np.stack([self.codes(row, length) for row in words])
            place = seen[np.searchsorted(shingles, codes)].argmin(axis=1)
            prefix = codes[np.arange(len(codes)), place]
            rank = np.argsort(prefix, kind="stable")
            self.prefixes[length] = prefix[rank], rank, place[rank]

    def find(self, ids: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurring window, and the items that have such windows."""
        depth, items = np.zeros(len(ids) + 1, np.int64), set()
        for length, (prefix, window, place) in self.prefixes.items():
            words, owner = self.windows[length]
            codes = self.codes(ids, length)
            at = np.flatnonzero(codes >= 0)
            lo, hi = np.searchsorted(prefix, codes[at], "left"), np.searchsorted(prefix, codes[at], "right")
            n = hi - lo
            row = np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = np.repeat(at, n) - place[row]
            fits = (start >= 0) & (start + length <= len(ids))
            row, start = row[fits], start[fits]
            same = (ids[start[:, None] + np.arange(length)] == words[window[row]]).all(axis=1)
            np.add.at(depth, start[same], 1)
            np.add.at(depth, start[same] + length, -1)
            items |= set(owner[window[row[same]]].tolist())
        return np.cumsum(depth[:-1]) > 0, items


def _indexes(docs: DataFrame, text: Column, items: DataFrame, size: int, index_words: int) -> Iterator:
    """A broadcast index for each bounded share of the items, its windows ordered by rarity in ``docs``."""
    context = docs.sparkSession.sparkContext
    words = F.coalesce(F.octet_length("text"), F.lit(0)) / 2 + 1  # no text has more
    shares = math.ceil((items.agg(F.sum(words)).first()[0] or 0) / index_words)
    for k in range(shares):
        share = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == k)
        index = PassageIndex.build([(r[0], (r[1] or "").encode()) for r in share.select("item_id", "text").toLocalIterator()], size)
        shingles = index.shingles()
        counts = docs.select(text).mapInArrow(_counter(context.broadcast((index, shingles))), "shingle long, n long")
        seen = np.zeros(len(shingles), np.int64)
        for at, n in counts.groupBy("shingle").agg(F.sum("n")).toLocalIterator():
            seen[at] = n
        index.order(shingles, seen)
        yield context.broadcast(index)


def _counter(shared):
    """Count in a task's documents how often each shingle of the index occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, shingles = shared.value
        widths = {min(SHINGLE, n) for n in index.windows}
        ends = np.append(shingles, -1)
        seen = np.zeros(len(ends), np.int64)
        for batch in batches:
            for raw in raw_texts(batch.column(0)):
                ids = _word_ids(raw, index.vocabulary)
                for width in widths:
                    codes = index.codes(ids, width)
                    codes = codes[codes >= 0]
                    at = np.searchsorted(shingles, codes)
                    at = at[ends[at] == codes]
                    np.add.at(seen, at, 1)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["shingle", "n"])

    return count


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", index_words: int = INDEX_WORDS) -> DataFrame:
    """Add ``found`` to every row of ``docs``: its word count, the hit words and the items found.

    ``items`` has ``item_id`` and ``text``. Windows are ``window`` consecutive words of an item; an
    item of fewer words is one window, an item without words none. ``found.spans`` lists the first
    word and the end of each run of hit words, ``found.items`` the ids, as strings in order.
    Null texts have no words; repeated items count once; a null id is never listed. Every word of
    every document is searched, and all other columns stay as they are, save an earlier ``found``.
    Items beyond ``index_words`` words are searched in further passes, each checkpointed.
    """
    texts = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("found", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    passes = 0
    for shared in _indexes(docs, texts, items, window, index_words):
        if passes:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()
        docs, passes = docs.withColumn("found", _search(shared)(texts, "found")), passes + 1
    if not passes:
        empty = _search(docs.sparkSession.sparkContext.broadcast(PassageIndex([], {}, {})))
        docs = docs.withColumn("found", empty(texts, "found"))
    return docs


def _search(shared):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index: PassageIndex = shared.value
        for texts, before in batches:
            out = []
            for raw, old in zip(raw_texts(texts), before):
                ids = _word_ids(raw, index.vocabulary)
                hit, items = index.find(ids)
                names = {index.items[i] for i in items} - {None}
                if old.is_valid:
                    names |= set(old["items"].as_py())
                    for a, b in _runs(old["spans"].as_py()):
                        hit[a:b] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
                out.append({"n_words": len(ids), "spans": edges.tolist(), "items": sorted(names)})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))

    return search


def _runs(spans: list[int]) -> Iterator[tuple[int, int]]:
    return zip(spans[::2], spans[1::2])


def hit_words(found: str = "found") -> Column:
    """The number of hit words of a ``found`` column."""
    ends = F.transform(F.col(f"{found}.spans"), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(ends, F.lit(0).cast("long"), lambda total, x: total + x)
