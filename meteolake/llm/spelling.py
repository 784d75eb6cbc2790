"""Spelling variants: which rare words are one slip away from a much more frequent one.

An inserted, deleted or replaced letter changes a word's letter counts by one surplus, one deficit
or one of each. Words are therefore arranged in a trie by how often they have each group of
letters, one group a level. A search walks pairs of nodes down together, depth first, and leaves a
pair as soon as it has spent its surplus or its deficit twice. The words of the leaves that remain
are compared letter by letter.

One slip also leaves the first or the second half of a word alone. Words of about the same length that
begin or end alike are therefore searched together, and any task can take such a group.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import spread_blocks
from meteolake.llm.words import PIECE_BYTES, text_groups
from meteolake.session import checkpoint_root

#: Runs of the letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
_LETTERS = re.compile(rb"(?:[A-Za-z]+|\xC3[\x80-\xBF])+")
#: Letter groups in the order of the trie's levels; all other letters are one more group.
GROUPS = tuple("entaiohrsulcdfgbmzwyqxvpk")
#: Words of one group that a task searches at once; larger groups are split.
BLOCK_ROWS = 100_000
_GROUP = ["end", "length", "key", "part_a", "part_b"]
_PAIRS_AT_ONCE = 1 << 16
_LETTERS_AT_ONCE = 1 << 20


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all texts.

    Words are the longest runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null texts have none. Each task adds up what it reads before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_groups(batch.column(0), 16 * PIECE_BYTES):
                found: Counter[bytes] = Counter()
                for raw in texts:
                    found.update(_LETTERS.findall(raw.lower()))
                words = pa.array(list(found), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_pairs(start: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows with the same ``start`` whose ``counts`` differ by at most one surplus and one deficit.

    Each start is the root of a trie with one level for each column of ``counts``.
    """
    width = int(counts.max(initial=0)) + 2
    node, levels = start, []
    for column in counts.T:
        keys, node = np.unique(node * width + column, return_inverse=True)
        levels.append((keys, np.bincount(node)))
    order, ends = np.argsort(node, kind="stable"), np.cumsum(np.bincount(node))
    starts = np.concatenate([[0], ends[:-1]])

    roots, rows = np.unique(start, return_counts=True)
    roots = roots[rows > 1]
    waiting = [(0, roots, roots, np.zeros(len(roots), np.int8), np.zeros(len(roots), np.int8))]
    while waiting:
        level, a, b, surplus, deficit = waiting.pop()
        if len(a) > _PAIRS_AT_ONCE:
            middle = len(a) // 2
            waiting += [(level, *(x[part] for x in (a, b, surplus, deficit))) for part in (slice(middle, None), slice(middle))]
            continue
        if level == len(levels):
            for x, y in _products(starts[a], ends[a], starts[b], ends[b]):
                once = x < y
                yield order[x[once]], order[y[once]]
            continue
        keys, rows = levels[level]
        low, high = np.searchsorted(keys, a * width), np.searchsorted(keys, (a + 1) * width)
        pair = np.repeat(np.arange(len(a)), high - low)
        child = low[pair] + np.arange(len(pair)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        same = b[pair] * width + keys[child] - a[pair] * width
        below = []
        for step in (-1, 0, 1):
            more, less = surplus[pair] + (step == 1), deficit[pair] + (step == -1)
            other = np.minimum(np.searchsorted(keys, same + step), len(keys) - 1)
            # A pair of different nodes is walked in one order only; one row makes no pair with itself.
            going = (keys[other] == same + step) & (child + (rows[child] == 1) <= other) & (more <= 1) & (less <= 1)
            below.append([x[going] for x in (child, other, more, less)])
        waiting.append((level + 1, *map(np.concatenate, zip(*below))))


def _products(a0, a1, b0, b1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every place of a0:a1 with every place of b0:b1, range by range, so many pairs at once."""
    sizes = (a1 - a0) * (b1 - b0)
    batch = np.cumsum(sizes) // _PAIRS_AT_ONCE
    for some in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(batch)) + 1):
        n = sizes[some]
        k = np.repeat(some, n)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield a0[k] + at // (b1 - b0)[k], b0[k] + at % (b1 - b0)[k]


def one_slip(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one inserted, deleted or replaced letter.

    ``letters`` holds the letters of all words, one number each; no word occurs twice.
    """
    longer = np.maximum(sizes[i], sizes[j])
    result = np.zeros(len(i), bool)
    order = np.argsort(longer, kind="stable")
    order = order[np.abs(sizes[i] - sizes[j])[order] <= 1]
    while len(order):
        some = order[: max(1, _LETTERS_AT_ONCE // int(longer[order[0]]))]
        some = some[longer[some] <= 2 * longer[order[0]]]
        order = order[len(some) :]
        a, b, at = i[some, None], j[some, None], np.arange(longer[some[-1]])
        inside = at < np.minimum(sizes[a], sizes[b])
        last = len(letters) - 1
        ahead = inside & (letters[np.minimum(starts[a] + at, last)] == letters[np.minimum(starts[b] + at, last)])
        back = inside & (letters[np.maximum((starts + sizes)[a] - 1 - at, 0)] == letters[np.maximum((starts + sizes)[b] - 1 - at, 0)])
        alike = sum(np.logical_and.accumulate(x, axis=1).sum(axis=1) for x in (ahead, back))
        result[some] = alike >= longer[some] - 1
    return result


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words among rows (*_GROUP, slice, word, n), sorted by group."""

    def near(rows: pa.Table) -> pa.RecordBatch:
        words = rows["word"].to_pylist()
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        starts = np.cumsum(sizes) - sizes
        group = np.full(256, len(GROUPS))
        group[[ord(g) for g in GROUPS]] = np.arange(len(GROUPS))
        place = np.repeat(np.arange(len(words)), sizes) * (len(GROUPS) + 1) + group[letters]
        counts = np.bincount(place, minlength=len(words) * (len(GROUPS) + 1)).reshape(len(words), -1)
        slices, split = rows["slice"].to_numpy(), rows["part_a"].to_numpy() != rows["part_b"].to_numpy()
        length, at_end = rows["length"].to_numpy(), rows["end"].to_numpy()
        pairs = [(np.zeros(0, np.int64),) * 2]
        for i, j in trie_pairs(np.cumsum(np.concatenate([[0], _borders(rows)])), counts):
            # Two words belong to the group of the shorter one's length. The slices of a split group
            # are compared within themselves in a part of their own.
            here = (np.minimum(sizes[i], sizes[j]) == length[i]) & (~split[i] | (slices[i] != slices[j]))
            i, j = i[here], j[here]
            i, j = (x[one_slip(letters, starts, sizes, i, j)] for x in (i, j))
            # Words that also begin alike are found by their beginnings.
            new = [not e or words[x][: m // 2] != words[y][: m // 2] for e, m, x, y in zip(at_end[i], length[i], i, j)]
            pairs.append((i[new], j[new]))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        a, b = np.concatenate([i, j]), np.concatenate([j, i])
        word, n = (rows[c].combine_chunks() for c in ("word", "n"))
        return pa.RecordBatch.from_arrays([word.take(a), word.take(b), n.take(b)], ["word", "near", "near_n"])

    held = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        if len(held) >= BLOCK_ROWS and len(edge := np.flatnonzero(_borders(held))):
            yield near(held[: edge[-1] + 1])
            held = held[edge[-1] + 1 :]
    if held:
        yield near(held)


def _borders(rows: pa.Table) -> np.ndarray:
    """For each row but the first, whether it begins another group or part."""
    border = np.zeros(len(rows) - 1, bool)
    for name in _GROUP:
        values = rows[name].to_numpy()
        border |= values[1:] != values[:-1]
    return border


def near_words(words: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of words one slip apart, with ``near_n``.

    ``words`` has ``word``, distinct and of letters up to U+00FF, and ``n``. A word is in four groups:
    those of words as long or one longer, and as long or one shorter, that share half the shorter length
    with it, at the beginning or at the end.
    """
    halves = []
    for length in (F.length("word"), F.length("word") - 1):
        half = F.floor(length / 2).cast("int")
        for end, part in enumerate((F.left("word", half), F.right("word", half))):
            halves.append(F.struct(F.lit(end).alias("end"), length.alias("length"), F.xxhash64(part).alias("key")))
    rows = words.select("word", "n", F.explode(F.array(*halves)).alias("e")).select("e.*", "word", "n")
    split = spread_blocks(rows, ["end", "length", "key"], "word", block_rows).select(*_GROUP, "slice", "word", "n")
    return split.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(_search, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, min_length: int = 7, min_n: int = 2, times: int = 10) -> DataFrame:
    """The usual form of every word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has ``word`` and ``n``, as ``count_words`` gives them; those shorter than ``min_length``
    or with fewer than ``min_n`` occurrences are left out. ``n_near`` counts the other words that are
    one inserted, deleted or replaced letter away. A word's form is the most frequent of them, of equally
    frequent ones the first by code points, if it is at least ``times`` as frequent as the word; else
    null. ``root`` is the last form that a chain of forms leads to, or the word itself.
    """
    checkpoint_root(words.sparkSession)
    words = words.where((F.length("word") >= min_length) & (F.col("n") >= min_n)).select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus")).alias("form_n"),
    ).checkpoint()

    # Each round doubles the part of a chain that is known; a form is so much more frequent that chains are short.
    roots, going = forms.where("form is not null").select("word", F.col("form").alias("root")), True
    while going:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        going = not roots.where("moved").isEmpty()
        roots = roots.select("word", "root")
    found = forms.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
