"""Word lists of whole texts, cut piecewise so that one huge text needs little memory."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def raw_texts(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is an empty one."""
    for value in texts.cast(pa.binary()):
        yield value.as_py() or b""


def word_lists(raw: bytes, piece: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The ASCII-space separated words of ``raw``, about ``piece`` bytes of text at a time."""
    start = 0
    while len(raw) - start > piece:
        cut = _SPACE.search(raw, start + piece)
        if cut is None:
            break
        yield raw[start : cut.start()].split()
        start = cut.end()
    yield raw[start:].split()


def batches(rows: Iterable, size: int) -> Iterator[list]:
    """``rows`` in lists of at most ``size``."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield held
            held = []
    if held:
        yield held


def text_groups(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The batch's texts in order, in lists of about ``size`` bytes."""
    held, total = [], 0
    for raw in raw_texts(texts):
        held.append(raw)
        total += len(raw)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def one_thread_per_core() -> None:
    """Let the tokenizers library use as many threads as the task has cores, not all of the machine.

    Takes effect before the library's first batch in a process.
    """
    context = TaskContext.get()
    os.environ.setdefault("RAYON_NUM_THREADS", str(context.cpus() if context else 1))


class WordEncoder:
    """Token ids of many texts, each distinct word encoded once.

    ``encode`` turns a list of words into a list of their ids. It must give a text the ids of its
    words in order. The first ``remembered`` distinct words are kept for later calls, which covers
    the frequent ones; rarer ones are encoded again.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remembered: int = 300_000):
        self.encode, self.remembered = encode, remembered
        self.place: dict[bytes, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __call__(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, and how many each text has."""
        place = self.place
        new = [w for w in dict.fromkeys(chain.from_iterable(texts)) if w not in place]
        found = self.encode([w.decode() for w in new])
        place.update(zip(new, range(len(place), len(place) + len(new))))
        size = np.concatenate([self.size, np.fromiter(map(len, found), np.int64, len(new))])
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        word = np.fromiter(map(place.__getitem__, chain.from_iterable(texts)), np.int64)
        n = size[word]
        ends = np.concatenate([[0], np.cumsum(n)])
        flat = ids[np.repeat((np.cumsum(size) - size)[word] - ends[:-1], n) + np.arange(ends[-1])]
        kept = min(len(place), max(self.remembered, len(self.size)))
        for w in new[kept - len(self.size) :]:
            del place[w]
        self.size, self.ids = size[:kept], ids[: size[:kept].sum()]
        return flat, np.diff(ends[np.cumsum([0, *map(len, texts)])])
