"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of whole documents one after the other, in blocks of 1,024 ids. Each block
stores its smallest id and, for every id, the difference from it in as many bits as most ids
need. The few that need more are listed with their places. The footer lists where each block
starts and where each document ends, so any range is read without the rest.

Layout, little-endian: blocks, each ``minimum u32, ids u16, exceptions u16, width u8``, packed
differences, exception places u16, exception differences u32; then block starts u64, document
ends u64, document ids i64, null marks of the ids u8; then ``blocks u64, documents u64, magic``.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteolake.llm.words import one_thread_per_core

MAGIC = b"TOKBLK01"
BLOCK = 1024
#: The width is chosen so that this share of a block's differences fits.
FITTING = 0.97
_HEAD = struct.Struct("<IHHB")
_TAIL = struct.Struct("<QQ8s")
_READ_IDS = 1 << 20


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of some ids; all but the last are full."""
    if not len(ids):
        return []
    table = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    low = table.min(axis=1)
    rest = table - low[:, None]
    typical = np.partition(rest, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(int)
    blocks: list[bytes] = [b""] * len(table)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[rows].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=int(width), bitorder="little")
        packed = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
        for row, payload in zip(rows, packed):
            n = min(BLOCK, len(ids) - row * BLOCK)
            large = np.flatnonzero(rest[row, :n] >> np.uint32(width)) if width < 32 else np.zeros(0, int)
            head = _HEAD.pack(int(low[row]), n, len(large), int(width))
            blocks[row] = head + payload.tobytes() + large.astype("<u2").tobytes() + rest[row, large].astype("<u4").tobytes()
    return blocks


def decode_block(raw: bytes, at: int = 0) -> np.ndarray:
    """The ids of the block that starts at a byte."""
    low, n, exceptions, width = _HEAD.unpack_from(raw, at)
    at += _HEAD.size
    bits = np.unpackbits(np.frombuffer(raw, np.uint8, BLOCK * width // 8, at), bitorder="little").reshape(BLOCK, width)
    ids = (bits[:n] @ (1 << np.arange(width, dtype=np.int64))).astype(np.uint32)
    at += BLOCK * width // 8
    places = np.frombuffer(raw, "<u2", exceptions, at)
    ids[places] = np.frombuffer(raw, "<u4", exceptions, at + 2 * exceptions)
    return ids + np.uint32(low)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri) if ":" in uri else f"file://{uri}")


class TokenFileWriter:
    """Writes one file; it appears under its name only when it is complete."""

    def __init__(self, uri: str):
        self.store, self.path = _store(uri)
        self.part = f"{self.path}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.part)
        self.starts: list[int] = []
        self.ends: list[np.ndarray] = []
        self.names: list[int | None] = []
        self.waiting = np.zeros(0, np.uint32)
        self.total = 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Append documents: all their ids in order, and how many each has."""
        self.names += doc_ids
        self.ends.append(self.total + np.cumsum(sizes))
        self.total += len(ids)
        ids = np.concatenate([self.waiting, ids])
        full = len(ids) // BLOCK * BLOCK
        self._write(ids[:full])
        self.waiting = ids[full:]

    def _write(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids):
            self.starts.append(self.out.tell())
            self.out.write(block)

    def close(self) -> None:
        self._write(self.waiting)
        self.out.write(np.array(self.starts, "<u8").tobytes())
        self.out.write(np.concatenate([np.zeros(0), *self.ends]).astype("<u8").tobytes())
        self.out.write(np.array([n or 0 for n in self.names], "<i8").tobytes())
        self.out.write(np.array([n is None for n in self.names], np.uint8).tobytes())
        self.out.write(_TAIL.pack(len(self.starts), len(self.names), MAGIC))
        self.out.close()
        self.store.move(self.part, self.path)


class TokenFile:
    """Reads a file's documents, or any range of its ids."""

    def __init__(self, uri: str):
        store, path = _store(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        blocks, docs, magic = _TAIL.unpack(self.file.read_at(_TAIL.size, size - _TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        index = 8 * blocks + 17 * docs
        self.data_end = size - _TAIL.size - index
        raw = self.file.read_at(index, self.data_end)
        self.starts = np.append(np.frombuffer(raw, "<u8", blocks), np.uint64(self.data_end)).astype(np.int64)
        self.ends = np.frombuffer(raw, "<u8", docs, 8 * blocks).astype(np.int64)
        names, missing = np.frombuffer(raw, "<i8", docs, 8 * blocks + 8 * docs), np.frombuffer(raw, np.uint8, docs, 8 * blocks + 16 * docs)
        self.doc_ids = [None if m else int(n) for n, m in zip(names, missing)]

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids from one place to another, read from their blocks alone."""
        if begin >= end:
            return np.zeros(0, np.uint32)
        first, last = begin // BLOCK, (end - 1) // BLOCK + 1
        at = self.starts[first]
        raw = self.file.read_at(int(self.starts[last] - at), int(at))
        found = np.concatenate([decode_block(raw, int(s - at)) for s in self.starts[first:last]])
        return found[begin - first * BLOCK : end - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its start in the file and its token ids, in order."""
        starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        k = 0
        while k < len(self.ends):
            stop = max(k + 1, int(np.searchsorted(self.ends, starts[k] + _READ_IDS, "right")))
            ids = self.ids(int(starts[k]), int(self.ends[stop - 1]))
            for i in range(k, stop):
                yield self.doc_ids[i], int(starts[i]), ids[starts[i] - starts[k] : self.ends[i] - starts[k]]
            k = stop


Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
Whole = Callable[[list[str]], list[list[int]]]


@lru_cache(maxsize=1)
def _encoder(model: str, by_word: bool) -> Encoder:
    """One encoder for each Python worker: all ids of some texts in order, and how many each text has."""
    one_thread_per_core()
    tokenizer = Tokenizer.from_str(model)
    whole = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return WordEncoder(whole) if by_word else lambda texts: _flat(whole(texts.to_pylist()))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.uint32), np.fromiter(map(len, lists), np.int64, len(lists))


class WordEncoder:
    """Encodes every distinct word of some texts once and remembers the first ones for later texts.

    Words are encoded in groups, which is quicker than one by one, with a bar between two words to
    part their ids by. Words that hold a bar themselves are encoded alone, and so are all words if the
    vocabulary has no single id for it.
    """

    def __init__(self, whole: Whole, remembered: int = 300_000, group: int = 100):
        self.whole, self.remembered, self.group = whole, remembered, group
        self.bar = whole(["|"])[0]
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        barred = pc.match_substring(coded.dictionary, "|").to_numpy(zero_copy_only=False) | (len(self.bar) != 1)
        joined, alone = np.flatnonzero((place < 0) & ~barred), np.flatnonzero((place < 0) & barred)
        new = coded.dictionary.take(pa.array(np.concatenate([joined, alone])))
        place[joined] = len(self.sizes) + np.arange(len(joined))
        place[alone] = len(self.sizes) + len(joined) + np.arange(len(alone))

        words = new.to_pylist()
        grouped, lengths = self._grouped(words[: len(joined)])
        single, more = _flat(self.whole(words[len(joined) :]))
        ids, sizes = np.concatenate([self.ids, grouped, single]), np.concatenate([self.sizes, lengths, more])
        kept = min(len(sizes), max(self.remembered, len(self.sizes)))
        self.words = pa.concat_arrays([self.words, new])[:kept]
        self.sizes, self.ids = sizes[:kept], ids[: sizes[:kept].sum()]

        word = place[coded.indices.to_numpy()]
        n = sizes[word]
        stops = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat((np.cumsum(sizes) - sizes)[word] - stops[:-1], n) + np.arange(stops[-1])
        return ids[at], np.diff(stops[np.concatenate([[0], np.cumsum(pc.list_value_length(split))])])

    def _grouped(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not words:
            return _flat([])
        ids, _ = _flat(self.whole([" | ".join(words[i : i + self.group]) + " |" for i in range(0, len(words), self.group)]))
        bars = ids == self.bar[0]
        return ids[~bars], np.diff(np.flatnonzero(bars), prepend=-1) - 1


def _groups(texts: pa.Array, size: int = 1 << 23) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``size`` bytes."""
    group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> list[dict]:
    """Write the token ids of whole documents in ascending ``doc_id`` order; returns the files in order.

    ``docs`` has ``doc_id`` (an integer; null sorts first) and ``text`` (null counts as empty); each
    document's ids end with ``end_id``. ``folder`` must be storage that all executors share. One
    task writes one file, under a name of its own until it is complete, so a task that is lost and
    run again leaves a whole file. Set ``by_word`` for a tokenizer that drops white space and
    never joins what it parted: each distinct word is then encoded once. The driver reads
    ``tokenizer_file``. Each file is described by ``path``, ``docs``, ``tokens`` and ``start``, the
    number of ids in all files before it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model, by_word)
        part = TaskContext.get().partitionId()
        path, out = f"{folder}/{part:06d}.tokens", None
        for batch in batches:
            out = out or TokenFileWriter(path)
            names = iter(batch.column(0).to_pylist())
            for some in _groups(batch.column(1).fill_null("")):
                ids, sizes = encode(some)
                ends = np.cumsum(sizes)
                out.add([next(names) for _ in some], np.insert(ids, ends, np.uint32(end_id)), sizes + 1)
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "docs": len(out.names), "tokens": out.total}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "part long, path string, docs long, tokens long").toArrow().sort_by("part").to_pylist()
    start = 0
    for file in files:
        file["start"], start = start, start + file["tokens"]
    return files


def read_token_files(spark, files: list[dict]) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before; the checksum is over the document's ids as
    little-endian 32-bit integers.
    """
    kinds = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = [
                    (name, file["start"] + at, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for name, at, ids in TokenFile(file["path"]).documents()
                ]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [k.split()[0] for k in kinds.split(", ")])

    listed = spark.createDataFrame([(f["path"], f["start"]) for f in files], "path string, start long")
    return listed.repartition(max(1, len(files)), "path").mapInArrow(read, kinds)
