"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protocol buffer. Its normaliser, white-space marker, piece scores and byte
fallback are rebuilt as a pipeline of the tokenizers library, which encodes batches on as many
threads as a task has cores (``spark.task.cpus``). Every distinct word is checked against the
sentencepiece library when it is first met.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from meteolake.llm.words import WordEncoder, one_thread_per_core, text_groups

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: Distinct words whose ids a task keeps.
REMEMBERED = 100_000
#: A word with the spaces before it; spaces at the end of a text belong to its last word.
_WORD = re.compile(rb" +[^ ]+(?: +\Z)?| +\Z")


def _fields(raw: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = raw[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(raw):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, raw[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, raw: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(raw):
            inner = dict(_fields(value)) if number in (1, 2, 3) else {}
            if number == 1:
                score = struct.unpack("<f", inner[2])[0] if 2 in inner else 0.0
                model.pieces.append((inner.get(1, b"").decode(), score, inner.get(3, NORMAL)))
            elif number == 2:
                model.kind, model.byte_fallback = inner.get(3, UNIGRAM), bool(inner.get(35, 0))
            elif number == 3:
                model.charsmap = inner.get(2, b"")
                model.dummy_prefix, model.trim_spaces = bool(inner.get(3, 1)), bool(inner.get(4, 1))
        return model

    def separable(self) -> bool:
        """Whether no piece runs on into the next word, so that each word has ids of its own."""
        return self.dummy_prefix and not any(re.search(f"[^{MARK}]{MARK}", p) for p, _, _ in self.pieces)

    def texts(self) -> list[bytes]:
        """What each id stands for in a decoded text."""
        return [
            bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARK, " ").encode()
            for piece, _, kind in self.pieces
        ]

    def tokenizer(self) -> Tokenizer:
        """The same model as a pipeline of the tokenizers library."""
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            ids = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            usable = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
            merges = [
                (-score, ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:])
                for piece, score in usable.items()
                for k in range(1, len(piece))
                if piece[:k] in usable and piece[k:] in usable
            ]
            model = models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"model type {self.kind} has no counterpart in the tokenizers library")
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trim_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARK))
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.separable():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+$"), "isolated")
        tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if self.dummy_prefix else [])]
        )
        return tokenizer


class PieceCodec:
    """Encode and decode texts with the rebuilt pipeline, each part of which is built when first needed.

    What it encodes is compared with the sentencepiece library, word by word for models whose
    words have ids of their own, else text by text; where the two differ, ids are corrected
    and ``differing`` counts them.
    """

    def __init__(self, raw: bytes):
        self.raw, self.model = raw, (model := PieceModel.parse(raw))
        self.words = WordEncoder(self._checked, REMEMBERED) if model.separable() else None
        self.differing = 0
        # The last entry stands for ids that the model doesn't have.
        self.texts, self.dummy_prefix = pa.array([*model.texts(), b""], pa.binary()), model.dummy_prefix

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return self.model.tokenizer()

    @cached_property
    def reference(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.raw)

    def _checked(self, texts: list[str]) -> list[list[int]]:
        # A word begins with the space before it, which the encoders add to any text themselves.
        texts = [t[1:] for t in texts] if self.words else texts
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        for k, right in enumerate(self.reference.encode(texts, num_threads=1)):
            if ids[k] != right:
                ids[k], self.differing = right, self.differing + 1
        return ids

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if not self.words:
            return pa.array(self._checked([t.decode() for t in texts]), pa.list_(pa.int32()))
        mark = MARK.encode()
        ids, n = self.words([_WORD.findall(b" " + t.replace(mark, b" ")) for t in texts])
        return pa.ListArray.from_arrays(pa.array([0, *n.cumsum()], pa.int32()), pa.array(ids.astype("int32")))

    def decode(self, ids: pa.ListArray) -> list[str | None]:
        """The text of each list of ids; ids that the model doesn't have add nothing.

        The pieces are joined as bytes. Where that gives no valid text, as single byte pieces
        may, the tokenizers library decodes the list.
        """
        flat = ids.flatten().fill_null(-1).to_numpy()
        unknown = len(self.texts) - 1
        parts = self.texts.take(pa.array(np.where((flat < 0) | (flat > unknown), unknown, flat)))
        joined, starts = parts.buffers()[2], np.frombuffer(parts.buffers()[1], np.int32)
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_numpy()])
        found = []
        for row, (start, end) in enumerate(zip(starts[ends[:-1]], starts[ends[1:]])):
            raw = joined[start:end].to_pybytes() if end > start else b""
            try:
                found.append(raw[self.dummy_prefix and raw[:1] == b" " :].decode() if ids[row].is_valid else None)
            except UnicodeDecodeError:
                known = [i for i in ids[row].as_py() if i is not None and 0 <= i < unknown]
                found.append(self.tokenizer.decode(known))
        return found


@lru_cache(maxsize=1)
def _codec(raw: bytes) -> PieceCodec:
    """One codec for each task, with the words that it has met."""
    one_thread_per_core()
    return PieceCodec(raw)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(text: Column | str, model_file: str) -> Column:
    """The piece ids of a text as an array<int>; null and empty texts have none.

    The driver reads ``model_file``; executors need no copy. No begin, end or other special ids
    are added, and nothing is cut off.
    """
    raw = _read(model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for some in text_groups(texts):  # a batch's ids take more memory than its texts
                yield _codec(raw).encode(some)
        _codec.cache_clear()  # the worker goes on to other work

    return encode(text)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """The text of an array of piece ids; null for null.

    Text comes back as it was, save that the white-space marker itself becomes a space and that
    what the model's normaliser changed stays changed.
    """
    raw = _read(model_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            for start in range(0, len(arrays), 256):
                yield pa.array(_codec(raw).decode(arrays[start : start + 256]), pa.string())
        _codec.cache_clear()

    return decode(ids)
