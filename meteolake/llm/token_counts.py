"""Token counts of whole texts, huge ones encoded in overlapping chunks.

Two chunks that overlap are cut differently near their ends only. Where both have a token that
begins with the space before the same word, the encodings agree from there on, because no piece
of the model runs on into a next word. The counts are spliced at such a place. If an overlap has
none, it is widened, at last to the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.llm.words import text_groups

CHUNK = 50_000
OVERLAP = 1_000


class ChunkCounter:
    """Counts the tokens of UTF-8 texts; ``chunk`` and ``overlap`` are in bytes."""

    def __init__(self, raw: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.separable = not any(re.search("[^▁]▁", p) for p in pieces)

    def count(self, texts: list[bytes]) -> list[int]:
        huge = [len(t) > self.chunk + self.overlap for t in texts]
        counts = self.model.encode(["" if h else t.decode() for t, h in zip(texts, huge)], num_threads=1)
        return [self.spliced(t) if h else len(ids) for t, h, ids in zip(texts, huge, counts)]

    def spliced(self, text: bytes) -> int:
        """The token count of a long text, from chunks joined at places where they agree."""
        total, since, overlap = 0, 0, self.overlap
        begin, end = 0, _character(text, self.chunk + overlap)
        tokens = self._starts(text, begin, end)
        while end < len(text):
            following = _character(text, end - overlap)
            after = _character(text, end + self.chunk)
            others = self._starts(text, following, after)
            agreed = sorted(set(tokens) & set(others[1:]))
            place = next((t for t in agreed if t > max(since, following) and self._between_words(text, t)), None)
            if place is None:
                overlap *= 2
                end = _character(text, end + overlap)
                tokens = self._starts(text, begin, end)
                continue
            total += sum(since <= t < place for t in tokens)
            since, begin, end, tokens, overlap = place, following, after, others, self.overlap
        return total + sum(t >= since for t in tokens)

    def _starts(self, text: bytes, begin: int, end: int) -> list[int]:
        """Where the tokens of ``text[begin:end]`` begin in the whole text."""
        return [begin + p.begin for p in self.model.encode(text[begin:end].decode(), return_type="proto").pieces]

    def _between_words(self, text: bytes, at: int) -> bool:
        return self.separable and text[at] == 32 and not text[at - 1 : at].isspace() and not text[at + 1 : at + 2].isspace()


def _character(text: bytes, at: int) -> int:
    """The start of the character at a byte, or the end of the text."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return min(at, len(text))


@lru_cache(maxsize=1)
def _counter(raw: bytes) -> ChunkCounter:
    return ChunkCounter(raw)


def token_count(text: Column | str, model_file: str) -> Column:
    """How many tokens the sentencepiece library makes of a text, as a bigint.

    No begin, end or other special tokens are added and nothing is cut off. Null and empty texts
    have 0. The driver reads ``model_file``; executors need no copy.
    """
    with open(model_file, "rb") as file:
        raw = file.read()

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counted = (n for some in text_groups(texts) for n in _counter(raw).count(some))
            yield pa.array(counted, pa.int64())

    return count(text)
