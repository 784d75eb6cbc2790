"""Quality rules from how a public vocabulary cuts up a text.

A vocabulary trained on ordinary text needs few tokens for ordinary words, hardly ever falls back
to single bytes, and uses many different tokens. Machine noise, lists of names and padded texts
differ in at least one of the three. What is ordinary depends on the language and on the length, so
each text is held against a band around the middle half of the texts like it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.words import text_groups, word_lists
from meteolake.operators.common import broadcast_checked
from meteolake.session import checkpoint_root

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")
MEASURES = ", ".join(f"{c} long" for c in COUNTS) + ", chars_per_token double, byte_share double, entropy double"

#: How far a text may lie outside the quartiles, in interquartile ranges.
REACH = 3.0
#: For each measure: the least such distance, and whether low and high values are rejected.
BANDS = {"chars_per_token": (0.15, True, True), "byte_share": (0.1, False, True), "entropy": (0.4, True, False)}
#: A language and length with fewer different texts has no band, so nothing is rejected there.
LEAST_TEXTS = 20


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, the same for equal pairs."""
    return np.unique(a * (b.max(initial=0) + 1) + b, return_inverse=True)[1]


def repeated_words(words: np.ndarray, text: np.ndarray, texts: int, width: int = WINDOW) -> np.ndarray:
    """For each text: how many of its words lie in a window of ``width`` words that it has twice or more.

    ``words`` numbers the words of all texts in order, ``text`` says whose they are.
    """
    if len(words) < width:
        return np.zeros(texts, np.int64)
    names, span = words, 1
    while span < width:
        step = min(span, width - span)
        names, span = _joined(names[:-step], names[step:]), span + step
    whole = np.flatnonzero(text[: len(names)] == text[width - 1 :])
    _, name, times = np.unique(_joined(text[whole], names[whole]), return_inverse=True, return_counts=True)
    starts = whole[times[name] > 1]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=texts)


class TextMeter:
    """Measures UTF-8 texts with one vocabulary."""

    def __init__(self, raw: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.single = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])

    def __call__(self, texts: list[bytes]) -> list[tuple]:
        number: dict[bytes, int] = {}
        words, sizes, rows = [], [], []
        for raw in texts:
            mine, tokens = [], np.zeros(len(self.single), np.int64)
            for some in word_lists(raw):
                mine.append(np.fromiter((number.setdefault(w, len(number)) for w in some), np.int64, len(some)))
                tokens += np.bincount(self.model.encode(b" ".join(some).decode(), num_threads=1), minlength=len(tokens))
            words += mine
            sizes.append(sum(map(len, mine)))
            rows.append((*self._plain(raw), *self._fertility(tokens)))
        repeated = repeated_words(np.concatenate(words), np.repeat(np.arange(len(texts)), sizes), len(texts))
        return [
            (n, chars, symbols, lines, int(again), total, round(chars / total, 3) if total else None, share, entropy)
            for n, again, (chars, symbols, lines, total, share, entropy) in zip(sizes, repeated, rows)
        ]

    @staticmethod
    def _plain(raw: bytes) -> tuple[int, int, int]:
        lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
        return len(raw.translate(None, _SPACES).decode()), len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines))

    def _fertility(self, tokens: np.ndarray) -> tuple[int, float | None, float | None]:
        total = int(tokens.sum())
        if not total:
            return 0, None, None
        used = tokens[tokens > 0]
        entropy = np.log2(total) - (used * np.log2(used)).sum() / total
        return total, round(float(tokens[self.single].sum() / total), 3), round(float(entropy), 2)


@lru_cache(maxsize=1)
def _meter(raw: bytes) -> TextMeter:
    return TextMeter(raw)


def text_measures(text: Column | str, model_file: str) -> Column:
    """The measures of a whole text as a struct; a null text is an empty one.

    Words are parted by ASCII white space. ``word_chars`` counts the code points in words,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_repeat_words`` the words in
    five-word windows that the text has twice or more. The last three measures, of the tokens of all
    words, are null for texts without words. The driver reads ``model_file``.
    """
    with open(model_file, "rb") as file:
        raw = file.read()

    @F.arrow_udf(MEASURES)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [f.split()[0] for f in MEASURES.split(", ")]
        kinds = [pa.int64() if c in COUNTS else pa.float64() for c in names]
        for texts in batches:
            rows = [row for some in text_groups(texts) for row in _meter(raw)(some)]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measure(text)


def quality_verdicts(docs: DataFrame, model_file: str, min_words: int = 10, max_repeated: int = 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; other columns are left out. A text fails the
    base rules with fewer than ``min_words`` words or more than ``max_repeated`` percent of them in repeated
    windows. The others are held against their bands: texts of one language, null included, whose
    token numbers differ by less than half an octave. The bands come from all texts that pass
    the base rules, and texts with equal measures count once, so that copies don't narrow them.
    """
    checkpoint_root(docs.sparkSession)
    measured = docs.select("doc_id", "lang", text_measures("text", model_file).alias("m")).select("doc_id", "lang", "m.*")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    measured = measured.withColumns({"base_failed": failed, "size": F.floor(2 * F.log2("n_tokens"))}).checkpoint()

    alike = measured.where("not base_failed").select("lang", "size", *BANDS).distinct().groupBy("lang", "size")
    quartiles = [F.percentile(c, F.array(F.lit(0.25), F.lit(0.75))).alias(f"{c}_middle") for c in BANDS]
    bands = alike.agg(F.count("*").alias("texts"), *quartiles).where(F.col("texts") >= LEAST_TEXTS)
    bands = broadcast_checked(bands.select(F.col("lang").alias("of"), F.col("size").alias("about"), *[f"{c}_middle" for c in BANDS]))
    outside = []
    for name, (least, low, high) in BANDS.items():
        first, third = F.col(f"{name}_middle")[0], F.col(f"{name}_middle")[1]
        width = F.greatest(REACH * (third - first), F.lit(least))
        outside += [F.col(name) < first - width] * low + [F.col(name) > third + width] * high
    odd = F.coalesce(reduce(Column.__or__, outside), F.lit(False))
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("of")) & (F.col("size") == F.col("about")), "left")
    return judged.select("doc_id", *COUNTS, *BANDS, "base_failed", (~F.col("base_failed") & ~odd).alias("kept"))
