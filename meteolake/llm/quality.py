"""Text quality scores from a factorisation machine.

A text is described by hashed words, structure statistics and metadata. The machine adds a
weight for each feature and, for each pair of features, the product of two short vectors. The
sum over all pairs takes linear time, because it is half the difference between the squared sum
of the vectors and the sum of their squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.words import batches, raw_texts, word_lists

WORD_BUCKETS = 2048
#: Kinds of bytes: A-Z, other letters, digits, white space, other characters.
_KIND = np.array([0 if 65 <= c <= 90 else 1 if c > 127 or 97 <= c <= 122 else 2 if 48 <= c <= 57 else 3 if c in b" \t\n\v\f\r" else 4 for c in range(256)])
STATISTICS = 12
FEATURES = STATISTICS + WORD_BUCKETS


def features(raw: bytes, n_chars: int | None) -> np.ndarray:
    """The text's feature values: structure statistics and metadata from 0 to 1, then its words.

    ``n_chars`` is the length that came with the text; null has a feature of its own.
    """
    kinds, total, repeated, letters = np.zeros(5), 0, 0, 0
    buckets = np.zeros(WORD_BUCKETS, np.float32)
    distinct: set[bytes] = set()
    for words in word_lists(raw):
        total += len(words)
        repeated += sum(map(eq, words, islice(words, 1, None)))
        letters += sum(map(len, words))
        distinct |= set(map(zlib.crc32, set(map(bytes.lower, words))))
    for start in range(0, len(raw), 1 << 20):
        kinds += np.bincount(_KIND[np.frombuffer(raw, np.uint8, min(1 << 20, len(raw) - start), start)], minlength=5)
    buckets += np.bincount(np.fromiter(distinct, np.int64, len(distinct)) % WORD_BUCKETS, minlength=WORD_BUCKETS)
    buckets /= max(1.0, float(np.linalg.norm(buckets)))
    statistics = [
        *(kinds / max(1, len(raw))),
        repeated / max(1, total),
        float(np.log1p(len(distinct)) / np.log1p(max(1, total))),
        min(1.0, letters / max(1, total) / 20),
        np.log2(1 + total) / 32,
        float(total == 0),
        np.log2(1 + max(0, n_chars or 0)) / 32,
        float(n_chars is None),
    ]
    return np.concatenate([np.array(statistics, np.float32), buckets])


@dataclass
class FactorisationMachine:
    """Weights of a bias, of each feature, and a short vector for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        summed = x @ self.factors
        pairs = 0.5 * ((summed**2).sum(axis=1) - (x**2) @ (self.factors**2).sum(axis=1))
        return self.bias + x @ self.weights + pairs

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -60, 60)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, rank: int = 8, steps: int = 1500, step: float = 0.02, decay: float = 1e-5, seed: int = 7):
        """Minimise the logistic loss in small batches with adaptive steps (Adam).

        Without rows of both labels the scores are the label's share, or one half.
        """
        if len(set(y.tolist())) < 2:
            share = (y.sum() + 0.5) / (len(y) + 1)
            return cls(float(np.log(share / (1 - share))), np.zeros(x.shape[1]), np.zeros((x.shape[1], rank)))
        rng = np.random.default_rng(seed)
        model = cls(0.0, np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32))
        values = [np.zeros(1, np.float32), model.weights, model.factors]
        first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
        for t in range(1, steps + 1):
            rows = rng.integers(0, len(y), 256)
            xb = x[rows]
            model.bias = float(values[0][0])
            error = (model.score(xb) - y[rows]).astype(np.float32) / len(rows)
            pull = error @ xb**2
            slopes = [error.sum(keepdims=True), error @ xb, xb.T @ (error[:, None] * (xb @ model.factors)) - pull[:, None] * model.factors]
            for v, g, m, s in zip(values, slopes, first, second):
                g += decay * v
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= step * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
        model.bias = float(values[0][0])
        return model


@F.arrow_udf(T.BinaryType())
def _packed_features(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, lengths in columns:
        yield pa.array([features(raw, n).tobytes() for raw, n in zip(raw_texts(texts), lengths.to_pylist())], pa.binary())


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, length: int) -> DataFrame:
    """At most ``rows`` documents of each label value, of up to ``length`` characters, for a fit on the driver.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1; null rows are left out). Which rows are taken
    depends only on a hash of their ids, so a fit is repeatable.
    """
    ranked = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = [ranked.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for k in (0, 1)]
    short = docs.where(F.length("text") <= length)
    return short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 2000, length: int = 50_000) -> FactorisationMachine:
    """Fit the machine on at most ``rows`` labelled documents of each kind, of up to ``length`` characters.

    ``docs`` has ``doc_id``, ``text`` and ``n_chars``. Their features are made where the documents
    are; only those of the sample, some 8 KB each, come to the driver.
    """
    sample = labelled_sample(docs.select("doc_id", "text", "n_chars"), labels, label, rows, length)
    table = sample.select("doc_id", "label", _packed_features("text", F.col("n_chars").cast("long")).alias("x")).toArrow().sort_by("doc_id")
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return FactorisationMachine.fit(x, table["label"].to_numpy().astype(np.float32))


def quality_score(model: FactorisationMachine, text: Column | str = "text", n_chars: Column | str = "n_chars") -> Column:
    """The probability, 0 to 1, that a text is good. Null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths in columns:
            rows = (features(raw, n) for raw, n in zip(raw_texts(texts), lengths.to_pylist()))
            scores = [model.score(np.stack(some)) for some in batches(rows, 256)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]), pa.float64())

    return score(text, (F.col(n_chars) if isinstance(n_chars, str) else n_chars).cast("long"))
