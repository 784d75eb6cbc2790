"""Toxicity scores from a string-kernel support vector machine.

Two strings are alike if they share short character subsequences, gaps allowed: a skipped
character lowers a match but doesn't break it. So an insult is still found when characters are
put between its letters or when its ending varies. The kernel is taken against a set of landmark
strings (the Nyström approximation), and a linear support vector machine is fitted on it.

A toxic document has only a few toxic places, and nobody marks them. The fit therefore cuts the
labelled documents into sentences, lets each document answer for its most suspicious places, and
repeats that with the machine just fitted. Toxic documents have several such places, while a
harmless word may look like an insult once, so a score rests on the two highest answers of a
passage. Passages have a fixed length and the worst one decides for the document, so a toxic passage
counts the same however much harmless text surrounds it.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.quality import labelled_sample

#: Characters of a subsequence, and the weight of a match for each character that it skips.
ORDER = 4
GAP_WEIGHT = 0.6
#: Characters of the strings that are compared.
WINDOW = 14
CLASSES = 32
#: Windows of a passage; passages overlap by half.
PASSAGE = 600
#: In a run without separators that is longer than a window, one starts at each such number of characters.
STRIDE = 4
_PIECE = 1 << 20
#: Offsets of a subsequence's characters, with its weight: at most one character is skipped at a time.
_PATTERNS = [
    (np.cumsum([0, *steps]), GAP_WEIGHT ** sum(s - 1 for s in steps)) for steps in product((1, 2), repeat=ORDER - 1)
]
_REACH = 2 * (ORDER - 1)


def _letter_classes() -> np.ndarray:
    """Class of each character: 0 separator, 1-26 a Latin letter whatever its case or accent, 27-31 other letters."""
    classes = np.zeros(0x10000, np.uint8)
    for code in range(0x10000):
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if "a" <= base <= "z":
            classes[code] = ord(base) - 96
        elif base.isalpha():
            classes[code] = 27 + code % 5
    return classes


_CLASSES = _letter_classes()


def encode(text: str) -> np.ndarray:
    """The text as character classes with a separator before it; separators in a row count as one."""
    parts = [np.zeros(1, np.uint8)]
    for start in range(0, len(text), _PIECE):
        points = np.frombuffer(text[start : start + _PIECE].encode("utf-32-le", "replace"), np.uint32)
        parts.append(np.where(points < 0x10000, _CLASSES[points & 0xFFFF], 27 + points % 5).astype(np.uint8))
    codes = np.concatenate(parts)
    return codes[(codes > 0) | (np.concatenate([[1], codes[:-1]]) > 0)]


def _features(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Subsequences that start at each character of the last axis, as numbers, with their weight."""
    n = codes.shape[-1] - _REACH
    for offsets, weight in _PATTERNS:
        number = np.zeros((*codes.shape[:-1], n), np.int32)
        for at in offsets:
            number *= CLASSES
            number += codes[..., at : at + n]
        yield number, weight


def _starts(codes: np.ndarray) -> np.ndarray:
    """Whether a window starts at each character: before each word, and all along runs that no single window covers."""
    gaps = np.flatnonzero(np.concatenate([codes, [0]]) == 0)
    first = np.concatenate([[0], gaps]) if gaps[0] else gaps
    length = np.diff(first)
    place = np.arange(len(codes)) - np.repeat(first[:-1], length)
    return (codes == 0) | ((place % STRIDE == 0) & np.repeat(length > WINDOW + 1, length))


@dataclass
class InsultKernel:
    """The machine, folded into one weight for each subsequence, and the scale of its scores."""

    weights: np.ndarray
    bias: float = 0.0
    #: Weights of the two answers of a passage that count, and the offset.
    scale: tuple[float, float, float] = (0.5, 0.5, 0.0)

    def answers(self, codes: np.ndarray) -> np.ndarray:
        """The machine's answer for each window (see ``_starts``)."""
        starts = _starts(codes)
        found = []
        for start in range(0, len(codes), _PIECE):
            block = codes[start : start + _PIECE + WINDOW + _REACH]
            block = np.pad(block, (0, _PIECE + WINDOW + _REACH - len(block)) if len(codes) > _PIECE else (0, WINDOW + _REACH))
            value = sum(self.weights[number] * np.float32(weight) for number, weight in _features(block))
            total = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
            own = starts[start : start + _PIECE]
            found.append((total[WINDOW:] - total[:-WINDOW])[: len(own)][own])
        return np.concatenate(found) + self.bias

    def evidence(self, answers: np.ndarray) -> tuple[float, float]:
        """The two highest answers of the worst passage; a single answer counts twice."""
        answers = answers if len(answers) > 1 else answers.repeat(2)
        half = PASSAGE // 2
        count = max(2, -(-len(answers) // half))
        halves = np.pad(answers, (0, count * half - len(answers)), constant_values=-np.inf).reshape(count, half)
        further, top = np.partition(np.concatenate([halves[:-1], halves[1:]], axis=1), -2)[:, -2:].T
        worst = (self.scale[0] * top + self.scale[1] * further).argmax()
        return float(top[worst]), float(further[worst])

    def score(self, text: str) -> float:
        top, further = self.evidence(self.answers(encode(text)))
        return float(1 / (1 + np.exp(-np.clip(self.scale[0] * top + self.scale[1] * further + self.scale[2], -60, 60))))


#: Runs that may hold several words: in scripts that put no spaces between them, or longer than a window.
_RUN = re.compile(rf"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{{{ORDER},}}|\w{{{WINDOW + 1},}}")


def _terms(text: str) -> set[str]:
    """The words of a text and, of runs that may hold several words, all parts as long as a subsequence."""
    parts = {run[k : k + ORDER] for run in _RUN.findall(text) for k in range(len(run) - ORDER + 1)}
    return parts.union(re.findall(r"\w{3,}", text))


def _landmarks(texts: list[str], toxic: np.ndarray, count: int) -> list[np.ndarray]:
    """Words that tell toxic documents from others best, and the commonest words of the others."""
    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic):
        (bad if label else good).update(_terms(text.lower()))
    share = lambda w: bad[w] / max(1, toxic.sum()) - 3 * good[w] / max(1, (~toxic).sum())
    telling = sorted(bad, key=lambda w: (-share(w), w))[: count * 3 // 4]
    common = sorted(good, key=lambda w: (-good[w], w))[: count - len(telling)]
    return [encode(f"{w[:WINDOW]} ") for w in telling + common]


def _svm(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps on the rows inside the margin."""
    x = np.column_stack([x, np.ones(len(x))])
    cost = np.where(y > 0, penalty * len(y) / (2 * (y > 0).sum()), penalty * len(y) / (2 * (y < 0).sum()))
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def fit_kernel(texts: list[str], toxic: np.ndarray, landmarks: int = 256, rounds: int = 3) -> InsultKernel:
    """Fit the machine on whole labelled texts.

    Without texts of both kinds every score is 0, or one half if there are no texts at all.
    """
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        return InsultKernel(np.zeros(CLASSES**ORDER, np.float32), scale=(0.0, 0.0, 0.0 if not len(toxic) else 60.0 if toxic.all() else -60.0))
    marks = _landmarks(texts, toxic, landmarks)
    width = max(map(len, marks))
    table = np.stack([np.pad(m, (0, width - len(m) + _REACH)) for m in marks])
    known = np.unique(np.concatenate([number.ravel() for number, _ in _features(table)]))
    known = known[known > 0]
    features = np.zeros((len(known) + 1, len(marks)), np.float32)
    place = np.full(CLASSES**ORDER, len(known), np.int32)
    place[known] = np.arange(len(known))
    for number, weight in _features(table):
        np.add.at(features, (place[number], np.arange(len(marks))[:, None]), weight)
    features[-1] = 0
    features /= np.maximum(1e-6, np.linalg.norm(features, axis=0))
    size, axes = np.linalg.eigh(features.T @ features)
    kept = size > 1e-4 * size.max()
    whiten = axes[:, kept] / np.sqrt(size[kept])

    def similar(windows: np.ndarray) -> np.ndarray:
        """Landmark features of windows, one a row."""
        total = np.zeros((len(windows), len(marks)), np.float32)
        for number, weight in _features(windows):
            for column in place[number].T:
                total += np.float32(weight) * features[column]
        return total @ whiten

    # Each document's sentences in a row; every word begins with its separator.
    documents = [np.concatenate([encode(s) for s in re.split(r"[.!?\n]+", text) if s.strip()] or [encode("")]) for text in texts]

    telling = features[:, : landmarks * 3 // 4].sum(axis=1) - 3 * features[:, landmarks * 3 // 4 :].sum(axis=1)
    model = InsultKernel(telling[place])
    clean = np.zeros((0, WINDOW + _REACH), np.uint8)
    for _ in range(rounds):
        bad, good = [], []
        for codes, label in zip(documents, toxic):
            order = np.argsort(-model.answers(codes), kind="stable")
            # A toxic document's most suspicious places; of another's, those that can't be accidents.
            chosen = order[:2] if label else order[min(1, len(order) - 1) : 3]
            padded = np.pad(codes, (0, WINDOW + _REACH))
            (bad if label else good).append(padded[np.flatnonzero(_starts(codes))[chosen][:, None] + np.arange(WINDOW + _REACH)])
        clean, insults = np.unique(np.concatenate([clean, *good]), axis=0), np.unique(np.concatenate(bad), axis=0)
        w = _svm(similar(np.concatenate([insults, clean])), np.repeat([1.0, -1.0], [len(insults), len(clean)]))
        model = InsultKernel((features @ (whiten @ w[:-1])).astype(np.float32)[place], float(w[-1]))
    answers = [model.answers(codes) for codes in documents]
    for _ in range(3):  # which passage is the worst depends on the scale
        model.scale = _scale(np.array([model.evidence(a) for a in answers]), toxic)
    return model


def _scale(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Platt's logistic scale from answers to probabilities."""
    n, m = toxic.sum(), (~toxic).sum()
    goal = np.where(toxic, (n + 1) / (n + 2), 1 / (m + 2))
    x = np.column_stack([evidence, np.ones(len(evidence))])
    w = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + 1e-3 * np.eye(3), x.T @ (goal - p) - 1e-3 * w)
        w += np.clip(step, -5, 5)
    return tuple(map(float, w))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 1000, length: int = 10_000) -> InsultKernel:
    """Fit on at most ``rows`` labelled documents of each kind, of up to ``length`` characters.

    ``docs`` has ``doc_id`` and ``text``. Only that sample comes to the driver.
    """
    table = labelled_sample(docs.select("doc_id", "text"), labels, label, rows, length).select("doc_id", "label", "text").toArrow()
    table = table.sort_by("doc_id")
    return fit_kernel([t or "" for t in table["text"].to_pylist()], table["label"].to_numpy() == 1)


def toxicity_score(model: InsultKernel, text: Column | str = "text") -> Column:
    """The probability, 0 to 1, that a text is toxic. Null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array([model.score(t.as_py() or "") for t in texts], pa.float64())

    return score(text)
