"""Quality rules against slow counts and on texts with a known verdict."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from meteolake.llm.fertility import quality_verdicts, repeated_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def piece_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def slow_repeated(words, width=5):
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    times = Counter(windows)
    return len({k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + width)})


def slow_counts(text):
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), slow_repeated(words)


@pytest.mark.parametrize("width", [1, 2, 5, 7])
def test_repeated_words_of_random_texts(width):
    rng = random.Random(width)
    texts = [[rng.randrange(3) for _ in range(rng.choice([0, 1, 6, 30]))] for _ in range(40)]
    words, of = np.array(sum(texts, [])), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    assert repeated_words(words, of, len(texts), width).tolist() == [slow_repeated(t, width) for t in texts]


def test_counts_and_base_rules_of_odd_texts(spark, piece_file):
    line = "one two three four five six é\x1c seven\n"
    texts = [None, "", " \n\t", "a # b", line * 3, line + " \n\n" + line, "x" * 400_000, "word " * 60_000, "\x85 <b>|*&% ü\r\n" * 2]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    found = {r.doc_id: r for r in quality_verdicts(docs, piece_file).collect()}
    for k, text in enumerate(texts):
        counts = slow_counts(text or "")
        assert tuple(found[k])[1:6] == counts
        assert found[k].base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert found[k].kept == (not found[k].base_failed)
    assert quality_verdicts(docs.limit(0), piece_file).count() == 0


def test_noise_lies_outside_the_band_of_its_language(spark, piece_file):
    rng = random.Random(3)
    # Made-up texts: ordinary English words, and letters drawn at random.
    common = "the house stands near an old river where people often walk in summer and talk about water trees music work children food".split()
    prose = [" ".join(rng.choices(common, k=n % 60 + 40)) for n in range(300)]
    noise = [" ".join("".join(rng.choices("bcdfghjkqxzw", k=5)) for _ in range(20)) for _ in range(6)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(prose + noise)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_verdicts(docs.union(docs.where("doc_id = 1")), piece_file).where("kept").collect()}
    assert len(kept & set(range(300))) >= 295 and not kept & set(range(300, 306))
