"""Spelling variants against comparing every pair of words."""

import random
from collections import Counter

import pytest

from meteolake.llm.spelling import count_words, near_words, spelling_forms


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def slow_forms(counts, times=10):
    near = {w: [x for x in counts if one_slip(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= times * counts[w]}
    root = {}
    for w in counts:
        root[w] = w
        while root[w] in form:
            root[w] = form[root[w]]
    return {w: (form.get(w), root[w], n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(11)
    # Made-up words over few letters, so that many are near each other, and a very long pair.
    words = {"".join(rng.choices("abné", k=rng.randint(7, 9))) for _ in range(1500)}
    words |= {"grandes", "grande" + "s" * 3000, "grande" + "s" * 3001, "abcdefg", "abcdefgh", "abcdefghi"}
    rest = {w: int(10 ** rng.uniform(0.4, 4)) for w in sorted(words)}
    return rest | {"abcdefg": 2, "abcdefgh": 25, "abcdefghi": 250}


def test_forms_and_roots(spark, counts):
    words = spark.createDataFrame([*counts.items(), ("short", 99), ("onlyonce", 1)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_forms(words).collect()}
    assert found == slow_forms(counts)
    assert found["abcdefg"][:2] == ("abcdefgh", "abcdefghi")
    assert spelling_forms(words.limit(0)).count() == 0


def test_split_groups_give_each_pair_once(spark, counts):
    counts = counts | {w: 5 for w in ("a", "b", "ab", "ba", "abc", "bc", "é")}
    words = spark.createDataFrame(counts.items(), "word string, n long")
    found = Counter((r.word, r.near) for r in near_words(words, block_rows=20).collect())
    assert found == Counter((a, b) for a in counts for b in counts if one_slip(a, b))


def test_words_of_odd_texts(spark):
    texts = ["Été ÉTÉ été×2 naïve", None, "", "a1B_c Ā", "ab-AB ab"]
    found = count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"))
    assert {r.word: r.n for r in found.collect()} == {"Été": 1, "ÉtÉ": 1, "été×": 1, "naïve": 1, "a": 1, "b": 1, "c": 1, "ab": 3}
    assert count_words(spark.createDataFrame([], "text string")).count() == 0
