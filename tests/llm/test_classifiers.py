"""Quality and toxicity scores: held-out accuracy, the identity behind the scoring, odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake.llm import corpus_reports as reports
from meteolake.llm.quality import FactorisationMachine, features, fit_quality, quality_score
from meteolake.llm.toxicity import fit_kernel, fit_toxicity, toxicity_score


def test_margin_sums_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=(4, 6))
    slow = [0.3 + r @ machine.weights + sum(machine.factors[i] @ machine.factors[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(machine.margin(x), slow)


@pytest.mark.parametrize("run, label, least", [("run_quality_scores", "quality", 0.99), ("run_toxicity_scores", "toxic", 0.95)])
def test_held_out_accuracy(spark, medium_dir, run, label, least):
    folder = os.path.join(os.path.dirname(medium_dir), "sf0.1")  # the smaller tables have too few labels to learn from
    scores = getattr(reports, run)(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = scores.where("held_out").join(labels, "doc_id")
    right, lowest, highest = judged.agg(F.avg((F.col(label) == F.col("predicted")).cast("int")), F.min("score"), F.max("score")).first()
    assert right >= least and 0 <= lowest <= highest <= 1


def test_scores_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", 0), (3, "w " * 300_000, -5), (4, "\x00 é", None), (4, "\x00 é", None), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").withColumn("label", F.lit(9)).withColumn("score", F.lit("a"))
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (3, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        quality, toxicity = fit_quality(docs, some), fit_toxicity(docs, some)
        found = docs.select(quality_score(quality).alias("q"), toxicity_score(toxicity).alias("t")).collect()
        assert len(found) == 6 and all(0 <= v <= 1 for r in found for v in r)
        assert found[3] == found[4]
    assert docs.limit(0).select(quality_score(quality), toxicity_score(toxicity)).count() == 0


def test_long_texts_have_the_features_of_their_words():
    text = ("Some WORDS, 12 here\n" * 120_000).encode()
    assert np.allclose(features(text, 1)[12:], features(text[:20], 1)[12:])


def test_insults_with_gaps_and_inserted_characters():
    # Made-up sentences for the test.
    plain = [f"the {a} went to the {b} and saw a {c}" for a in ("cat", "man", "girl") for b in ("shop", "river", "wood") for c in ("boat", "bird", "tree")]
    insults = [s.replace(" and ", f" you {w} and ") for s in plain for w in ("dumbhead", "dumbheads", "dumbheaded", "nitwit", "nitwits", "nitwitted")]
    model = fit_kernel(plain + insults, np.array([False] * len(plain) + [True] * len(insults)))
    calm = max(model.score(t) for t in ("", "the bird went to the river", "a head and a nit"))
    for one, two in (("dumbhead", "nitwit"), ("dumxbhead", "nitw.it"), ("nitwitish", "dumbheadish"), ("dumb-head", "ni-twits")):
        text = f"the man saw a {one} and the girl went to a {two} at the river"
        assert model.score(text) > 2 * calm, text
    assert model.score("the boat " * 150_000 + "nitwit dumbhead " * 5_000) > 0.5
    passage = "the man saw a dumbhead and the girl went to a nitwit at the river "
    assert model.score("the boat " * 200_000 + passage + "the boat " * 200_000) >= 0.99 * model.score(passage)


def test_insults_late_in_runs_without_spaces():
    # Made-up sentences for the test.
    plain = [f"{a}昨天下午在{b}旁边看见了一只{c}然后慢慢地走回家去吃晚饭" for a in ("老师", "学生", "邻居") for b in ("河流", "商店", "树林") for c in ("小船", "飞鸟", "花猫")]
    insults = [s.replace("然后", "你这个愚蠢无用的废物然后") for s in plain]
    model = fit_kernel(plain + insults, np.array([False] * len(plain) + [True] * len(insults)))
    calm, late = plain[0] * 20, plain[0] * 20 + insults[5] + plain[3] * 20
    assert model.score(late) > 5 * model.score(calm)
    assert model.score(insults[0]) > 0.5 > model.score(plain[0])
