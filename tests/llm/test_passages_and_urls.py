"""Benchmark passages against a slow search, and URL verdicts by hand-worked cases."""

import random
import re

import pytest
from pyspark.sql import functions as F

from meteolake.llm.decontamination import find_passages, hit_words
from meteolake.llm.host_reputation import host_reputation, judge_urls, registered_domain

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_search(text, items, size):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(size, len(w))
        for at in range(len(w) - n + 1 if w else 0):
            for i in range(len(doc) - n + 1):
                if doc[i : i + n] == w[at : at + n]:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("index_words", [60, 1_000_000])
def test_passages_against_slow_search(spark, index_words):
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["the", "of", "a", "Rare", "é", "x1", "Ünder"]) for _ in range(n))
    items = [(k, say(rng.randrange(1, 14))) for k in range(12)] + [(12, None), (13, "..."), (None, "lone passage"), (0, "the OF"), (0, "the OF")]
    texts = [say(rng.randrange(60)) for _ in range(60)] + [None, "", "lone-passage!", "?!", items[5][1], " ".join(i[1] or "" for i in items)]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, found int")
    found = find_passages(docs, benchmark, 4, index_words=index_words).withColumn("n_hit", hit_words()).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.found.n_words, r.n_hit, r.found["items"]) == slow_search(r.text, items, 4), r.text
        assert r["items"] == "kept"


def test_passages_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).select("found.n_words", hit_words().alias("n")).first() == (2, 0)
    assert find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_url_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1?q=/de/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/?://b.com/": ("a.net", "/es/", "net/es/", "block"),
        "https://example.com": ("example.com", "", None, None),
        "https://net#a/es/": ("net", "", None, None),
        "no scheme.com/en/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert len(found) == len(cases)
    for k, (host, path, rule, verdict) in enumerate(cases.values()):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == verdict if verdict else found[k].verdict in ("allow", "block")


def test_reputation_shrinks_towards_domain_and_suffix(spark):
    outcomes = {"a.bad.org": (40, 0), "b.bad.org": (1, 0), "c.bad.org": (None, 0), "a.good.org": (0, 50), "b.good.org": (0, 1), "new.net": (None, 0), "x.mixed.org": (5, 5)}
    rows = [(h, b) for h, (bad, good) in outcomes.items() for b in [1] * (bad or 0) + [0] * good + [None] * (bad is None)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert set(found) == set(outcomes)
    assert found["a.bad.org"].bad_at_least > found["b.bad.org"].bad_at_least > 0.5
    assert found["c.bad.org"].bad_share > 0.6 and found["b.good.org"].bad_share < 0.2
    assert 0.3 < found["x.mixed.org"].bad_share < 0.7 and found["new.net"].bad_at_least < 0.3


def test_reputation_without_outcomes(spark):
    blank = spark.createDataFrame([("a.org", None), (None, 1)], "host string, bad int")
    assert [r.bad_share for r in host_reputation(blank).collect()] == [0.5]
    assert host_reputation(blank.limit(0)).count() == 0


def test_pages_are_read_once_for_the_reputation_and_once_for_the_verdicts(spark, tmp_path):
    rows = [(k, f"https://h{k % 9}.org/{'x' * (200_000 if k == 5 else k)}") for k in range(90)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages")
    judged = judge_urls(spark.read.parquet(f"{tmp_path}/pages"), RULES)
    assert judged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1  # the reputation is checkpointed
    assert judged.count() == 90 and judged.limit(0).count() == 0
    assert judge_urls(spark.read.parquet(f"{tmp_path}/pages").limit(0), RULES).count() == 0


def test_registered_domain(spark):
    hosts = {"a.b.example.com": "example.com", "x.shop.co.uk:80": "shop.co.uk", "10.1.2.3": "10.1.2.3", "localhost": "localhost", "": ""}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert [r[0] for r in rows.select(registered_domain(F.col("host"))).collect()] == list(hosts.values())
