"""Merkle proofs against a tree built the slow way."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from meteolake.llm.manifest import folded, merkle_proofs, record_digest, siblings


def digest(text):
    return sha256(text.encode()).hexdigest()


def slow_tree(leaves):
    """The root of a tree and each leaf's steps to it."""
    steps, members, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        above, joined = [], []
        for i in range(0, len(level), 2):
            run = level[i : i + 2]
            for k, some in enumerate(members[i : i + 2]):
                for leaf in some:
                    steps[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest("".join(run)))
            joined.append(sum(members[i : i + 2], []))
        level, members = above, joined
    return level[0], steps


def slow_proofs(rows):
    """``id`` to (subroot, root, steps) for (id, group, digest) rows."""
    names = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted((i, d) for i, g, d in rows if g == name) for name in names]
    built = [slow_tree([d for _, d in tree]) for tree in trees]
    root, upper = slow_tree([subroot for subroot, _ in built])
    return {
        i: (subroot, root, own + more)
        for tree, (subroot, steps), more in zip(trees, built, upper)
        for (i, _), own in zip(tree, steps)
    }


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_are_those_of_the_whole_tree(spark, levels):
    sizes = {None: 1, "en": 37, "de": 16, "é": 2, "z": 5}
    rows = [(1000 * k + i, g, digest(f"{g} {i}")) for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string").withColumn("tree", F.lit("extra"))
    proven = merkle_proofs(table.repartition(5), "lang", "id", "leaf", levels)
    assert proven.columns == ["id", "lang", "leaf", "tree", "proof"]
    found = proven.withColumn("top", folded(F.col("leaf"), F.col("proof.steps"))).collect()
    want = slow_proofs(rows)
    assert {r.id: (r.proof.subroot, r.proof.root, [tuple(s) for s in r.proof.steps]) for r in found} == want
    assert all(r.top == r.proof.root and r.tree == "extra" for r in found)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", digest("x")), (1, "a", digest("x")), (2, "a", digest("y"))]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string")
    found = merkle_proofs(table, "lang", "id", "leaf", 1).withColumn("top", folded(F.col("leaf"), F.col("proof.steps"))).collect()
    assert len(found) == 3 and {r.top for r in found} == {slow_tree([d for _, _, d in rows])[0]}
    assert merkle_proofs(table.limit(0), "lang", "id", "leaf").count() == 0


def test_record_digest_and_siblings(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a int, b string, c string, d string").select(
        record_digest("a", "b", "c", "d").alias("digest"),
        siblings(F.expr("array(named_struct('before', 'p', 'after', ''), named_struct('before', '', 'after', 'q'))")).alias("all"),
    )
    assert tuple(row.first()) == (digest("1:7-2:é0:"), "pq")
