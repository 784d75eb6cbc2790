"""Near-duplicate texts and vectors, and connected components, against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from meteolake.llm import lattice_neighbours as lattice
from meteolake.llm import simhash as sim
from meteolake.llm.components import connected_components, local_roots


def roots(nodes, pairs):
    """Smallest reachable node of each node, the slow way."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_cycles(spark):
    order = list(range(200, 260))
    random.Random(4).shuffle(order)
    pairs = [*zip(order, order[1:]), *((7, k) for k in range(8, 60)), (70, 71), (71, 72), (72, 70), (70, 71)]
    found = connected_components(spark.createDataFrame([*pairs, (5, 5), (None, 3)], "a long, b long"))
    want = roots({n for p in pairs for n in p}, pairs)
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in want.items() if n != c}


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_local_roots():
    assert local_roots(6, np.array([5, 3, 4]), np.array([3, 4, 1])).tolist() == [0, 1, 2, 1, 1, 1]


def slow_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_reads_whole_texts_piece_by_piece(monkeypatch):
    text = "One two\tTHREE é four\x1cfive \x0b six  seven\n" * 40
    for t in (text, "", " ", "One", "a b", "Ä B c"):
        assert sim.simhash(t.encode(), 3) % 2**64 == slow_simhash(t)
    monkeypatch.setattr(sim, "word_lists", lambda raw: (raw[i : i + 43].split() for i in range(0, len(raw), 43)))
    assert sim.simhash((t := "a b c d e f g h i j " * 43).encode()[: 43 * 20], 3) is not None


@pytest.mark.parametrize("leaf", [1, 64])
def test_trie_finds_every_close_pair(monkeypatch, leaf):
    monkeypatch.setattr(sim, "LEAF_PAIRS", leaf)
    rng = random.Random(leaf)
    keys = {rng.getrandbits(64) for _ in range(60)}
    keys |= {k ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for k in list(keys) for _ in range(4)}
    keys = np.array(sorted(keys), np.uint64)
    found = {(int(keys[a]), int(keys[b])) for i, j in sim.trie_pairs(keys, np.array([0]), np.array([len(keys)]), 63, 2) for a, b in zip(i, j)}
    assert found == {(a, b) for a, b in combinations(map(int, keys), 2) if (a ^ b).bit_count() <= 2}


@pytest.mark.parametrize("block_rows", [10, 200_000])
def test_fingerprint_links_join_all_close_fingerprints(spark, block_rows):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(300):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = list(dict.fromkeys(prints))
    signed = [(p - 2**64 if p >> 63 else p, k) for k, p in enumerate(prints)]
    links = sim.fingerprint_links(spark.createDataFrame(signed, "fingerprint long, node long"), 2, block_rows)
    close = [(a, b) for (a, x), (b, y) in combinations(enumerate(prints), 2) if (x ^ y).bit_count() <= 2]
    assert roots(range(len(prints)), [tuple(r) for r in links.collect()]) == roots(range(len(prints)), close)


def test_text_groups_with_odd_rows(spark):
    base = " ".join(f"word{k}" for k in range(400))
    texts = [base, base.upper(), base + " more", None, "", " \n", "solo", "solo", "other words here now", None]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, base, "x"), (0, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sim.near_duplicate_groups(docs, 3, 2).collect()
    assert len(found) == len(rows)
    prints = {k: slow_simhash(t) for k, t, _ in rows}
    want = roots(set(prints) - {None}, [(a, b) for a in prints for b in prints if None not in (a, b) and (prints[a] ^ prints[b]).bit_count() <= 2])
    for r in found:
        assert int(r.fingerprint, 16) == prints[r.doc_id]
        assert r.component_id == want.get(r.doc_id, 0)
    assert sim.near_duplicate_groups(docs.limit(0), 3, 2).count() == 0


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 8)) * 2
    near, _, _ = lattice.decode_e8(x)
    steps = np.array([v for v in np.ndindex(*[3] * 8)]) - 1.0
    even = steps[steps.sum(axis=1) % 2 == 0]
    halves = np.array([v for v in np.ndindex(*[2] * 8)]) - 0.5
    moves = np.concatenate([even, halves[(halves.sum(axis=1) % 2 == 0)]])
    for row, point in zip(x, near / 2):
        assert ((row - point) ** 2).sum() <= ((row - point - moves) ** 2).sum(axis=1).min() + 1e-9


def test_pairs_at_the_limit_meet_in_some_cell():
    rng = np.random.default_rng(6)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.9**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = lattice.cells(a), lattice.cells(b)
    met = (x[:, :, :1] == y).any(axis=2) | (y[:, :, :1] == x).any(axis=2)
    assert met.any(axis=1).mean() > 0.99


@pytest.mark.parametrize("cell_rows", [12, 2_000])
def test_vector_groups_against_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(lattice, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 32))
    vectors = [(c + rng.normal(size=32) * s * 0.25).tolist() for c in centres for s in (0, 0, 0.4, 0.6, 0.8, 1, 1.2)]
    vectors += [(centres[0] + rng.normal(size=32) * 0.15).tolist() for _ in range(60)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    rows = [(k, v, 1) for k, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in lattice.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")).collect()}
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = np.argwhere(np.triu(x @ x.T >= 0.9, 1)).tolist() + [[len(rows) - 2, len(rows) - 1]]
    linked = sum(r.n_links for r in found.values()) / 2
    assert len(found) == len(rows) and 0.97 * len(close) <= linked <= len(close)
    want = roots(range(len(rows)), close)
    assert np.mean([found[k].component_id == want[k] for k in want]) > 0.95
    assert all(found[len(vectors) + k].n_links == 0 and found[len(vectors) + k].kept for k in range(6))


def test_no_vectors(spark):
    assert lattice.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
