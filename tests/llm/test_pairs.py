"""Similar documents, near-duplicate vectors and components against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import near_vectors, ngram_join, tiles
from ludex.llm.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_reachable(ids, links):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 30)] + [(5, 5), (None, 5), (70, 29)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    plain = [x for x in links if None not in x]
    assert found == smallest_reachable({i for x in plain for i in x}, plain)


def grams(text, n=3):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return set(zip(*(words[k:] for k in range(n)))) if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize("tile_rows, n, percent", [(1024, 3, 90), (8, 3, 90), (1024, 5, 80)])
def test_similar_documents(spark, monkeypatch, tile_rows, n, percent):
    monkeypatch.setattr(tiles.compare_in_groups, "__defaults__", (tile_rows,))
    chance = random.Random(3)
    texts = [None, "", " \n", "one", "One", "two words", "two  Words", "x " * 50]
    for size in (4, 12, 40, 120, 400):
        for _ in range(3):
            base = [f"w{chance.randrange(5000)}" for _ in range(size)]
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(min(edits, size // 12)):
                    copy[chance.randrange(size)] = f"é{chance.randrange(5000)}"
                texts.append(" ".join(copy))
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)] + [(None, texts[-1], None)]
    rows.append(rows[10])
    frame = spark.createDataFrame(rows, "doc_id long, text string, signature string")
    sets = {i: grams(t, n) for i, t, _ in rows if i is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert len(links) > 30
    found = ngram_join.similar_documents(frame, n, percent).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.doc_id is None or (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id])
    assert ngram_join.similar_documents(frame.limit(0)).count() == 0


def test_runs_are_shared_by_all_similar_sets():
    chance = np.random.default_rng(7)
    for percent in (50, 75, 80, 85):
        for union in [*range(2, 40), 100, 400, 3000]:
            for _ in range(20):
                every = np.sort(chance.integers(1, 1 << 63, union).astype(np.uint64))
                lost = chance.permutation(union)[: union * (100 - percent) // 100]
                cut = chance.integers(0, len(lost) + 1)
                a, b = np.delete(every, lost[:cut]), np.delete(every, lost[cut:])
                found, owner = ngram_join.run_signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), percent)
                assert len(lost) == 0 or set(found[owner == 0]) & set(found[owner == 1])


def test_near_duplicate_vectors(spark):
    chance = np.random.default_rng(5)
    rows = []
    for group in range(30):
        base = chance.normal(size=16)
        rows += [((base + chance.normal(size=16) * 0.08).tolist(), group % 3) for _ in range(12)]
    rows += [rows[0], rows[0], (rows[0][0], None), ([0.0] * 16, 1), (None, 1), ([1.0, None], 1), ([float("nan")] * 16, 1), ([1.0, 2.0], 1)]
    rows = [(i, v, label, i) for i, (v, label) in enumerate(rows)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in rows if label is not None and v and len(v) == 16 and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, b in itertools.combinations(good, 2) if good[a][1] == good[b][1] and good[a][0] @ good[b][0] >= 0.98]
    expected = smallest_reachable(range(len(rows)), links)
    found = near_vectors.near_duplicate_vectors(frame).collect()
    assert len(found) == len(rows) and len(links) > 50
    for r in found:
        assert (r.n_links, r.component_id) == (sum(r.vec_id in x for x in links), expected[r.vec_id])
        assert r.kept == (r.vec_id == r.component_id)
    assert near_vectors.near_duplicate_vectors(frame.where(F.lit(False))).count() == 0


def test_vectors_of_a_dense_label_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "WINDOW_ROWS", 4)
    chance = np.random.default_rng(6)
    # Cosines are about 0.8 within the label, and 0.985 in pairs.
    vectors = np.ones(64) + chance.normal(size=(1500, 64)) * 0.5
    vectors = np.concatenate([vectors, vectors[:300] + chance.normal(size=(300, 64)) * 0.195])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors.near_duplicate_vectors(frame).collect()}
    assert expected.sum() > 300
    assert [found[i] for i in range(len(vectors))] == expected.tolist()
