"""Quality by votes of similar texts, on made-up good and bad texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ludex.llm import neighbour_quality


def made_up_text(chance, good):
    words = ["".join(chance.choices("abcdefghijklmnopqrstuvwxyzéß", k=chance.randint(1, 9))) for _ in range(chance.randint(20, 200))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = chance.randrange(4)
    return (" | ", "!! ", "*** ", " ")[kind].join(w.upper() if kind == 1 else f"{w} {w}" if kind == 3 else w for w in words)


def test_held_out_texts(spark):
    chance = random.Random(2)
    good = [chance.random() < 0.8 for _ in range(600)]
    rows = [(i, made_up_text(chance, g), "clash") for i, g in enumerate(good)]
    odd = [(1000, None, ""), (1001, "", ""), (1002, " \n", ""), (None, rows[0][1], ""), rows[5], (1003, rows[5][1] * 2000, "")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, label string")
    labels = [(i, int(g)) for i, g in enumerate(good)] + [(0, int(good[0])), (7, None), (None, 1), (1, 5)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    found = neighbour_quality.score_quality(documents, labels, F.col("doc_id") % 3 == 0).collect()
    assert len(found) == len(rows) + len(odd)
    scores = {r.doc_id: r for r in found}
    held_out = [i for i in range(600) if i % 3 == 0]
    assert all(scores[i].held_out for i in held_out) and not scores[1].held_out and not scores[None].held_out
    assert np.mean([scores[i].predicted == good[i] for i in held_out]) > 0.98
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert len({scores[i].score for i in (1000, 1001, 1002)}) == 1 and scores[1000].score > 0.5
    assert scores[1003].predicted == scores[5].predicted


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in neighbour_quality.score_quality(documents, labels, F.lit(False)).collect()] == [0.5]
    assert neighbour_quality.score_quality(documents.limit(0), labels, F.lit(False)).count() == 0


def test_votes_equal_all_cosines():
    chance = np.random.default_rng(3)
    counts = chance.poisson(0.1, (200, neighbour_quality.FEATURES)).astype(np.float32)
    labels = chance.integers(0, 2, 200).astype(float)
    model = neighbour_quality.Neighbours(counts, labels)
    others = chance.poisson(0.1, (20, neighbour_quality.FEATURES)).astype(np.float32)
    sample, vectors = model.vectors(counts).astype(float), model.vectors(others).astype(float)
    for vector, score in zip(vectors, model.votes(others)):
        nearest = sorted(((v @ vector, y) for v, y in zip(sample, labels)), reverse=True)[: neighbour_quality.NEIGHBOURS]
        weights = [max(c, 0) ** neighbour_quality.SHARPNESS for c, _ in nearest]
        assert abs(score - sum(w * y for w, (_, y) in zip(weights, nearest)) / sum(weights)) < 1e-5


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["Some Words  here", None, "AB ab 12,5 -- x x x", "", "é" * 300_000 + " end", "word " * 100_000]
    together = neighbour_quality.text_features(pa.array(texts))
    apart = [neighbour_quality.text_features(pa.array([t], pa.string()))[0] for t in texts]
    assert np.array_equal(together, np.array(apart))
