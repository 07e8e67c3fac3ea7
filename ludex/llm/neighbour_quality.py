"""Text quality by the votes of the most similar labelled texts.

A text is described by the shapes of its words: their letter case, digits and
punctuation, and whether a word repeats one just before it.  That says little
about language or topic, so labels carry over between languages.  Shapes and
pairs of neighbouring shapes are weighted by how rare they are and reduced to a
latent-semantic space by the leading singular vectors of the labelled sample.
The sample's vectors, whose number is bounded by ``SAMPLE_TEXTS``, go to all
tasks, which multiply them with the vectors of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.llm.words import hash_words, mix, text_bytes, text_slices, windows, word_bounds
from ludex.runtime import broadcast_if_small

#: Labelled documents learned from at most, drawn by a hash of their ids.
SAMPLE_TEXTS = 4096
#: Columns that word shapes are hashed to, and dimensions of the latent-semantic space.
FEATURES, DIMENSIONS = 1024, 48
#: Votes on each text, and texts compared with the sample at once.
NEIGHBOURS = 24
BLOCK_TEXTS = 1024
#: Cosines are raised to this power as weights of votes.
SHARPNESS = 8
#: Least score of a text predicted to have label 1.
LEAST_SCORE = 0.7
#: A word repeats another if it equals one of so many before it.
REPEATED_WITHIN = 2

#: Letters become A or a, with all characters beyond ASCII as a; digits become 0.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = ord("A"), ord("a"), ord("a"), ord("0")

SCORED = "doc_id bigint, held_out boolean, score double, predicted int"


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words' shapes: their kinds of characters, each run of letters or digits as one."""
    kinds = _SHAPE[data]
    run = np.append(False, (kinds[1:] == kinds[:-1]) & np.isin(kinds[1:], np.frombuffer(b"Aa0", np.uint8)))
    # The first byte of a word never belongs to a run, as a separator or another text comes before it.
    run[starts] = False
    left = np.append(0, np.cumsum(~run))
    # hash_words ignores case, so capitals take a byte of their own.
    kinds = np.where(kinds == ord("A"), np.uint8(1), kinds)
    return hash_words(kinds[~run], left[starts], left[ends])


def text_features(texts: pa.Array) -> np.ndarray:
    """How often each hashed word shape and pair of shapes occurs in every text."""
    data, offsets = text_bytes(texts)
    counts = np.zeros((len(offsets) - 1, FEATURES), np.float32)
    before = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for a, b in windows(data, offsets):
        part = data[a:b]
        starts, ends = word_bounds(part, offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a)
        if not len(starts):
            continue
        found = np.searchsorted(offsets, starts + a, "right") - 1, hash_words(part, starts, ends), _shapes(part, starts, ends)
        row, words, shapes = (np.concatenate(x) for x in zip(before, found))
        new = np.arange(len(row)) >= len(before[0])
        for back in range(1, REPEATED_WITHIN + 1):
            shapes[back:][(words[back:] == words[:-back]) & (row[back:] == row[:-back]) & new[back:]] = back
        follows = (row[1:] == row[:-1]) & new[1:]
        pairs = mix(shapes[1:] * np.uint64(3) + shapes[:-1])[follows]
        column = np.concatenate([mix(shapes[new]), pairs]) % np.uint64(FEATURES)
        first, last = int(found[0][0]), int(row[-1])
        at = np.concatenate([row[new], row[1:][follows]]) - first
        block = np.bincount(at * FEATURES + column.astype(np.int64), minlength=(last - first + 1) * FEATURES)
        counts[first : last + 1] += block.reshape(-1, FEATURES)
        before = tuple(x[-REPEATED_WITHIN:] for x in (row, words, shapes))
    return counts


class Neighbours:
    """Labelled texts in a latent-semantic space, and the votes of those nearest to others."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.prior = float(labels.mean()) if len(labels) else 0.5
        present = (counts > 0).sum(axis=0)
        self.weights = (np.log((1 + len(counts)) / (1 + present)) + 1).astype(np.float32)
        weighted = self._weighted(counts)
        values, vectors = np.linalg.eigh(weighted.T @ weighted)
        self.axes = vectors[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
        vectors = self.vectors(counts)
        known = np.abs(vectors).sum(axis=1) > 0
        self.sample, self.labels = vectors[known], labels[known]

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.sqrt(counts) * self.weights
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-30)

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of texts; zero for texts without words."""
        vectors = self._weighted(counts).astype(np.float32) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)

    def votes(self, counts: np.ndarray) -> np.ndarray:
        """Mean label of the nearest sample texts, weighted by similarity."""
        score = np.full(len(counts), self.prior)
        if not len(self.sample):
            return score
        cosines = self.vectors(counts) @ self.sample.T
        k = min(NEIGHBOURS, len(self.sample))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float) ** SHARPNESS
        total = weights.sum(axis=1)
        voted = total > 0
        score[voted] = (weights * self.labels[nearest]).sum(axis=1)[voted] / total[voted]
        return np.clip(score, 0, 1)


def fit_neighbours(documents: DataFrame, labels: DataFrame) -> Neighbours:
    """Learn from up to ``SAMPLE_TEXTS`` rows of ``labels`` (``doc_id, quality``).

    Labels other than 0 and 1 are ignored, and several labels of a document
    averaged.  Equal texts count once, with their mean label.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    sample = labels.agg(F.avg("quality").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
    sample = broadcast_if_small(stored(sample, "labelled"))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                counts = [pa.array([row.tobytes() for row in text_features(part["text"])], pa.binary())]
                yield pa.RecordBatch.from_arrays([*counts, part["hash"], part["label"]], ["counts", "hash", "label"])

    texts = texts.join(sample, "doc_id").select("text", "label", F.xxhash64("text").alias("hash"))
    described = texts.mapInArrow(describe, "counts binary, hash bigint, label double")
    distinct = described.groupBy("hash").agg(F.first("counts").alias("counts"), F.avg("label").alias("label"))
    rows = distinct.orderBy("hash").limit(SAMPLE_TEXTS).toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, FEATURES)
    return Neighbours(counts, rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text.

    ``score``, from 0 to 1, is higher the likelier label 1 is, and
    ``predicted`` is 1 from ``LEAST_SCORE`` on.  Documents and labels for which
    ``held_out``, a condition on ``doc_id``, is true are not learned from; null
    means false.  Texts without words, null ones included, get the share of
    label 1 in the sample, and 0.5 is the score of all texts when there are no
    labels.  Repeated rows are scored alike; other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = documents.sparkSession.sparkContext.broadcast(fit_neighbours(documents, labels.where(~held_out)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                for at in range(0, part.num_rows, BLOCK_TEXTS):
                    block = part.slice(at, BLOCK_TEXTS)
                    scores = model.value.votes(text_features(block["text"]))
                    predicted = pa.array((scores >= LEAST_SCORE).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [block["doc_id"], block["held_out"], pa.array(scores), predicted], ["doc_id", "held_out", "score", "predicted"]
                    )

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), held_out.alias("held_out"))
    return rows.mapInArrow(score, SCORED)
