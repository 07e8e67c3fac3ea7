"""Language of every word in code-switched text by a linear-chain conditional random field.

The field scores each word by hashed features (its first and last letters,
the letter sequences inside it, and itself as a lexicon entry) and each pair
of neighbours by learned transitions.  Forward-backward sums give every word
the probability of each language; a document's language is the one with the
largest sum over its words.

The field is fitted to a bounded sample of labelled documents.  As a document
carries one label, training texts are cut into runs that are dealt into mixed
sequences, which is how the field gets to see switches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.words import LOWER, hash_words, mix, text_bytes, text_slices, windows, word_bounds

FEATURES = 1 << 16
#: Most documents per language, and most languages (the most frequent), that the fit looks at.
SAMPLE_DOCUMENTS = 60
MAX_LANGUAGES = 64
RUN_WORDS = 12
STEPS = 60
#: Words are scored in this many lanes side by side.
LANES = 256
UNDETERMINED = "und"
#: Bytes of text labelled together.
TEXT_AT_ONCE = 1 << 19


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, and the word that each belongs to, in order of words."""
    lengths = ends - starts
    word = np.repeat(np.arange(len(starts)), lengths)
    place = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = LOWER[data[starts[word] + place]].astype(np.uint64)
    after = lengths[word] - 1 - place
    codes, owners, gram = [], [], letters.copy()
    for n in range(1, 5):
        if n > 1:
            following = np.zeros_like(letters)
            following[: len(letters) - n + 1] = letters[n - 1 :]
            gram = gram * np.uint64(257) + following
        fits = after >= n - 1
        codes.append(gram[fits] + np.uint64(n << 40))
        owners.append(word[fits])
        if n in (2, 3):
            for kind, edge in ((5, fits & (place == 0)), (6, after == n - 1)):
                codes.append(gram[edge] + np.uint64((kind * 8 + n) << 40))
                owners.append(word[edge])
    if len(starts):
        lexicon = np.add.reduceat(mix(letters + (place.astype(np.uint64) << np.uint64(8))), np.cumsum(lengths) - lengths)
        codes.append(mix(lexicon))
        owners.append(np.arange(len(starts)))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return (mix(np.concatenate(codes)) % np.uint64(FEATURES)).astype(np.int64)[order], owners[order]


@dataclass
class Words:
    """Words of several texts: features of the distinct ones, and which of them follow each other."""

    features: np.ndarray
    owners: np.ndarray
    distinct: int
    which: np.ndarray
    begins: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """``begins`` are the len + 1 positions where each text's words begin."""
    data, offsets = text_bytes(texts)
    found = [np.zeros((2, 0), np.int64)]
    hashes = [np.zeros(0, np.uint64)]
    for a, b in windows(data, offsets):
        cuts = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
        starts, ends = word_bounds(data[a:b], cuts)
        hashes.append(hash_words(data[a:b], starts, ends))
        found.append(np.stack([starts, ends]) + a)
    starts, ends = np.concatenate(found, axis=1)
    _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    features, owners = word_features(data, starts[first], ends[first])
    return Words(features, owners, len(first), which, np.searchsorted(starts, offsets))


@dataclass
class Field:
    """A fitted field: languages, feature weights and transition scores."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        if not words.distinct:
            return np.zeros((0, len(self.languages)))
        firsts = np.searchsorted(words.owners, np.arange(words.distinct))
        return np.add.reduceat(self.weights[words.features], firsts, axis=0)[words.which]

    def marginals(self, words: Words) -> np.ndarray:
        """Probability of each language for each word."""
        return forward_backward(self.scores(words), self.transitions, words.begins[:-1])[0]


def _normalised(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(x.sum(axis=-1, keepdims=True), 1e-300)


def _sweep(weights: np.ndarray, step: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the normalised sum over all labellings of the words before it and itself.

    The words are laid out in lanes that advance together.  The first sweep
    carries what each lane does to any state that enters it, the second starts
    from the states that do enter.
    """
    n, k = weights.shape
    length = -(-n // LANES)
    padded = np.ones((LANES * length, k))
    padded[:n] = weights
    opens = np.zeros(LANES * length, bool)
    opens[first] = True
    lanes = padded.reshape(LANES, length, k).transpose(1, 0, 2).copy()
    opens = opens.reshape(LANES, length).T.copy()
    carry = np.broadcast_to(np.eye(k), (LANES, k, k)).copy()
    for t in range(length):
        carry = carry @ step
        if opens[t].any():
            carry[opens[t]] = 1.0
        carry *= lanes[t][:, None, :]
        carry /= carry.sum(axis=(1, 2), keepdims=True)
    state = np.empty((LANES, k))
    entering = np.full(k, 1.0 / k)
    for lane in range(LANES):
        state[lane] = entering
        entering = _normalised(entering @ carry[lane])
    out = np.empty((length, LANES, k))
    for t in range(length):
        state = state @ step
        state[opens[t]] = 1.0
        state *= lanes[t]
        state /= state.sum(axis=1, keepdims=True)
        out[t] = state
    return out.transpose(1, 0, 2).reshape(-1, k)[:n]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every word, and the expected number of each transition."""
    n, k = scores.shape
    if not n:
        return np.zeros((0, k)), np.zeros((k, k))
    weights, step = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-30, np.exp(transitions)
    begins = np.unique(begins[begins < n])
    forward = _sweep(weights, step, begins)
    # Backwards, a sequence begins at its last word.
    lasts = n - np.append(begins[1:], n)
    backward = _sweep(weights[::-1], step.T, lasts)[::-1]
    marginals = _normalised(forward * backward / weights)
    inner = np.ones(n - 1, bool)
    inner[begins[begins > 0] - 1] = False
    left, right = forward[:-1][inner], backward[1:][inner]
    total = np.einsum("ti,ij,tj->t", left, step, right, optimize=True)
    return marginals, step * ((left / total[:, None]).T @ right)


def fit(texts: list[str], labels: list[str], seed: int = 0) -> Field:
    """Fit a field to labelled texts by maximum likelihood with Adam steps."""
    languages = sorted(set(labels))
    words = find_words(pa.array(texts, pa.string()))
    k, n, begins = len(languages), len(words.which), words.begins
    label = np.repeat([languages.index(x) for x in labels], np.diff(begins))
    field = Field(languages, np.zeros((FEATURES, k)), np.zeros((k, k)))
    if n < 2 or k < 2:
        return field
    # Runs of a text's words, shuffled into new neighbourhoods.
    run = np.repeat(np.arange(len(texts)), np.diff(begins)) * (n // RUN_WORDS + 1) + np.arange(n) // RUN_WORDS
    random = np.random.default_rng(seed)
    _, run = np.unique(run, return_inverse=True)
    order = np.argsort(random.permutation(run.max() + 1)[run], kind="stable")
    label = label[order]
    truth = np.zeros((n, k))
    truth[np.arange(n), label] = 1
    seen = np.zeros((k, k))
    np.add.at(seen, (label[:-1], label[1:]), 1)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (field.weights, field.transitions)]
    for step in range(1, STEPS + 1):
        marginals, moves = forward_backward(field.scores(words)[order], field.transitions, np.zeros(1, np.int64))
        error = np.empty_like(truth)
        error[order] = truth - marginals
        of_word = [np.bincount(words.which, error[:, j], words.distinct) for j in range(k)]
        slope = np.stack([np.bincount(words.features, e[words.owners], FEATURES) for e in of_word], axis=1)
        for x, gradient, (m, v) in zip((field.weights, field.transitions), (slope / n - 1e-7 * field.weights, (seen - moves) / n), moments):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            x += 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return field


def fit_to_sample(documents: DataFrame, documents_per_language: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit a field to the ``documents_per_language`` different whole texts of each language that a hash of the text picks."""
    labelled = documents.where("text is not null and lang is not null")
    top = [r[0] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()]
    picked = labelled.where(F.col("lang").isin(top)).select("lang", "text", F.xxhash64("text").alias("h"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    hashes = picked.select("lang", "h").distinct().withColumn("place", place).where(F.col("place") <= documents_per_language)
    sample = picked.join(F.broadcast(hashes.select("lang", "h")), ["lang", "h"]).dropDuplicates(["lang", "h"])
    rows = sorted(sample.select("lang", "text").collect())
    return fit([r.text for r in rows], [r.lang for r in rows])


def label_words(documents: DataFrame, field: Field) -> DataFrame:
    """``doc_id, lang_pred, score, runs``: the language of every whole text and of the words in it.

    ``runs`` are the ``lang`` and ``words`` of successive runs of words that
    most likely share a language.  ``score`` is the mean probability of
    ``lang_pred`` over all words.  Texts that are null or have no letter are
    ``und`` with score 0.  Other columns than ``doc_id`` and ``text`` are ignored, repeated rows are labelled each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        names = np.array(field.languages or [UNDETERMINED], object)
        for batch in batches:
            for part in text_slices(batch, TEXT_AT_ONCE):
                words = find_words(part["text"])
                n, begins = len(words.which), words.begins
                marginals = field.marginals(words) if field.languages else np.zeros((n, 1))
                sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(marginals, axis=0)])
                sums = sums[begins[1:]] - sums[begins[:-1]]
                share = sums.max(axis=1) / np.maximum(np.diff(begins), 1)
                best = marginals.argmax(axis=1) if n else np.zeros(0, np.int64)
                new = np.ones(n, bool)
                new[1:] = best[1:] != best[:-1]
                new[begins[begins < n]] = True
                at = np.flatnonzero(new)
                runs = pa.StructArray.from_arrays(
                    [pa.array(names[best[at]], pa.string()), pa.array(np.diff(np.append(at, n)))], ["lang", "words"]
                )
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, begins).astype(np.int32)), runs)
                columns = [part["doc_id"], part["lettered"], pa.array(names[sums.argmax(axis=1)], pa.string()), pa.array(np.clip(share, 0, 1)), runs]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lettered", "lang_pred", "score", "runs"])

    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), lettered)
    schema = "doc_id bigint, lettered boolean, lang_pred string, score double, runs array<struct<lang: string, words: bigint>>"
    return rows.mapInArrow(label, schema).select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        "runs",
    )
