"""Katz backoff scores of whole texts under a bigram model counted from the same corpus.

Documents are packed into blocks of about a million tokens.  Each block asks
for the corpus-wide counts of the distinct words and bigrams that occur in it,
one packed request per range of hashes, so a word costs one entry per block
however frequent it is.  The counts come back into a table partitioned by
kind, from which every token is evaluated recursively:

    P(w | h) = d(c(hw)) c(hw) / c(h)     if the bigram was seen in training
             = alpha(h) P(w)              otherwise
    P(w)     = d(c(w)) c(w) / N           if the word was seen in training
             = what these leave over      for the event "any other word"

d are Good-Turing discounts for counts up to ``LARGEST_DISCOUNTED``; larger
counts lose as many occurrences as that one does, so every history keeps some
probability for unseen words.  alpha(h) is exact: the probability that h's
seen words leave, over the probability that P gives to all others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.llm.words import mix, text_slices, word_hashes

LARGEST_DISCOUNTED = 5
BLOCK_TOKENS = 1 << 20
#: What a task that adds up counts is meant to get from all blocks.
RANGE_TOKENS = 1 << 20
END, BEGIN = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)

BLOCK = "block bigint, tokens binary, lengths binary, vocabulary binary, trained binary, doc_ids array<bigint>"
WORD, BIGRAM = "word", "bigram"
ANSWER = "kind string, range bigint, block bigint, totals binary, owned binary, statistics array<bigint>"


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, held = [], 0

    def block() -> pa.RecordBatch:
        words, counts, trained, ids = zip(*waiting)
        words, counts, trained = np.concatenate(words), np.concatenate(counts), np.concatenate(trained)
        lengths = counts + 1
        tokens = np.full(lengths.sum(), END)
        inner = np.ones(len(tokens), bool)
        inner[np.cumsum(lengths) - 1] = False
        tokens[inner] = words
        vocabulary, tokens = np.unique(tokens, return_inverse=True)
        packed = [tokens.astype(np.uint32), lengths.astype(np.uint32), vocabulary, trained]
        columns = [pa.array([uuid.uuid4().int >> 65]), *[pa.array([x.tobytes()], pa.binary()) for x in packed]]
        columns.append(pa.array([[i for part in ids for i in part]], pa.list_(pa.int64())))
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in BLOCK.split(", ")])

    for batch in batches:
        for part in text_slices(batch):
            words, begins = word_hashes(part["text"])
            trained = part["trained"].to_numpy(zero_copy_only=False).astype(np.uint8)
            waiting.append((words, np.diff(begins), trained, part["doc_id"].to_pylist()))
            held += len(words) + part.num_rows
            if held >= BLOCK_TOKENS:
                yield block()
                waiting, held = [], 0
    if waiting:
        yield block()


class Block:
    """A block's tokens as positions in its vocabulary, and its distinct bigrams."""

    def __init__(self, row):
        self.id, self.doc_ids = int(row.block), row.doc_ids
        self.tokens = np.frombuffer(row.tokens, np.uint32).astype(np.int64)
        self.lengths = np.frombuffer(row.lengths, np.uint32).astype(np.int64)
        self.trained = np.frombuffer(row.trained, np.uint8).astype(bool)
        self.words = np.append(np.frombuffer(row.vocabulary, np.uint64), BEGIN)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.histories = np.append(0, self.tokens[:-1])
        self.histories[np.cumsum(self.lengths) - self.lengths] = len(self.words) - 1
        keys = mix(self.words[self.histories] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens])
        self.bigrams, self.first, self.bigram = np.unique(keys, return_index=True, return_inverse=True)


def _by_range(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """Non-empty ranges of sorted keys with equal leading bits: the bits, from, to."""
    ranges = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(keys))):
        yield int(ranges[a]), int(a), int(b)


def _requests(blocks: DataFrame, bits: int) -> DataFrame:
    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                block = Block(row)
                learned = block.trained[block.document]
                for kind, keys, which in ((WORD, block.words[:-1], block.tokens), (BIGRAM, block.bigrams, block.bigram)):
                    counts = np.bincount(which[learned], minlength=len(keys)).astype(np.uint32)
                    parts = [(kind, r, block.id, keys[a:b].tobytes(), counts[a:b].tobytes()) for r, a, b in _by_range(keys, bits)]
                    yield pd.DataFrame(parts, columns=["kind", "range", "block", "keys", "counts"])

    return blocks.mapInPandas(ask, "kind string, range bigint, block bigint, keys binary, counts binary")


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Corpus-wide counts of one range for each block that asked, and the range's own statistics.

    ``owned`` marks for one of the blocks that have a key that it speaks for it.
    """
    keys = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
    _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(which, counts)
    owned = np.zeros(len(which), np.uint8)
    owned[first] = 1
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    answers = [x.tobytes() for x in np.split(totals[which].astype(np.uint64), cuts)]
    seen = np.minimum(totals, LARGEST_DISCOUNTED + 2).astype(np.int64)
    types = np.bincount(seen, minlength=LARGEST_DISCOUNTED + 3)[1:].tolist()
    return rows[["kind", "range", "block"]].assign(
        totals=answers,
        owned=[x.tobytes() for x in np.split(owned, cuts)],
        statistics=[[*types, int(totals.sum())], *[None] * (len(rows) - 1)],
    )


def good_turing(of: np.ndarray) -> np.ndarray:
    """Discount factors for counts 0 to ``LARGEST_DISCOUNTED`` from the numbers ``of`` types seen 1, 2, ... times.

    Where the numbers are too few to give factors between 0 and 1, half an
    occurrence is taken from each count.
    """
    k = LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (k + 1) * of[k] / of[0]
        factors = ((r + 1) * of[1 : k + 1] / (r * of[:k]) - tail) / (1 - tail)
    usable = np.isfinite(factors) & (factors > 0) & (factors < 1)
    return np.append(0, np.where(usable, factors, 1 - 0.5 / r))


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    k = LARGEST_DISCOUNTED
    small = np.minimum(counts, k).astype(np.int64)
    return np.where(counts > k, counts - k * (1 - factors[k]), factors[small] * counts)


class Model:
    """What all blocks need to know: totals and discounts."""

    def __init__(self, statistics: dict[str, list[int]], texts: int):
        words, bigrams = (np.array(statistics.get(k, [0] * (LARGEST_DISCOUNTED + 3)), float) for k in (WORD, BIGRAM))
        self.texts, self.total, self.types = texts, words[-1], words[:-1].sum()
        self.words, self.bigrams = good_turing(words[:-2]), good_turing(bigrams[:-2])
        # Discounted occurrences of all words, the large counts' too.
        lost = (np.arange(1, LARGEST_DISCOUNTED + 1) * (1 - self.words[1:]) * words[:LARGEST_DISCOUNTED]).sum()
        lost += LARGEST_DISCOUNTED * (1 - self.words[-1]) * words[LARGEST_DISCOUNTED : LARGEST_DISCOUNTED + 2].sum()
        self.unknown = lost / self.total if self.total else 1.0

    def word(self, counts: np.ndarray) -> np.ndarray:
        """P(w) for words seen ``counts`` times."""
        return np.where(counts > 0, discounted(counts, self.words) / max(self.total, 1), self.unknown)


def _totals(answers: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray]:
    mine = answers[answers["kind"] == kind].sort_values("range")
    return np.frombuffer(b"".join(mine["totals"]), np.uint64).astype(float), np.frombuffer(b"".join(mine["owned"]), bool)


SCORED = (
    "range bigint, block bigint, histories binary, seen binary, lower binary, asked binary, askers binary, "
    "document bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _score_block(block: Block, answers: pd.DataFrame, model: Model, bits: int) -> pd.DataFrame:
    """The block's documents with their scores but for the backoff weights, and per range of
    histories what the block knows of their weights and which documents need them."""
    words, _ = _totals(answers, WORD)
    bigrams, owned = _totals(answers, BIGRAM)
    before = np.append(words, model.texts)[block.histories]
    single, seen = model.word(words)[block.tokens], bigrams[block.bigram] > 0
    with np.errstate(divide="ignore", invalid="ignore"):
        pair = discounted(bigrams, model.bigrams)[block.bigram] / before
    logs = np.log10(np.where(seen, pair, single))
    base = np.log10((words + 0.1) / (model.total + 0.1 * (model.types + 1)))[block.tokens]
    n = len(block.lengths)
    per_document = lambda values: np.bincount(block.document, values, n)
    documents = pd.DataFrame(
        {
            "block": block.id, "document": np.arange(n), "doc_id": pd.array(block.doc_ids, "Int64"), "held_out": ~block.trained,
            "n_tokens": block.lengths, "n_known": per_document(words[block.tokens] > 0).astype(int),
            "base_score": per_document(base), "score": per_document(logs),
        }
    )

    mine = block.first[owned & (bigrams > 0)]
    order = np.argsort(block.words)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    mass = np.bincount(rank[block.histories[mine]], pair[mine], len(order))
    lower = np.bincount(rank[block.histories[mine]], single[mine], len(order))
    needs = np.flatnonzero(~seen & (before > 0))
    needs = needs[np.argsort(rank[block.histories[needs]], kind="stable")]
    asked, askers = rank[block.histories[needs]], block.document[needs]
    parts = []
    for r, a, b in _by_range(block.words[order], bits):
        x, y = np.searchsorted(asked, [a, b])
        arrays = (block.words[order][a:b], mass[a:b], lower[a:b], (asked[x:y] - a).astype(np.uint32), askers[x:y].astype(np.uint32))
        parts.append((r, block.id, *[v.tobytes() for v in arrays]))
    histories = pd.DataFrame(parts, columns=["range", "block", "histories", "seen", "lower", "asked", "askers"])
    return pd.concat([documents, histories]).reindex(columns=[c.split()[0] for c in SCORED.split(", ")])


def _back_off(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of log10 alpha(h) for each document over its unseen bigrams in one range of histories.

    One row for each block that asks, its documents packed.
    """
    join = lambda name, kind: [np.frombuffer(x, kind) for x in rows[name]]
    histories = join("histories", np.uint64)
    _, which = np.unique(np.concatenate(histories), return_inverse=True)
    left = 1 - np.bincount(which, np.concatenate(join("seen", float)))
    others = 1 - np.bincount(which, np.concatenate(join("lower", float)))
    logs = np.log10(left / others)[which]
    start, out = 0, []
    for block, keys, asked, askers in zip(rows["block"], histories, join("asked", np.uint32), join("askers", np.uint32)):
        documents, place = np.unique(askers, return_inverse=True)
        sums = np.bincount(place, logs[start + asked.astype(int)], len(documents))
        out.append((block, documents.tobytes(), sums.tobytes()))
        start += len(keys)
    return pd.DataFrame(out, columns=["block", "documents", "alphas"])


def _add_alphas(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of a block's documents over all ranges."""
    documents = np.frombuffer(b"".join(rows["documents"]), np.uint32).astype(int)
    sums = np.bincount(documents, np.frombuffer(b"".join(rows["alphas"]), float))
    found = np.unique(documents)
    return pd.DataFrame({"block": rows["block"].iloc[0], "document": found, "alpha": sums[found]})


def katz_scores(documents: DataFrame, trained: Column) -> DataFrame:
    """log10 probability of every whole text under the model learned where ``trained`` holds.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Tokens are the words of the text, A to Z lower-cased, and one end
    mark; a null or empty text is the end mark alone.  ``base_score`` is the
    score under single words with 0.1 added to every count.  A row for which
    ``trained`` is null is learned from.  Repeated rows count as often as they
    occur, and columns besides ``doc_id`` and ``text`` are ignored.  With
    nothing to learn from, every token is the one unknown word.
    """
    spark = documents.sparkSession
    learned = F.coalesce(trained, F.lit(True)).alias("trained")
    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), learned)
    blocks = stored(rows.mapInArrow(_pack_blocks, BLOCK), "blocks")
    texts = rows.where("trained").count()
    size = blocks.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    bits = int(np.ceil(np.log2(max(size / RANGE_TOKENS, int(spark.conf.get("spark.sql.shuffle.partitions"))))))

    answers = _requests(blocks, bits).groupBy("kind", "range").applyInPandas(_add_up, ANSWER)
    counts = stored(answers, "ngram-counts", partition_by="kind")
    sums = [F.sum(F.get("statistics", F.lit(i))) for i in range(LARGEST_DISCOUNTED + 3)]
    model = Model({r[0]: list(r[1:]) for r in counts.groupBy("kind").agg(*sums).collect()}, texts)

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return _score_block(Block(next(block.itertuples())), answers, model, bits)

    scored = blocks.groupBy("block").cogroup(counts.drop("statistics").groupBy("block")).applyInPandas(score, SCORED)
    scored = stored(scored, "scored")
    alphas = scored.where("document is null").groupBy("range").applyInPandas(
        _back_off, "block bigint, documents binary, alphas binary"
    )
    alphas = alphas.where("octet_length(documents) > 0").groupBy("block").applyInPandas(
        _add_alphas, "block bigint, document bigint, alpha double"
    )
    return scored.where("document is not null").join(alphas, ["block", "document"], "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(int(model.total)).cast("bigint").alias("train_tokens"),
        "base_score",
        (F.col("score") + F.coalesce("alpha", F.lit(0.0))).alias("score"),
    )
