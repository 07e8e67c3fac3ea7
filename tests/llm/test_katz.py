"""Katz scores against a plain recursion over counted bigrams."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ludex.llm import katz

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER)), None]


def plain_scores(rows):
    words, pairs = Counter(), Counter()
    for _, text, trained in rows:
        if trained:
            words.update(tokens(text))
            pairs.update(zip(["<begin>", *tokens(text)], tokens(text)))
    factors = lambda c: katz.good_turing([float(sum(n == r for n in c.values())) for r in range(1, 7)])
    of_words, of_pairs = factors(words), factors(pairs)
    cut = lambda n, f: n * f[n] if n <= 5 else n - 5 * (1 - f[5])
    total, before = sum(words.values()), Counter()
    for (h, _), n in pairs.items():
        before[h] += n
    unknown = 1 - sum(cut(n, of_words) for n in words.values()) / total
    word = lambda w: cut(words[w], of_words) / total if words[w] else unknown
    after = defaultdict(list)
    for h, w in pairs:
        after[h].append(w)

    def alpha(h):
        left = 1 - sum(cut(pairs[h, w], of_pairs) / before[h] for w in after[h])
        return left / (1 - sum(word(w) for w in after[h]))

    def probability(h, w):
        if pairs[h, w]:
            return cut(pairs[h, w], of_pairs) / before[h]
        return (alpha(h) if before[h] else 1) * word(w)

    for h in [*list(before)[:20]]:
        assert math.isclose(sum(probability(h, w) for w in words) + alpha(h) * unknown, 1)
    return [
        sum(math.log10(probability(h, w)) for h, w in zip(["<begin>", *tokens(t)], tokens(t))) for _, t, _ in rows
    ]


def test_scores_equal_the_recursion(spark, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", 50)
    vocabulary = "the The of a b c d é ÉX, in on at by".split()
    texts = [" ".join(vocabulary[i * j * j % (3 + i % 10)] for j in range(1, 3 + i % 17)) for i in range(80)]
    texts += [None, "", " \t", "unheard of", "x " * 40]
    rows = [(i if i != 7 else None, t, i % 5 != 0) for i, t in enumerate(texts)]
    rows += rows[3:5]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("score", F.lit("other"))
    found = katz.katz_scores(frame, F.col("learn")).collect()
    assert len(found) == len(rows)
    expected = sorted(zip([-1 if r[0] is None else r[0] for r in rows], plain_scores(rows)))
    for (doc_id, score), row in zip(expected, sorted(found, key=lambda r: -1 if r.doc_id is None else r.doc_id)):
        assert row.doc_id in (doc_id, None) and math.isclose(row.score, score, rel_tol=1e-9)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert katz.katz_scores(empty, F.lit(True)).count() == 0
