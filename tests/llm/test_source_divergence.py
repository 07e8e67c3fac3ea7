"""Source divergences against plain loops over all terms and sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ludex.llm import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows):
    """``(lang, source, part, rank) -> (item, value)``."""
    found, documents, uses = {}, defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER)))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(terms.keys())
    for lang, source in uses:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        sources = [s for other, s in uses if other == lang]
        count = {s: [uses[lang, s][t] for t in kept] for s in sources}
        count[None] = [sum(c) for c in zip(*count.values())]
        share = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in count.items()}
        price = lambda p, q: (p - q) ** 2 // q
        pairs = [(-sum(map(price, share[source], share[s])), s.encode()) for s in sources if s != source]
        terms = [(-price(p, q), t.encode()) for t, n, p, q in zip(kept, count[source], share[source], share[None]) if n and p > q]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
            found |= {(lang, source, part, i + 1): (item.decode(), -value) for i, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("tile, block", [(256, 1 << 18), (3, 40)])
def test_equals_plain_loops(spark, monkeypatch, tile, block):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", block)
    chance = random.Random(4)
    words = [f"{a}{b}" for a in ("the", "É", "ßä", "word", "日本") for b in "abcdefghijklmnopqrstuvwxyz"]
    rows = [(None, None, None), ("en", None, "the"), ("xx", "only", "nothing kept"), ("xx", "other", None), ("", "", " \n")]
    for _ in range(400):
        source = min(chance.randrange(12), chance.randrange(12))
        text = chance.choice([" ", ", ", "1"]).join(chance.choices(words, range(len(words), 0, -1), k=chance.randrange(40)))
        rows.append((chance.choice(["en", "en", "de", None]), f"s{source}", text.upper() if chance.random() < 0.2 else text))
    # Long terms that differ only in the order of their halves.
    half, other = "a" * 4096, "b" * 4096
    rows += [("en", "s1", half + other)] * 3 + [("en", "s2", other + half)] * 4 + rows[6:9] * 2
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, term string, total int")
    found = {(r.lang, r.source, r.part, r["rank"]): (r["item"], r.value) for r in source_divergence.source_divergences(frame).collect()}
    assert found == plain(rows)


def test_no_documents(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
