"""How far the word use of every source lies from that of its language and of the other sources.

Terms are counted once for every (language, source).  For the comparison of
sources, the counts become indicator columns, one for each source and count
that occurs, with a row for every term.  The product of that matrix with its
transpose holds, for any two sources, how many terms have count a in one and
count b in the other.  A divergence only depends on the two counts, so each
such table is priced once per pair of counts, however many terms share it.
The product is taken in blocks of terms and sources; its entries are numbers
of terms in a block and exact in single precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.storage import stored
from ludex.llm.words import hash_words, text_bytes, text_slices, windows, word_bounds
from ludex.runtime import broadcast_if_small

#: A term counts in a language once this many of its documents have it.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Text whose terms are counted together before they are sent.
COUNTED_BYTES = 8 << 20
#: Sources compared in one block, and counts of terms in one block.
TILE_SOURCES = 256
BLOCK_COUNTS = 1 << 18
#: Terms and indicator columns of one matrix product.
PRODUCT_TERMS, PRODUCT_COLUMNS = 8192, 512
#: Terms of a product when their counts hardly repeat.
FREQUENT_TERMS = 8

#: Bytes of terms, A to Z lower-cased; every other byte is a space.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
_TERM_BYTES[65:91] = _TERM_BYTES[97:123] = np.arange(97, 123)
_TERM_BYTES[128:] = np.arange(128, 256)

TALLY = "lang string, source string, term string, occurrences bigint, documents bigint"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, then the row, hash, start and end of every term."""
    data, offsets = text_bytes(texts)
    data = _TERM_BYTES[data]
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for a, b in windows(data, offsets):
        starts, ends = word_bounds(data[a:b], offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a)
        found.append((hash_words(data[a:b], starts, ends), starts + a, ends + a))
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    return data, np.searchsorted(offsets, starts, "right") - 1, hashes, starts, ends


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as a string column."""
    offsets = np.append(0, np.cumsum(ends - starts))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, COUNTED_BYTES):
            data, rows, hashes, starts, ends = _terms(part["text"])
            if not len(hashes):
                continue
            lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, first, term = np.unique(hashes, return_index=True, return_inverse=True)
            pairs, times = np.unique(rows * len(first) + term, return_counts=True)
            keys, place = np.unique(group[pairs // len(first)] * len(first) + pairs % len(first), return_inverse=True)
            group, term = np.divmod(keys, len(first))
            columns = [
                lang.dictionary.take(pa.array(group // len(source.dictionary))),
                source.dictionary.take(pa.array(group % len(source.dictionary))),
                _strings(data, starts[first], ends[first]).take(pa.array(term)).cast(pa.string()),
                pa.array(np.bincount(place, times).astype(np.int64)),
                pa.array(np.bincount(place)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in TALLY.split(", ")])


def _share(count, total):
    """1 + floor(10^9 (count + 1) / total), for columns and arrays, with nothing beyond 1000 times the total."""
    divide = (lambda a: F.call_function("div", a, total)) if isinstance(count, Column) else (lambda a: a // total)
    share, rest = 1, count + 1
    for scale in (1_000_000, 1000, 1):
        share = share + divide(rest * 1000) * scale
        rest = rest * 1000 % total
    return share


def _gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The price of every share in ``p`` against every one in ``q``."""
    return (p[:, None] - q) ** 2 // q


def _product_sizes(largest: np.ndarray, sources: int) -> Iterator[tuple[int, int]]:
    """Cut terms, by rising largest count, so that a product has few columns."""
    few = int(np.searchsorted(largest, max(PRODUCT_COLUMNS, 4 * sources) // sources, "left"))
    cuts = [*range(0, few, PRODUCT_TERMS), *range(few, len(largest), FREQUENT_TERMS), len(largest)]
    return zip(cuts, cuts[1:])


def _priced_tables(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Sums over terms of the price of each source against each other, from terms x sources ``counts``."""
    sources = len(totals)
    priced = np.zeros((sources, sources), np.int64)
    largest = counts.max(axis=1, initial=0)
    order = np.argsort(largest, kind="stable")
    for a, b in _product_sizes(largest[order], sources):
        if a == b:
            continue
        levels = largest[order[b - 1]] + 1
        columns, place = np.unique(counts[order[a:b]] + np.arange(sources) * levels, return_inverse=True)
        indicators = np.zeros((b - a, len(columns)), np.float32)
        indicators[np.repeat(np.arange(b - a), sources), place.ravel()] = 1
        joint = (indicators.T @ indicators).astype(np.int64)
        source, count = np.divmod(columns, levels)
        share = _share(count, totals[source])
        begins = np.searchsorted(source, np.arange(sources))
        priced += np.add.reduceat(np.add.reduceat(joint * _gaps(share, share), begins, axis=0), begins, axis=1)
    return priced


def _compare_sources(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Prices of one block of terms for all pairs of its sources."""
    sources = sources.sort_values("position").reset_index(drop=True)
    terms = int(sources["terms"].iloc[0])
    priced = np.zeros((len(sources), len(sources)), np.int64)
    if terms:
        totals = sources["total"].to_numpy() + terms
        _, row = np.unique(counts["term_id"].to_numpy(), return_inverse=True)
        width = len(sources)
        rows_at_once = max(1, (1 << 22) // width)
        order = np.argsort(row, kind="stable")
        row, column = row[order], np.searchsorted(sources["position"], counts["position"].to_numpy()[order])
        n, seen = counts["occurrences"].to_numpy()[order], int(row[-1]) + 1 if len(row) else 0
        for at in range(0, seen, rows_at_once):
            a, b = np.searchsorted(row, [at, at + rows_at_once])
            block = np.zeros((min(rows_at_once, seen - at), width), np.int64)
            block[row[a:b] - at, column[a:b]] = n[a:b]
            priced += _priced_tables(block, totals)
        # Terms that none of these sources has are not in any block; the first block speaks for all of them.
        none = _share(np.zeros(width, np.int64), totals)
        priced += _gaps(none, none) * ((terms if sources["block"].iloc[0] == 0 else 0) - seen)
    same_tile = sources["i"].iloc[0] == sources["j"].iloc[0]
    tile = sources["tile"].to_numpy()
    g, h = np.nonzero(~np.eye(len(sources), dtype=bool) if same_tile else tile[:, None] != tile)
    names = sources["source"].to_numpy()
    return pd.DataFrame({"lang": sources["lang"].iloc[0], "source": names[g], "item": names[h], "value": priced[g, h]})


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` once for every other tile of sources that theirs is compared with."""
    rows = rows.withColumn("tile", F.floor(F.col("position") / TILE_SOURCES))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("sources") - 1) / TILE_SOURCES))))
    return rows.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergences(documents: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every (lang, source) of ``documents``.

    A term is a run of letters A to Z and characters beyond ASCII, lower-cased
    in A to Z; those in at least ``LEAST_DOCUMENTS`` documents of a language
    are kept.  A source's share p of a kept term is 1 + floor(10^9 (count + 1)
    / (N + V)) for its N occurrences of the language's V kept terms, and its
    price against a share q is floor((p - q)^2 / q).

    Part ``pair`` lists all other sources of the language by the sum of prices
    against their shares.  Part ``term`` lists up to ``TOP_TERMS`` terms that
    the source uses more than its language does, by price.  Equal values are
    ordered by item.  Null texts, languages and sources are empty ones,
    repeated rows count as often as they occur, and a language without kept
    terms has pairs of value 0.  A language with one source has no pairs.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    documents = documents.select(*map(empty, ("lang", "source", "text")))
    tally = documents.mapInArrow(_tally, TALLY).repartition("lang", "term")
    tally = tally.groupBy("lang", "term", "source").agg(*[F.sum(c).alias(c) for c in ("occurrences", "documents")])
    terms = tally.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "occurrences")).alias("uses"),
        F.sum("occurrences").alias("of_lang"),
        F.sum("documents").alias("documents"),
    )
    terms = terms.where(F.col("documents") >= LEAST_DOCUMENTS).withColumn("term_id", F.monotonically_increasing_id())
    terms = terms.select("lang", "term", "term_id", "of_lang", F.posexplode("uses").alias("at", "use"))
    terms = stored(terms.select("lang", "term", "term_id", "of_lang", "at", "use.*"), "terms")

    sums = terms.groupBy("lang", "source").agg(
        F.sum("occurrences").alias("total"), F.count_if(F.col("at") == 0).alias("terms"), F.count("*").alias("counts")
    )
    groups = documents.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").na.fill(0)
    lang = Window.partitionBy("lang")
    groups = groups.select(
        "lang",
        "source",
        "total",
        F.sum("total").over(lang).alias("lang_total"),
        F.sum("terms").over(lang).alias("terms"),
        F.count("*").over(lang).alias("sources"),
        F.floor(F.sum("counts").over(lang) / BLOCK_COUNTS).alias("last_block"),
        (F.row_number().over(lang.orderBy("source")) - 1).cast("bigint").alias("position"),
    )
    groups = stored(groups, "sources")
    uses = terms.join(broadcast_if_small(groups), ["lang", "source"])

    share, usual = _share(F.col("occurrences"), F.col("total") + F.col("terms")), _share(F.col("of_lang"), F.col("lang_total") + F.col("terms"))
    telling = uses.select("lang", "source", F.col("term").alias("item"), share.alias("p"), usual.alias("q")).where("p > q")
    telling = telling.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    by = ["lang", "i", "j", "block"]
    block = F.pmod(F.xxhash64("term_id"), F.col("last_block") + 1).alias("block")
    counts = _in_blocks(uses.select("lang", "term_id", "position", "sources", "occurrences", block)).select(*by, "term_id", "position", "occurrences")
    compared = _in_blocks(groups.toDF(*groups.columns).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), "last_block"))))
    compared = compared.select(*by, "tile", "position", "source", "total", "terms")
    pairs = counts.groupBy(*by).cogroup(compared.groupBy(*by)).applyInPandas(
        _compare_sources, "lang string, source string, item string, value bigint"
    )
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(pairs, "pair").union(_ranked(telling, "term").where(F.col("rank") <= TOP_TERMS))
