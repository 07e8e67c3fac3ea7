"""Jaccard self-join of documents on word n-grams with PartEnum signatures.

Documents are banded by the size of their n-gram sets.  Two sets of a band
that are similar enough differ in at most k n-grams.  The domain of n-grams is
hashed into groups of three partitions each, so many groups that one of them
holds at most one difference; then two of its three partitions are the same in
both sets.  Hashes of the set's content in two partitions of a group are its
signatures: similar sets share one for certain.

Below ``LEAST_PARTITIONED`` percent the partitions would be so small that many
are empty, and unlike sets would agree in those.  There the signatures are runs
of successive n-grams in hash order: differences are so few that they leave a
run of a known length whole.

Sets that share signatures, directly or through others, form a family, and
exact similarities are computed within families only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.components import connected_components
from ludex.llm.storage import stored
from ludex.llm.tiles import compare_in_groups, spanning_links
from ludex.llm.words import mix, text_slices, word_hashes
from ludex.runtime import broadcast_if_small

PARTITIONS = 3
SUBSETS = ((0, 1), (0, 2), (1, 2))
#: A band reaches from a size to half as much again.
BAND_RATIO = 1.5
LEAST_PARTITIONED = 90
#: About as many runs of a large set are signatures, those with the smallest
#: hashes.  Similar sets share some 80 of them on average at 80 percent.
RUNS = 192


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word n-grams of each text, and the len + 1 positions where each set begins.

    A text with fewer than n words has its whole sequence as its one n-gram,
    a text without words has none.
    """
    words, begins = word_hashes(texts)
    counts = np.diff(begins)
    grams = words.copy()
    for k in range(1, n):
        following = np.zeros_like(words)
        following[: len(words) - k] = words[k:]
        grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + following)
    document = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - begins[document]
    whole = place + n <= counts[document]
    for d in np.flatnonzero((counts > 0) & (counts < n)):
        code = np.full(1, counts[d], np.uint64)
        for w in words[begins[d] : begins[d + 1]]:
            code = mix(code * np.uint64(0x9E3779B97F4A7C15) + w)
        grams[begins[d]], whole[begins[d]] = code[0], True
    grams, document = grams[whole], document[whole]
    order = np.lexsort((grams, document))
    grams, document = grams[order], document[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    grams, document = grams[new], document[new]
    return grams, np.searchsorted(document, np.arange(len(counts) + 1))


class Bands:
    """Size bands for a similarity of at least ``percent`` / 100, and what two sets of one may differ in."""

    def __init__(self, percent: int, largest: int):
        edges = [1]
        while edges[-1] <= largest:
            edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
        self.edges, self.percent = np.array(edges), percent
        self.differ = 2 * (self.edges[1:] - 1) * (100 - percent) // (100 + percent)

    def of(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sets and their bands: the own one, and the next for sets that a larger one in it may match."""
        own = np.searchsorted(self.edges, sizes, "right") - 1
        some = sizes > 0
        reach = some & (own + 1 < len(self.differ))
        reach[reach] = 100 * sizes[reach] >= self.percent * self.edges[own[reach] + 1]
        return [(np.flatnonzero(some), own[some]), (np.flatnonzero(reach), own[reach] + 1)]


def signatures(grams: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets, with the set that each belongs to.

    Bands whose sets may not differ at all have none: equal sets need no search.
    """
    sizes = np.diff(begins)
    bands = Bands(percent, int(sizes.max(initial=0)) * 2)
    found, owners = [], []
    for rows, band in bands.of(sizes):
        rows, band = rows[bands.differ[band] > 0], band[bands.differ[band] > 0]
        if not len(rows):
            continue
        groups = bands.differ[band] // 2 + 1
        slots = np.concatenate([[0], np.cumsum(groups * PARTITIONS)])
        which = np.repeat(np.arange(len(rows)), sizes[rows])
        at = np.arange(len(which)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows]) + begins[rows][which]
        codes = mix(grams[at] + np.uint64(0x5851F42D4C957F2D))
        slot = slots[which] + (codes >> np.uint64(11)).astype(np.int64) % (groups * PARTITIONS)[which]
        content = np.zeros(slots[-1], np.uint64)
        np.add.at(content, slot, mix(codes))
        content = content.reshape(-1, PARTITIONS)
        owner = np.repeat(np.arange(len(rows)), groups)
        group = np.arange(len(owner)) - (slots[:-1] // PARTITIONS)[owner]
        for k, (a, b) in enumerate(SUBSETS):
            place = (band[owner] * 1_000_003 + group) * len(SUBSETS) + k
            found.append(mix(mix(content[:, a] + place.astype(np.uint64)) + content[:, b]))
            owners.append(rows[owner])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def run_signatures(grams: np.ndarray, begins: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of successive n-grams of sets, with the set that each belongs to.

    D differences cut the C common n-grams of two sets into at most D + 1 runs,
    so one has C / (D + 1) or more.  That reaches the long run length for all
    but small unions, whose sets have short runs too.
    """
    sizes = np.diff(begins)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    after = begins[1:][owner] - np.arange(len(grams))
    long, short = -(-percent // (100 - percent)), max(1, -(-percent // (200 - 2 * percent)))
    small = 100 * (long - 1) // (percent - (long - 1) * (100 - percent))
    found, owners = [], []
    for length, most in ((long, None), (short, small)):
        codes = np.full(len(grams), length, np.uint64)
        for k in range(min(length, len(grams))):
            codes[: len(grams) - k] = mix(codes[: len(grams) - k] * np.uint64(0x9E3779B97F4A7C15) + grams[k:])
        if most is None:
            taken = (codes >> np.uint64(11)) * 2.0**-53 * sizes[owner] < RUNS
        else:
            taken = sizes[owner] <= most
        taken &= after >= length
        found.append(codes[taken])
        owners.append(owner[taken])
    return np.concatenate(found), np.concatenate(owners)


def _lists(values: np.ndarray, owners: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owners, kind="stable")
    offsets = np.searchsorted(owners[order], np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[order].view(np.int64)))


def similar_documents(documents: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents link when the Jaccard similarity of their sets of distinct
    word n-grams is at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id reachable by links.  A document with fewer than n words is its whole
    sequence as one n-gram.  Texts that are null or have no words have size 0
    and link with nothing, nor do documents without an id.  Equal sets are
    joined before the search, so copies cost one row each.  Rows that repeat a
    doc_id with different texts connect what each of them links to.  Columns
    besides ``doc_id`` and ``text`` are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sign = signatures if percent >= LEAST_PARTITIONED else run_signatures

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                grams, begins = ngram_sets(part["text"], n)
                found, owners = sign(grams, begins, percent)
                sums = [np.append(np.uint64(0), np.cumsum(mix(grams + np.uint64(s)))) for s in (1, 2)]
                content = [pa.array((x[begins[1:]] - x[begins[:-1]]).view(np.int64)) for x in sums]
                sizes = pa.array(np.diff(begins).astype(np.int64))
                columns = [part["doc_id"], sizes, *content, _lists(found, owners, part.num_rows)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "s1", "s2", "signatures"])

    schema = "doc_id bigint, n_shingles bigint, s1 bigint, s2 bigint, signatures array<bigint>"
    sets = stored(documents.mapInArrow(describe, schema), "sets")
    content = ["n_shingles", "s1", "s2"]
    present = sets.where("n_shingles > 0 and doc_id is not null")
    classes = present.groupBy(*content).agg(F.min("doc_id").alias("class_id"))
    members = stored(present.select("doc_id", *content).join(classes, content).select("doc_id", "class_id"), "classes")

    first = members.where("doc_id = class_id").select("doc_id").distinct()
    searched = present.select("doc_id", F.explode("signatures").alias("signature"))
    shared = searched.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    joined = searched.join(broadcast_if_small(stored(shared.select("signature", "hub"), "shared")), "signature")
    families = connected_components(joined.where("doc_id != hub").select("doc_id", "hub").distinct())
    families = stored(families.join(first, F.col("id") == F.col("doc_id")).select("id", F.col("component_id").alias("group_id")), "families")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                grams, begins = ngram_sets(part["text"], n)
                rows = [grams[a:b].tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays([part["group_id"], part["doc_id"], pa.array(rows, pa.binary())], ["group_id", "id", "grams"])

    texts = documents.join(broadcast_if_small(families), F.col("doc_id") == F.col("id")).select("group_id", "doc_id", "text")
    compared = stored(texts.mapInArrow(sets_of, "group_id bigint, id bigint, grams binary").distinct(), "compared")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        linked = similar_sets(left.grams, right.grams, percent)
        return pd.DataFrame(spanning_links(left.id.to_numpy(), right.id.to_numpy(), linked), columns=["a", "b"])

    links = compare_in_groups(compared, compare, "a bigint, b bigint")
    copies = members.select("doc_id", "class_id")
    found = connected_components(links.union(copies))
    found = found.withColumnRenamed("id", "doc_id")
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_sets(left: pd.Series, right: pd.Series, percent: int) -> np.ndarray:
    """Which sets of ``left`` (packed 64-bit hashes) reach the similarity with which of ``right``.

    Intersections are matrix products over the hashes that several sets hold,
    some columns at a time.
    """
    sets = [np.frombuffer(x, np.uint64) for x in [*left, *right]]
    sizes = np.array([len(x) for x in sets])
    values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    column = np.cumsum(several) - 1
    row = np.repeat(np.arange(len(sets)), sizes)[several[which]]
    which = column[which[several[which]]]
    order = np.argsort(which, kind="stable")
    row, which = row[order], which[order]
    common = np.zeros((len(left), len(right)), np.float32)
    step = max(1, (1 << 21) // len(sets))
    for at in range(0, int(several.sum()), step):
        a, b = np.searchsorted(which, [at, at + step])
        block = np.zeros((len(sets), step), np.float32)
        block[row[a:b], which[a:b] - at] = 1
        common += block[: len(left)] @ block[len(left) :].T
    union = sizes[: len(left), None] + sizes[None, len(left) :] - common
    return 100 * common >= percent * union
