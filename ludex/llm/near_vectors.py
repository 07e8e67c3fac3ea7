"""Near-duplicate embeddings by sorted projection passes.

A pass gives each vector the signs of its products with random directions,
concatenated into one number, and sorts all vectors by it.  Vectors at a small
angle agree in the leading signs more often than not, so they come to lie
close together, and only neighbours within a bounded window are compared.
Verified pairs of all passes are united into components.  The denser a label,
the more passes a pair needs to meet, so passes are repeated until new ones
join no more components.  Inside a component every pair is then compared, so
the counts of links are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.components import connected_components
from ludex.llm.storage import stored
from ludex.llm.tiles import compare_in_groups, spanning_links

#: Passes made at a time.  The last ones find nothing new, so there are twice as many at least.
PASSES = 8
SIGNS = 48
#: Neighbours compared with each other; windows overlap by half.
WINDOW_ROWS = 256


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_keys(vectors: np.ndarray, passes: int, seed: int = 0) -> np.ndarray:
    """For each vector and pass, the signs of ``SIGNS`` random projections as one integer."""
    directions = np.random.default_rng(seed).normal(size=(vectors.shape[1], passes * SIGNS))
    signs = (vectors @ directions > 0).reshape(len(vectors), passes, SIGNS)
    return signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))


def _sorted_windows(classes: DataFrame, passes: int, seed: int) -> DataFrame:
    """``id, window`` of every class in every pass; a class lies in two windows."""

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame.vector.map(len)):
                yield pd.DataFrame({"id": part.id, "kind": part.kind, "keys": list(sign_keys(_unit(part.vector), passes, seed))})

    found = classes.select("id", "kind", "vector").mapInPandas(keys, "id bigint, kind bigint, keys array<bigint>")
    order = ["pass", "kind", "key", "id"]
    rows = found.select("id", "kind", F.posexplode("keys").alias("pass", "key"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The position in the sorted table: rows of the parts before, and the row's own number.
    rows = stored(rows.select("id", F.monotonically_increasing_id().alias("at")), "sorted")
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    half = F.floor((F.col("start") + row) / (WINDOW_ROWS // 2))
    placed = rows.withColumn("part", part).join(F.broadcast(starts), "part").select("id", half.alias("half"))
    return placed.select("id", F.explode(F.array("half", F.col("half") - 1)).alias("window"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, passes: int = PASSES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not null and their cosine in
    double precision is at least ``threshold``.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest vec_id reachable,
    and ``kept`` marks the row that has it.  Vectors that are null, zero, or
    hold null or non-finite components, and rows without an id, link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared
    once for all of them.  ``passes`` are made at a time.  Rows that repeat an id are vectors of their own.
    Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("good", F.coalesce(good, F.lit(False))), "vectors")
    usable = rows.where("good")
    kind = F.xxhash64("label", F.size("vector")).alias("kind")
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.select("*", kind, F.monotonically_increasing_id().alias("id")), "classes")

    def compare_window(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in frame.groupby("kind"):
            unit, ids = _unit(part.vector), part.id.to_numpy()
            linked = np.triu(unit @ unit.T >= threshold, 1)
            found += spanning_links(ids, ids, linked) if linked.any() else []
        return pd.DataFrame([(a, b) for a, b in found if a != b], columns=["a", "b"])

    components, joined, before, seed = None, -1, None, 0
    while joined != before:
        windows = _sorted_windows(classes, passes, seed).join(classes.select("id", "kind", "vector"), "id")
        links = windows.groupBy("window").applyInPandas(compare_window, "a bigint, b bigint")
        links = links if components is None else links.union(components)
        components = stored(connected_components(links).toDF("id", "group_id"), "components")
        before, joined, seed = joined, components.where("id != group_id").count(), seed + 1

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        linked = _unit(left.vector) @ _unit(right.vector).T >= threshold
        if left is right:
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"id": left.id, "links": linked @ right.copies.to_numpy()})
        counts = [linked @ right.copies.to_numpy(), linked.T @ left.copies.to_numpy()]
        return pd.DataFrame({"id": pd.concat([left.id, right.id]), "links": np.concatenate(counts)})

    members = components.join(classes.select("id", "first", "copies", "vector"), "id")
    counted = compare_in_groups(members, count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))
    smallest = members.groupBy("group_id").agg(F.min("first").alias("component_id"))
    linked = components.join(smallest, "group_id").join(counted, "id").select("id", "component_id", "links")
    classes = classes.join(linked, "id", "left").select(
        "label",
        "vector",
        F.coalesce("component_id", "first").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = usable.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not good").select("vec_id", F.lit(0).cast("bigint"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
