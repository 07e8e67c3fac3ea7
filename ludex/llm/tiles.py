"""Comparing the members of groups of any size with each other, tile by tile."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a tile, and members of small groups that one task call is given.
TILE_ROWS = 1024
BIN_ROWS = 512


def compare_in_groups(members: DataFrame, compare: Callable, schema: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Apply ``compare(left, right)`` to all tile pairs of every group.

    ``members`` has ``group_id, id`` and what ``compare`` needs; ids are
    distinct.  A group is dealt into tiles by a hash of the ids, and each pair
    of tiles is a call of its own, so no task holds a whole large group and no
    pair of members becomes a row.  Small groups are one tile each and share
    calls.  ``compare`` gets two pandas frames, the same object twice for a
    tile against itself, and returns one with ``schema``'s columns.
    """
    sizes = members.groupBy("group_id").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    bins = max(1, members.count() // BIN_ROWS)
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile")
    dealt = members.join(sizes, "group_id").select("*", tile)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    pair = [F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")]
    dealt = dealt.select("*", *pair).withColumn(
        "call",
        F.when(F.col("tiles") == 1, F.struct(F.pmod(F.xxhash64("group_id"), F.lit(bins)).alias("g"), F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
        .otherwise(F.struct(F.col("group_id").alias("g"), "i", "j")),
    )

    def call(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, i, j), part in rows.groupby(["group_id", "i", "j"], sort=False):
            left = part[part.tile == i].reset_index(drop=True)
            right = left if i == j else part[part.tile == j].reset_index(drop=True)
            if len(left) and len(right) and (i != j or len(left) > 1):
                found.append(compare(left, right))
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    return dealt.drop("other", "tiles").groupBy("call").applyInPandas(call, schema)


def spanning_links(left: np.ndarray, right: np.ndarray, linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """A few of the links ``linked[a, b]`` between ids ``left[a]`` and ``right[b]`` that connect
    the same ids as all of them: at most one for every id."""
    size = len(left) + len(right)
    label, before = np.arange(size), None
    rows, columns = np.nonzero(linked)
    columns = columns + len(left)
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, rows, before[columns])
        np.minimum.at(label, columns, before[rows])
        label = label[label]
    ids = np.concatenate([left, right])
    for k in np.flatnonzero(label != np.arange(size)):
        yield int(ids[k]), int(ids[label[k]])
