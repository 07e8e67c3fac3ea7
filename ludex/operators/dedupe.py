"""Keep-first and keep-last per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: every map task already reduces a
    key to its single best row, so a key that holds a large share of all rows
    (a hot title) costs one row per map task in the shuffle, not all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the last by ``order``."""
    return keep_first(df, keys, [_reverse(c) for c in order])


def _reverse(c: Column) -> Column:
    # Ascending-nulls-first reversed is descending-nulls-last.
    return c.desc_nulls_last()
