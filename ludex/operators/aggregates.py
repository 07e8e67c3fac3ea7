"""Reusable grouping operators: genre explosion, group statistics, top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions import exact_mean, genre_tokens, round_half_even
from ludex.operators.quantiles import exact_median


def explode_genres(df: DataFrame, drop_unknown: bool, genres_col: str = "Genres", out: str = "Genre") -> DataFrame:
    """One row per game and genre label (a label listed twice gives two rows)."""
    return df.withColumn(out, F.explode(genre_tokens(F.col(genres_col), drop_unknown)))


def clamp(value: int, lo: int, hi: int) -> int:
    """Clamp an integer parameter into [lo, hi]."""
    return max(lo, min(hi, int(value)))


def value_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    count_name: str,
    mean_name: str | None = None,
    median_name: str | None = None,
    min_name: str | None = None,
    max_name: str | None = None,
    places: int | None = None,
    mean_scale: int = 9,
) -> DataFrame:
    """Row count and mean, median, min and max of ``value`` per ``keys``.

    The mean uses an exact decimal sum; the median is exact and distributed
    (``exact_median``).  With ``places`` every statistic is rounded half to
    even at that many decimals.  ``count_name`` counts rows, including rows
    where ``value`` is null.
    """
    keys = list(keys)
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if mean_name:
        aggs.append(exact_mean(F.col(value), mean_scale, places).alias(mean_name))
    if min_name:
        aggs.append(F.min(value).alias(min_name))
    if max_name:
        aggs.append(F.max(value).alias(max_name))
    if not keys:
        # A single global group: give it a constant key so the median joins on it.
        df = df.withColumn("_all", F.lit(1))
        keys = ["_all"]
        out_keys = []
    else:
        out_keys = keys
    base = df.groupBy(*keys).agg(*aggs)
    if median_name:
        med = exact_median(df, keys, value, median_name)
        base = base.join(med, keys, "left")
    cols = [F.col(k) for k in out_keys] + [F.col(count_name)]
    for name in (mean_name, median_name, min_name, max_name):
        if not name:
            continue
        c = F.col(name)
        rounded = places is None or name == mean_name
        cols.append((c.cast("double") if rounded else round_half_even(c, places)).alias(name))
    return base.select(*cols)


def top_groups(df: DataFrame, count_col: str, key: str, n: int) -> DataFrame:
    """The ``n`` largest groups by ``count_col``, ties by ``key`` ascending."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
