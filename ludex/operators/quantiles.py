"""Exact per-group quantiles without holding a group in memory.

Spark's ``median``/``percentile`` aggregates keep every distinct value of a
group in one task's memory.  A genre that holds two thirds of all games would
then have to fit in one task.  Both strategies here start by counting rows
per (group, value) with a map-side combined aggregate, so a group shrinks to
its distinct values, and then rank those values:

* ``split_groups=True`` (the default): the (group, value) pairs get a
  deterministic range bucket (``ludex.operators.ranges``) so a large group
  spans many buckets and tasks; each bucket's share of each group becomes a
  rank offset and ranks are computed inside each bucket.  No task sees a
  whole group.
* ``split_groups=False``: a running sum over each group's distinct values
  ordered by value (one sorted window task per group, spilling to disk).
  Cheaper for many small groups known to stay small.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.operators.ranges import range_buckets


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    medians: Sequence[str] = (),
    split_groups: bool = True,
    few_groups: bool = False,
) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys`` (nulls ignored).

    ``quantiles`` maps output names to q in [0, 1]; a quantile is the linear
    interpolation between sorted values at 1-based position 1 + q(n - 1).
    Names in ``medians`` are computed as the mean of the two middle values
    for an even count (the textbook median), written ``(a + b) / 2``.
    Groups with no non-null value are absent from the result.
    ``few_groups`` promises a small, bounded number of groups (for example a
    top-n cut), which lets the split strategy broadcast its offsets.
    """
    keys = list(keys)
    pairs = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))
    ranked = _split_ranks(pairs, keys, value, few_groups) if split_groups else _group_ranks(pairs, keys, value)

    # Ranks each quantile needs, as expressions of n.
    wanted = []
    aggs = []
    for name, q in quantiles.items():
        pos = F.lit(1.0) + F.lit(float(q)) * (F.col("_n") - 1)
        if name in medians:
            r_lo = F.floor((F.col("_n") + 1) / 2)
            r_hi = F.ceil((F.col("_n") + 1) / 2)
        else:
            r_lo = F.floor(pos)
            r_hi = F.ceil(pos)
        hit_lo = (F.col("_lo") <= r_lo) & (r_lo <= F.col("_hi"))
        hit_hi = (F.col("_lo") <= r_hi) & (r_hi <= F.col("_hi"))
        wanted.append(hit_lo | hit_hi)
        v_lo = F.max(F.when(hit_lo, F.col(value)))
        v_hi = F.max(F.when(hit_hi, F.col(value)))
        aggs.append((name, q, v_lo.alias(f"_{name}_lo"), v_hi.alias(f"_{name}_hi")))

    needed = ranked.where(F.greatest(*wanted) if len(wanted) > 1 else wanted[0])
    agg_cols = [F.first("_n").alias("_n")]
    for _, _, lo, hi in aggs:
        agg_cols += [lo, hi]
    picked = needed.groupBy(*keys).agg(*agg_cols)

    out = []
    for name, q, _, _ in aggs:
        lo = F.col(f"_{name}_lo").cast("double")
        hi = F.col(f"_{name}_hi").cast("double")
        if name in medians:
            out.append(((lo + hi) / 2).alias(name))
        else:
            pos = F.lit(1.0) + F.lit(float(q)) * (F.col("_n") - 1)
            frac = pos - F.floor(pos)
            out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    return picked.select(*keys, *out)


def _group_ranks(pairs: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rank range [_lo, _hi] of every distinct value within its group, and the group size _n."""
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    return (
        pairs.withColumn("_hi", F.sum("_w").over(running))
        .withColumn("_n", F.sum("_w").over(whole))
        .withColumn("_lo", F.col("_hi") - F.col("_w") + 1)
    )


def _split_ranks(pairs: DataFrame, keys: list[str], value: str, few_groups: bool) -> DataFrame:
    """As ``_group_ranks``, with each group's values spread over range partitions.

    When the bucket sample shows the whole input is small (fewer pairs than
    the sample size), no group can be large and the per-group ranking is used.
    """
    # A deterministic range bucket of (group, value): every branch of the
    # plan agrees on it, and a large group spans many buckets.
    bucket, small = range_buckets(pairs, [*[F.col(k) for k in keys], F.col(value)])
    if small:
        return _group_ranks(pairs, keys, value)
    ranged = pairs.withColumn("_pid", bucket)
    shares = ranged.groupBy("_pid", *keys).agg(F.sum("_w").alias("_pw"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(
        "_pid",
        *keys,
        F.coalesce(F.sum("_pw").over(before), F.lit(0)).alias("_off"),
        F.sum("_pw").over(by_key).alias("_n"),
    )
    # With few groups the offsets table has at most partitions x groups rows.
    if few_groups:
        offsets = F.broadcast(offsets)
    running = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(offsets, ["_pid", *keys])
        .withColumn("_hi", F.col("_off") + F.sum("_w").over(running))
        .withColumn("_lo", F.col("_hi") - F.col("_w") + 1)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str, split_groups: bool = True, few_groups: bool = False
) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(
        df, keys, value, {name: 0.5}, medians=(name,), split_groups=split_groups, few_groups=few_groups
    )


def rank_tolerance(n: int, share: float) -> int:
    """Allowed rank error of an approximate quantile: ``share`` of n, rounded up."""
    return int(math.ceil(n * share))


def exact_medians(df: DataFrame, keys: Sequence[str], values: Mapping[str, str], split_groups: bool = True) -> DataFrame:
    """Exact medians of several columns per group in one pass.

    ``values`` maps output names to columns.  The columns are stacked into
    (measure, value) pairs so one ranking pass serves all of them; the
    result has the group keys and one column per output name.
    """
    keys = list(keys)
    stacked = df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("_measure"), F.col(col).cast("double").alias("_v")) for name, col in values.items()])
        ).alias("_s"),
    ).select(*keys, "_s._measure", "_s._v")
    med = exact_quantiles(stacked, [*keys, "_measure"], "_v", {"_med": 0.5}, medians=("_med",), split_groups=split_groups)
    return med.groupBy(*keys).agg(*[F.max(F.when(F.col("_measure") == name, F.col("_med"))).alias(name) for name in values])
