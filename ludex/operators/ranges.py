"""Deterministic range buckets: a row's bucket is a pure function of its sort key.

Splitting one large group over many tasks needs every row to know which
slice of the global (group, order) range it falls in, and every part of a
plan must agree on it even when a branch is recomputed.  Spark's range
partitioner samples its input in arrival order, which is not stable after a
shuffle, so two computations of the same plan can draw different bounds.

Here the bounds come from a bottom-k sample: the ``SAMPLE_PER_BUCKET * n``
rows with the smallest hash of their sort key (the same rows whatever their
order, found by one top-k job that keeps k rows per task), sorted and cut
into ``n`` slices on the driver, and the bucket
is a binary search over those bounds written as nested ``CASE`` expressions:
about log2(n) struct comparisons per row, all inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_PER_BUCKET = 20
# Smallest sample drawn (rows reaching the driver: at most this or
# SAMPLE_PER_BUCKET per bucket).  An input with fewer rows is sampled whole,
# which also proves it small.
SAMPLE_MIN = 10_000
# Upper bound on buckets: enough to spread any one group over many tasks,
# small enough that the search expression stays compact in generated code.
MAX_BUCKETS = 256


def bucket_count(df: DataFrame) -> int:
    """Number of range buckets: the session's shuffle partition count, at most ``MAX_BUCKETS``."""
    return min(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1), MAX_BUCKETS)


def _comparable(c: Column, dtype: T.DataType) -> Column:
    # Timestamps compare as microseconds so bounds survive the trip through
    # the driver without any time zone conversion.
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    return c


def _sort_key(row):
    # Ascending with nulls first, as Spark orders the struct comparison below.
    return tuple((v is not None, v) for v in row)


def range_bucket(df: DataFrame, sort_cols: Sequence[Column], n: int | None = None) -> Column:
    """An expression giving each row of ``df`` its bucket in 0..n-1 by ``sort_cols``.

    Runs one small job (the bottom-k hash sample).  Rows in bucket b sort
    before rows in bucket b+1; equal sort keys share a bucket.
    """
    return range_buckets(df, sort_cols, n)[0]


def range_buckets(df: DataFrame, sort_cols: Sequence[Column], n: int | None = None) -> tuple[Column, bool]:
    """As ``range_bucket``, also telling whether ``df`` is small: True when the
    sample holds every row, so the whole input has fewer rows than the
    sample size."""
    n = n or bucket_count(df)
    keyed = df.select(*[c.alias(f"_k{i}") for i, c in enumerate(sort_cols)])
    types = [f.dataType for f in keyed.schema.fields]
    keyed = keyed.select(*[_comparable(F.col(f"_k{i}"), t).alias(f"_k{i}") for i, t in enumerate(types)])
    key_types = [f.dataType for f in keyed.schema.fields]
    names = [f"_k{i}" for i in range(len(sort_cols))]
    row_key = F.struct(*[_comparable(c, t).alias(nm) for c, t, nm in zip(sort_cols, types, names)])
    if n <= 1:
        return F.lit(0), False
    k = max(SAMPLE_PER_BUCKET * n, SAMPLE_MIN)
    hashed = keyed.withColumn("_h", F.xxhash64(*[F.col(nm) for nm in names]))
    picked = hashed.orderBy("_h", *names).limit(k).drop("_h").collect()
    if not picked:
        return F.lit(0), True
    sample = sorted(picked, key=_sort_key)
    bounds = []
    for i in range(1, n):
        b = tuple(sample[(len(sample) * i) // n])
        if not bounds or b != bounds[-1]:
            bounds.append(b)

    def literal(values) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(nm) for v, t, nm in zip(values, key_types, names)])

    def search(lo: int, hi: int) -> Column:
        # Buckets lo..hi; bound j separates bucket j from bucket j+1.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(row_key > literal(bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

    return search(0, len(bounds)), len(picked) < k
