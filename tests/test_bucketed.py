"""Tables in buckets: what an update rewrites, and what readers see when it stops halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.operators.dedupe import keep_last
from ludex.sources import bucketed
from ludex.sources.publish import read_published

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def later(current, fresh):
    return keep_last(current.union(fresh), ["k"], [F.col("v")])


def content(spark, target):
    return sorted(tuple(r) for r in bucketed.read_buckets(spark, target, SCHEMA).collect())


def paths(spark, target):
    return {r.bucket: r.path for r in read_published(spark, target).collect()}


def test_updates_rewrite_only_the_buckets_they_touch(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    rows = {f"k{i}": i for i in range(200)}
    bucketed.replace_buckets(spark.createDataFrame(list(rows.items()), SCHEMA), target, "k")
    before = paths(spark, target)
    fresh = {"k7": 1000, "new": 5, "k9": -1}
    bucketed.update_buckets(spark.createDataFrame(list(fresh.items()), SCHEMA), target, "k", SCHEMA, later, "step-1")
    rows |= {"k7": 1000, "new": 5}
    assert content(spark, target) == sorted(rows.items())
    after = paths(spark, target)
    assert len(after) == bucketed.LEAST_BUCKETS and 1 <= sum(after[b] != before[b] for b in after) <= 3

    # A step that is run again changes nothing, whatever it is given.
    bucketed.update_buckets(spark.createDataFrame([("k1", 9999)], SCHEMA), target, "k", SCHEMA, later, "step-1")
    assert content(spark, target) == sorted(rows.items())

    def stopped(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(bucketed, "publish", stopped)
        bucketed.update_buckets(spark.createDataFrame([("k1", 9999)], SCHEMA), target, "k", SCHEMA, later)
    assert content(spark, target) == sorted(rows.items()) and paths(spark, target) == after


def test_a_table_that_has_grown_is_dealt_anew(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    bucketed.replace_buckets(spark.createDataFrame([], SCHEMA), target, "k")
    assert content(spark, target) == []
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 5)
    for start in (0, 400, 800):
        bucketed.update_buckets(spark.createDataFrame([(f"k{i}", i) for i in range(start, start + 400)], SCHEMA), target, "k", SCHEMA, later)
    # Dealt for 800 rows by the second update, and not yet too full after the third.
    assert len(paths(spark, target)) == 800 // 5
    assert content(spark, target) == sorted((f"k{i}", i) for i in range(1200))
