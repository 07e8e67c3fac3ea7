"""Whitened embeddings: their leading principal components, each with variance one.

Sums and covariances are added up over all rows in tasks; only tables with an
entry for each pair of dimensions reach the driver.  The eigenvectors come from
``contour``, whose intervals are solved as separate tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm import contour

#: Components returned at most.
COMPONENTS = 32
#: Entries become integers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Scaled entries beyond this are set to it, so that they stay exact.
LARGEST = 2.0**52
#: Rows handled at once.
SLICE_ROWS = 8192

WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def _integers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of usable vectors, their sizes, and the integer entries of all of them in order."""
    vectors = batch["embedding"]
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    usable = (sizes > 0) & (np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) == 0)
    with np.errstate(over="ignore"):
        scaled = np.clip(np.floor(SCALE * values[usable[row]]), -LARGEST, LARGEST)
    return np.flatnonzero(usable), sizes[usable], scaled.astype(np.int64) + SHIFT


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with the rows and integer entries of their vectors of ``size`` entries."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(at, SLICE_ROWS)
            rows, sizes, values = _integers(part)
            fits = sizes == size
            if fits.any():
                yield part, rows[fits], values[np.repeat(fits, sizes)].reshape(-1, size)


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        _, sizes, values = _integers(batch)
        for size in np.unique(sizes):
            block = values[np.repeat(sizes == size, sizes)].reshape(-1, size)
            before = sums.get(size, (0, 0))
            sums[size] = (before[0] + len(block), before[1] + block.sum(axis=0))
    for size, (n, total) in sums.items():
        columns = [np.full(size, size), np.arange(size), np.full(size, n), total]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["size", "place", "n", "total"])


class Centred:
    """Vectors minus the mean of the ``n`` whose sums are ``sums``, without losing digits of large entries."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, sums
        self.whole = np.array([s // n for s in sums])
        self.part = np.array([s % n / n for s in sums])

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.part

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum over dimensions of (n x - S)^2, exact; null beyond a BIGINT."""
        rest = [s % self.n for s in self.sums]
        near = ((self.n * self(vectors)) ** 2).sum(axis=1) < 9.2e18
        apart = self.n * (vectors[near] - self.whole) - np.array(rest)
        exact = np.zeros(len(vectors), np.int64)
        exact[near] = (apart**2).sum(axis=1)
        return pa.array(exact, mask=~near)


def _covariance(vectors: DataFrame, size: int, columns: int, centred: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Covariance, with divisor ``n``, of the ``columns`` centred values that ``centred`` gives for each vector."""
    upper = np.triu_indices(columns)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns, columns))
        for _, _, block in _matrices(batches, size):
            values = centred(block)
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["entry", "total"])

    sums = vectors.mapInArrow(products, "entry bigint, total double").groupBy("entry").agg(F.sum("total").alias("total")).toPandas()
    covariance = np.zeros((columns, columns))
    at = sums["entry"].to_numpy()
    covariance[upper[0][at], upper[1][at]] = covariance[upper[1][at], upper[0][at]] = sums["total"] / n
    return covariance


def _solve_apart(vectors: DataFrame, covariance: np.ndarray) -> Callable:
    """Solves eigenvalue intervals in a task each."""
    spark = vectors.sparkSession
    matrix = spark.sparkContext.broadcast(covariance)

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low, high, count in frame.itertuples(index=False):
                values, found = contour.interval_pairs(matrix.value, low, high, count)
                yield pd.DataFrame({"value": values, "vector": list(found.T)})

    def solve(intervals: list[tuple[float, float, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
        rows = spark.createDataFrame(intervals, "low double, high double, count int").repartition(len(intervals))
        solved = rows.mapInPandas(pairs, "value double, vector array<double>").orderBy("value").toPandas()
        return [(solved["value"].to_numpy(), np.array(solved["vector"].tolist()).T)]

    return solve


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` of every usable vector.

    A vector with entries c is used as x = floor(64 c) + 1000000.  V is the
    covariance of all n vectors x.  ``whitened`` is x minus the mean, projected
    on the unit eigenvector of V's component-th largest eigenvalue and divided
    by the root of that eigenvalue; ``explained`` is the eigenvalue's share of
    V's trace.  ``deviation`` is the sum over dimensions of (n x - sum of
    x)^2, or null where a BIGINT cannot hold it.  ``identity_error`` is the largest
    absolute entry of the whitened values' covariance minus the identity.

    Rows whose vector is null, empty, or has null or non-finite entries are
    left out, and so are vectors of another length than most have (the longest
    of equally common ones).  Repeated rows each count.  There are as many
    components as eigenvalues above zero, up to ``components``; without any,
    as for an empty table or equal vectors, the result is empty.
    """
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), "embedding")
    sums = vectors.mapInArrow(_column_sums, "size bigint, place bigint, n bigint, total bigint")
    sums = sums.groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    common = sums.groupBy("size").agg(F.max("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    size, n = common
    totals = sums.where(F.col("size") == size).orderBy("place").select("total").collect()
    centred = Centred(n, [int(t[0]) for t in totals])
    covariance = _covariance(vectors, size, size, centred, n)
    values, directions = contour.leading_pairs(covariance, components, _solve_apart(vectors, covariance))
    if not len(values):
        return vectors.sparkSession.createDataFrame([], WHITENED)
    found, scaled = len(values), directions / np.sqrt(values)
    project = lambda block: centred(block) @ scaled
    error = float(np.abs(_covariance(vectors, size, found, project, n) - np.eye(found)).max())
    explained = values / np.trace(covariance)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, block in _matrices(batches, size):
            each = pa.array(np.repeat(np.arange(len(block)), found))
            columns = [
                batch["vec_id"].take(pa.array(at)).take(each),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(each), n)),
                centred.deviations(block).take(each),
                pa.array(project(block).ravel()),
                pa.array(np.tile(explained, len(block))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in WHITENED.split(", ")])

    return vectors.mapInArrow(rows, WHITENED)
