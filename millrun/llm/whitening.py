"""Whitened embeddings: uncorrelated components of equal variance, fitted to the distinct vectors.

Equal vectors are grouped first, each with its number of copies.  The fit
weighs a distinct vector by that number or by one, so copies need not pull
the components towards themselves.  Two passes over the distinct vectors give
their exact sums and then their covariance, centred before multiplying.  Each
distinct vector is whitened once, and its copies get the result by a join, in
which adaptive execution splits a vector with very many copies.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrun.llm.batches import columns, stored
from millrun.llm.vectors import PLACES, added_up, cells, finite, matrix, whole
from pyspark.sql import types as T

#: Components with a smaller share of the variance than this are rounding, not directions of the vectors.
FLAT = 1e-12


def _covariance(vectors: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of a vector column with weights in ``weight``, divisor ``n``."""
    def run(batches):
        sums = np.zeros((len(mean), len(mean)))
        for b in batches:
            if b.num_rows:
                away = matrix(b.column(0)) - mean
                sums += (away * b.column(1).to_numpy(zero_copy_only=False)[:, None]).T @ away
        yield from cells(np.triu(sums))

    parts = vectors.select(column, "weight").mapInArrow(run, PLACES.format("double"))
    upper = np.array(added_up(parts, (len(mean), len(mean))), np.float64) / n
    return upper + np.triu(upper, 1).T


def _sums(vectors: DataFrame, size: int) -> tuple[int, list[int]]:
    """Sum of the weights and the exact weighted sum of each entry."""
    def run(batches):
        for b in batches:
            if b.num_rows:
                weight = b.column(1).to_numpy(zero_copy_only=False)
                yield from cells(np.append(weight @ matrix(b.column(0)), weight.sum())[None])

    *sums, n = added_up(vectors.select("x", "weight").mapInArrow(run, PLACES.format("long")), (1, size + 1))[0]
    return n, sums


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """``sum((n * x - S) ** 2)`` per vector, exact; null where it has more than 38 digits."""
    most = n * int(np.abs(x).max()) + max(map(abs, sums))
    away = x.astype(np.int64 if most ** 2 * x.shape[1] < 1 << 63 else object) * n - np.array(sums, object).astype(
        np.int64 if most ** 2 * x.shape[1] < 1 << 63 else object)
    totals = (away * away).sum(1)
    return pa.array([Decimal(int(t)) if t < 10 ** 38 else None for t in totals], pa.decimal128(38, 0))


def _whitened(distinct: DataFrame, size: int, components: int) -> DataFrame:
    """The distinct vectors of one length with their deviation, whitened components and the fit's figures."""
    vectors = distinct.where(F.size("x") == size)
    n, sums = _sums(vectors, size)
    mean = np.array([s / n for s in sums])
    covariance = _covariance(vectors, "x", mean, n)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    spread = float(np.trace(covariance))
    alive = values > FLAT * max(spread, np.finfo(float).tiny)
    project = directions / np.sqrt(np.where(alive, values, np.inf))

    def run(batches):
        for b in batches:
            if b.num_rows:
                x = matrix(b.column("x"))
                done = (x - mean) @ project
                ends = np.arange(0, done.size + 1, done.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column("x"), b.column("weight"), _deviations(x, n, sums),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(done.ravel()))],
                    ["x", "weight", "deviation", "whitened"])

    longs, doubles = T.ArrayType(T.LongType()), T.ArrayType(T.DoubleType())
    done = stored(vectors.select("x", "weight").mapInArrow(run, columns(
        x=longs, weight=T.LongType(), deviation=T.DecimalType(38, 0), whitened=doubles)), "whitened")
    middle = done.select([(F.sum(F.col("whitened")[i] * F.col("weight")) / n) for i in range(len(values))]).first()
    error = np.abs(_covariance(done, "whitened", np.array(middle, np.float64), n) - np.eye(len(values)))[alive][:, alive]
    explained = [float(v / spread) if a else 0.0 for v, a in zip(values, alive)]
    return done.select(
        "x", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained)).alias("explained"), F.lit(float(error.max(initial=0))).alias("identity_error"))


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, column: str = "embedding",
           weigh_copies: bool = False) -> DataFrame:
    """One row per vector and leading component of the vectors in ``column``, keyed by ``vec_id``.

    Entries become ``floor(scale * entry)``; rows whose vector is null or has
    null or non-finite entries are left out.  ``whitened`` is the vector's
    distance from the mean along the component, in standard deviations;
    ``deviation`` the sum of squares of ``n * x - S``, where S is the fit's sum
    per entry and ``n`` its weight; ``explained`` the component's share of the
    variance; ``identity_error`` how far the covariance of all whitened
    components is from the identity, at most.

    A component without variance has 0 in ``whitened`` and ``explained``.
    Vectors of each length have a fit of their own; empty ones have no
    components and so no rows.  Repeated rows each get their rows.
    """
    rows = vectors.where(finite(column)).select("vec_id", whole(column, scale).alias("x")).where("size(x) > 0")
    weight = F.count(F.lit(1)) if weigh_copies else F.max(F.lit(1)).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    sizes = sorted(r[0] for r in distinct.select(F.size("x")).distinct().collect())
    if not sizes:
        return rows.select(
            "vec_id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"),
            F.lit(0).cast("decimal(38,0)").alias("deviation"),
            *[F.lit(0.0).alias(c) for c in ("whitened", "explained", "identity_error")])
    fitted = reduce(DataFrame.unionByName, [_whitened(distinct, s, components) for s in sizes])
    return rows.join(fitted, "x").select(
        "vec_id", "n", "deviation", "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found"),
    ).select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained",
             "identity_error")
