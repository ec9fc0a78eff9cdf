"""K-means over whole-number vectors, with most centroids ruled out by an n-simplex projection.

Each vector's distances to a few pivots are measured once.  The pivots span a
simplex, and a vector's distances to them fix the place of an apex over it.
The distance between two apexes never exceeds that of their vectors, and the
distance to the mirrored apex is never less.  So in each round a few
coordinates give every centroid a lower and an upper bound; a centroid whose
lower bound exceeds another's upper bound is out, and only what is left is
compared exactly, in integers.

A round is one pass over the stored vectors: tasks emit sums per centroid,
Spark adds them up, and the driver holds the centroids only.  Nothing is
shuffled by vector or by cluster, so neither copies nor a cluster with most
of the vectors slow a task down.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrun.llm.batches import stored
from millrun.llm.vectors import PLACES, added_up, cells, finite, matrix, whole

#: A pivot joins the simplex if its height over the others is at least this share of its distance to the first.
HEIGHT = 0.1
#: Room for rounding in the bounds, as a share of the squared distances they come from.
SLACK = 1e-7
#: Vectors times centroids that are compared at once.
BLOCK = 1 << 20


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to one."""
    away = x.astype(np.int64) - centre
    return np.einsum("ij,ij->i", away, away)


class Simplex:
    """Apex coordinates from distances to pivots; pivots that add no height are left out."""

    def __init__(self, candidates: np.ndarray):
        self.pivots, self.base = candidates[:1].astype(np.int64), np.zeros((0, 0))
        for pivot in candidates[1:]:
            apex = self.apexes(pivot[None])[0]
            if apex[-1] > HEIGHT * np.sqrt(float(_squares(pivot[None], self.pivots[0])[0])):
                n = len(self.base)
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apex]) if n else apex[None]
                self.pivots = np.vstack([self.pivots, pivot.astype(np.int64)])

    def apexes(self, x: np.ndarray) -> np.ndarray:
        """One row per vector: its place in the pivots' span, seen from the first pivot, then its height over it."""
        squares = np.stack([_squares(x, p) for p in self.pivots], 1).astype(np.float64)
        first = squares[:, :1]
        along = (first + (self.base ** 2).sum(1) - squares[:, 1:]) / 2
        place = np.linalg.solve(self.base, along.T).T if len(self.base) else along
        height = np.sqrt(np.maximum(first - (place ** 2).sum(1, keepdims=True), 0))
        return np.hstack([place, height])


def possible(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which centroids (columns) may be the nearest of each vector (rows), by the bounds of their apexes."""
    sizes, others = (apexes ** 2).sum(1, keepdims=True), (centres ** 2).sum(1)
    low = sizes + others - 2 * apexes @ centres.T
    high = low + 4 * apexes[:, -1:] * centres[:, -1]
    return low <= high.min(1, keepdims=True) + SLACK * (sizes + others.max())


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tips: np.ndarray,
            measured: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller) and the squared distance.

    Without ``measured``, vectors with one possible centroid are not compared, and their distance is not valid.
    """
    label, best = np.zeros(len(x), np.int32), np.full(len(x), np.iinfo(np.int64).max)
    step = max(1, BLOCK // len(centroids))
    for a in range(0, len(x), step):
        left = possible(apexes[a:a + step], tips)
        label[a:a + step] = left.argmax(1)
        if not measured:
            left[left.sum(1) == 1] = False
        for j in np.flatnonzero(left.any(0)):
            rows = a + np.flatnonzero(left[:, j])
            square = _squares(x[rows], centroids[j])
            closer = square < best[rows]
            best[rows[closer]], label[rows[closer]] = square[closer], j
    return label, best


@dataclass
class Clusters:
    """Final centroids, and per vector its cluster and squared distance."""

    centroids: list[list[int]]
    assigned: DataFrame

    def described(self) -> DataFrame:
        """``assigned`` with each cluster's and the overall sum of distances, and the digest of the centroid."""
        found = {r.cluster: int(r.inertia) for r in self.assigned.groupBy("cluster").agg(
            F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
        rows = [(i, found.get(i, 0), sum(found.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                for i, c in enumerate(self.centroids)]
        about = self.assigned.sparkSession.createDataFrame(
            rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
        return self.assigned.join(F.broadcast(about), "cluster").select(
            "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3,
            pivots: int = 12, column: str = "embedding") -> Clusters:
    """Group vectors (``vec_id`` and ``column``) around ``k`` centroids.

    Entries become ``floor(scale * entry)``.  Vectors of another length, and
    those with null or non-finite entries, are left out.  Entries so large
    that a squared distance would not fit a long become the largest that
    does.  The centroids start as the vectors whose ids have the smallest
    digests with ``seed``.  Each round assigns all vectors and moves every
    centroid to the floor of its vectors' mean; one without vectors stays.
    Equal vectors, repeated rows and ties always get the smaller number.  With
    fewer than ``k`` vectors each is a centroid; an empty table gives none.
    """
    spark = vectors.sparkSession
    limit = 1 << ((62 - max(dimensions - 1, 1).bit_length()) // 2 - 1)
    ready = vectors.where((F.size(column) == dimensions) & finite(column)).select(
        "vec_id", F.transform(whole(column, scale, limit), lambda c: c.cast("int")).alias("x"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = np.array([r.x for r in ready.orderBy(drawn, "x").select("x").limit(k + pivots).collect()], np.int64)
    if not len(first):
        return Clusters([], spark.createDataFrame([], T.StructType([
            vectors.schema["vec_id"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])))
    simplex = Simplex(first[-pivots:])

    def with_apexes(batches):
        for b in batches:
            if b.num_rows:
                tips = simplex.apexes(matrix(b.column("x")))
                ends = np.arange(0, tips.size + 1, tips.shape[1], dtype=np.int32)
                yield b.append_column("apex", pa.ListArray.from_arrays(pa.array(ends), pa.array(tips.ravel())))

    schema = T.StructType([*ready.schema.fields, T.StructField("apex", T.ArrayType(T.DoubleType()))])
    cached = stored(ready.mapInArrow(with_apexes, schema), "apexes")

    def assigned(centroids, measured):
        tips = simplex.apexes(centroids)
        return lambda b: nearest(matrix(b.column("x")), matrix(b.column("apex")), centroids, tips, measured)

    def sums_by(label):
        def run(batches):
            sums = None
            for b in batches:
                if b.num_rows:
                    x, (mine, _) = matrix(b.column("x")).astype(np.int64), label(b)
                    order = np.argsort(mine, kind="stable")
                    found, starts, counts = np.unique(mine[order], return_index=True, return_counts=True)
                    sums = np.zeros((k, dimensions + 1), np.int64) if sums is None else sums
                    sums[found, :-1] += np.add.reduceat(x[order], starts)
                    sums[found, -1] += counts
            if sums is not None:
                yield from cells(sums)
        return run

    centroids = first[:k]
    for _ in range(rounds):
        parts = cached.select("x", "apex").mapInArrow(sums_by(assigned(centroids, False)), PLACES.format("long"))
        moved = np.array([[s // row[-1] for s in row[:-1]] if row[-1] else c.tolist()
                          for row, c in zip(added_up(parts, (k, dimensions + 1)), centroids)], np.int64)
        if (moved == centroids).all():
            break
        centroids = moved
    label = assigned(centroids, True)

    def final(batches):
        for b in batches:
            if b.num_rows:
                mine, away = label(b)
                yield pa.RecordBatch.from_arrays([b.column("vec_id"), pa.array(mine), pa.array(away)],
                                                 ["vec_id", "cluster", "distance"])

    out = T.StructType([cached.schema["vec_id"], T.StructField("cluster", T.IntegerType()),
                        T.StructField("distance", T.LongType())])
    return Clusters(centroids.tolist(), stored(cached.mapInArrow(final, out), "clusters"))
