"""Clustering and whitening of vectors against plain numpy versions. All vectors are made up for the tests."""

import hashlib
from decimal import Decimal

import numpy as np
import pytest

from millrun.llm import clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, x int"


def table(spark, vectors):
    """A table of vectors whose other columns have the names that the operators use themselves."""
    return spark.createDataFrame([(i, v, "own", 1) for i, v in enumerate(vectors)], SCHEMA)


def whole(vectors, scale):
    return np.floor(np.array(vectors, np.float32).astype(np.float64) * scale).astype(np.int64)


def plain_clusters(x, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:k]]
    for _ in range(rounds):
        label = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[label == j].sum(0) // (label == j).sum() if (label == j).any() else c
                            for j, c in enumerate(centres)])
    away = ((x[:, None] - centres) ** 2).sum(2)
    return centres, away.argmin(1), away.min(1)


@pytest.mark.parametrize("copies,k", [(0, 5), (300, 5), (0, 40)])
def test_clusters_equal_a_plain_version(spark, copies, k):
    rng = np.random.default_rng(k)
    middles = rng.normal(size=(6, 8))
    vectors = [(middles[i % 6] + rng.normal(scale=0.4, size=8)).tolist() for i in range(400)] + [[0.25] * 8] * copies
    found = clusters.cluster(table(spark, vectors), k=k, dimensions=8, rounds=4)
    centres, label, away = plain_clusters(whole(vectors, 1024), range(len(vectors)), k, 4)
    assert found.centroids == centres.tolist()
    rows = {r.vec_id: r for r in found.described().collect()}
    assert [(rows[i].cluster, rows[i].distance) for i in range(len(vectors))] == list(zip(label, away))
    for r in rows.values():
        assert (r.cluster_inertia, r.inertia) == (away[label == r.cluster].sum(), away.sum())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_bounds_never_rule_out_the_nearest():
    rng = np.random.default_rng(1)
    for spread in (1, 1000, 1 << 26):
        x = rng.integers(-spread, spread + 1, (500, 16))
        x[:50] = x[0]
        centres = x[rng.choice(500, 30)]
        simplex = clusters.Simplex(x[40:60])
        left = clusters.possible(simplex.apexes(x), simplex.apexes(centres))
        away = ((x[:, None] - centres) ** 2).sum(2)
        assert left[away == away.min(1, keepdims=True)].all()
    tight = np.repeat(np.eye(16, dtype=np.int64) * 5000, 30, 0) + rng.integers(-9, 9, (480, 16))
    simplex = clusters.Simplex(tight[::30])
    assert clusters.possible(simplex.apexes(tight), simplex.apexes(tight[::30])).sum() < 2 * 480


def test_clusters_of_odd_tables(spark):
    odd = [None, [], [1.0] * 7, [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] + [0.0] * 7]
    assert clusters.cluster(table(spark, odd), dimensions=8).described().isEmpty()
    same = clusters.cluster(table(spark, [*odd, *[[0.5] * 8] * 9]), dimensions=8)
    assert [(r.cluster, r.distance) for r in same.assigned.collect()] == [(0, 0)] * 9
    huge = clusters.cluster(table(spark, [[3e38] * 8, [-3e38] * 8, [0.0] * 8]), dimensions=8, k=1, rounds=1)
    assert all(r.distance >= 0 for r in huge.assigned.collect())


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_a_plain_version(spark, weigh_copies):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist() + [[9.0, -9.0] * 3] * 200
    rows = whitening.whiten(table(spark, vectors), weigh_copies=weigh_copies).collect()
    x = whole(vectors, 256)
    fit = x if weigh_copies else np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.zeros((500, 4))
    assert len(rows) == got.size
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (len(fit), int(((len(fit) * x[r.vec_id] - fit.sum(0)) ** 2).sum()))
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    assert np.abs(got * np.sign((got * expected).sum(0)) - expected).max() < 1e-9


def test_whitening_of_odd_tables(spark):
    odd = [None, [], [float("nan")], [None, 1.0]]
    assert whitening.whiten(table(spark, odd)).isEmpty()
    rows = whitening.whiten(table(spark, [*odd, [1.0, 1.0], [1.0, 1.0], [5.0], [7.0], [2.0, 1.0]])).collect()
    assert sorted((r.vec_id, r.component, r.n, abs(r.whitened), r.explained) for r in rows) == [
        (4, 1, 2, 1.0, 1.0), (4, 2, 2, 0.0, 0.0), (5, 1, 2, 1.0, 1.0), (5, 2, 2, 0.0, 0.0),
        (6, 1, 2, 1.0, 1.0), (7, 1, 2, 1.0, 1.0), (8, 1, 2, 1.0, 1.0), (8, 2, 2, 0.0, 0.0)]


def test_deviations_beyond_a_long_are_exact():
    x = np.array([[1 << 40, -5], [3, 4]])
    got = whitening._deviations(x, 1 << 20, [7, 9]).to_pylist()
    assert got == [Decimal(sum(((1 << 20) * int(v) - s) ** 2 for v, s in zip(row, (7, 9)))) for row in x]
