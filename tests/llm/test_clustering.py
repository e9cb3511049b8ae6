"""k-means against a plain version that measures every distance."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import clustering
from tallyframe.llm.clustering import Centroids, cluster


def plain(rows, k, dims, rounds, seed):
    kept = [(i, np.array([math.floor(1024 * float(np.float32(x))) for x in v], object)) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), list(r[1])))
    places = [v for _, v in first[:k]]
    for step in range(rounds + 1):
        found = [min((int(((v - p) ** 2).sum()), c) for c, p in enumerate(places)) for _, v in kept]
        if step < rounds:
            for c in range(len(places)):
                own = [v for (_, v), f in zip(kept, found, strict=True) if f[1] == c]
                if own:
                    places[c] = np.array([int(s) // len(own) for s in sum(own)], object)
    total = Counter()
    for d, c in found:
        total[c] += d
    digest = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in places]
    return Counter((i, c, d, total[c], total.total(), digest[c]) for (i, _), (d, c) in zip(kept, found, strict=True))


def _rows(n, dims, seed, grid):
    random = np.random.default_rng(seed)
    values = random.integers(-3, 4, (n, dims)) / 4 if grid else random.normal(size=(n, dims)) + 3 * random.integers(0, 3, (n, 1))
    return [(i, [float(x) for x in v]) for i, v in enumerate(values)]


ODD = [(None, [1.0, 2.0, 3.0]), (1000, None), (1001, []), (1002, [1.0, 2.0]), (1003, [1.0, None, 2.0]), (1004, [1.0, math.nan, 2.0]), (1005, [math.inf, 0.0, 0.0]), *[(7, [0.5, 0.5, 0.5])] * 40]


@pytest.mark.parametrize(("n", "k", "rounds", "grid"), [(300, 8, 10, False), (300, 8, 10, True), (60, 1, 3, True), (3, 60, 2, False), (200, 20, 5, True)])
def test_clusters_equal_plain_version(spark, n, k, rounds, grid):
    rows = _rows(n, 3, n + k, grid) + ODD
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(4)
    got = cluster(table, k, 3, rounds, seed=3)
    assert Counter(map(tuple, got.collect())) == plain(rows, k, 3, rounds, 3)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert cluster(table).count() == cluster(table.limit(0)).count() == 0


def test_huge_components_do_not_overflow(spark):
    table = spark.createDataFrame([(i, [x] * 64) for i, x in enumerate([3e38, -3e38, 0.0, 1.0])], "vec_id long, embedding array<float>")
    assert all(r["distance"] >= 0 for r in cluster(table, k=2, rounds=2).collect())


def test_search_computes_few_distances(monkeypatch):
    random = np.random.default_rng(1)
    places = random.integers(0, 10**6, (200, 4))
    centroids = Centroids(places)
    v = places[random.integers(0, 200, 1000)] + random.integers(-100, 100, (1000, 4))
    nearest = ((v[:, None] - places[None]) ** 2).sum(axis=2).argmin(axis=1)
    computed = []
    squared = clustering._squared
    monkeypatch.setattr(clustering, "_squared", lambda a, b: computed.append(len(a)) or squared(a, b))
    known = centroids.assign(v, None, None)
    assert (known[0] == nearest).all()
    assert sum(computed) < 1000 * 200
    computed.clear()
    assert (centroids.assign(v, known, centroids)[0] == nearest).all()
    assert sum(computed) == 0
