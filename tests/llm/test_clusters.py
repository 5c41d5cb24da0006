import math
from hashlib import sha256

import numpy as np
import pytest

from ratescope.llm import jobs
from ratescope.llm.clusters import cluster_vectors, nearest


def plain(vectors: list[tuple[int, list[float] | None]], clusters: int, rounds: int, components: int) -> tuple[list[tuple], list[list[int]]]:
    """The same clusters from all distances, in Python integers."""
    usable = [(i, v) for i, v in vectors if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    rows = [(i, [math.floor(256 * x) for x in v]) for i, v in usable]
    centroids = [v for _, v in sorted(rows, key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign() -> list[tuple[int, int]]:
        if not rows:
            return []
        x, c = np.array([v for _, v in rows], dtype=object).astype(np.int64), np.array(centroids, dtype=np.int64)
        distances = np.stack([((x - row) ** 2).sum(axis=1) for row in c], axis=1)
        return list(zip(distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist(), strict=True))

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (cluster, _) in zip(rows, found, strict=True) if cluster == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return [(i, *a) for (i, _), a in zip(rows, assign(), strict=True)], centroids


@pytest.mark.parametrize("components,size", [(2, 3), (8, 5), (64, 300)])
def test_search_finds_the_nearest_with_ties(components, size):
    rng = np.random.default_rng(components)
    x, c = rng.integers(-size, size, (2000, components)), rng.integers(-size, size, (50, components))
    c[7], x[:50] = c[3], c
    distances = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    cluster, distance = nearest(x, c)
    assert (distance == distances.min(axis=1)).all() and (cluster == distances.argmin(axis=1)).all()


def test_odd_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3).round(1).tolist(), "x") for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5], None) for i in range(150)]  # one value holds a third of the rows
    rows += [(900, None, "x"), (901, [], "x"), (902, [1.0], "x"), (903, [1.0, None, 2.0], "x"), (904, [1.0, math.nan, 2.0], "x"), (905, [math.inf, 0.0, 0.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(4)
    assigned, centroids = cluster_vectors(df, 12, 4, components=3)
    want, means = plain([r[:2] for r in rows], 12, 4, 3)
    assert sorted(map(tuple, assigned.collect())) == sorted(want)
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == means
    few, centroids = cluster_vectors(df.where("vec_id IN (1, 2, 902)"), 12, 4, components=3)
    assert few.count() == centroids.count() == 2
    none, centroids = cluster_vectors(df.limit(0), 12, 4, components=3)
    assert none.count() == centroids.count() == 0
    huge = spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (None, [0.0])], "vec_id long, embedding array<double>")
    assert cluster_vectors(huge, 2, 1, components=1)[0].count() == 3


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_over_a_data_folder(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows, centroids = plain([tuple(r) for r in table], 40, 5, 64)
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    sums = [sum(d for _, k, d in rows if k == cluster) for cluster in range(40)]
    want = [(i, k, d, sums[k], sum(sums), digests[k]) for i, k, d in rows]
    got = jobs.embedding_clusters(spark, f"{data_root}/{folder}")
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(want)
