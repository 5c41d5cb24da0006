"""Clusters of vectors by k-means, in integers, so that every run gives the same result.

The nearest centroid is found by equal-average equal-variance search.
Centroids are sorted by the mean of their components, and each vector looks at
them outward from its own mean.  Of two vectors x and c with k components,
means m and standard deviations v (times the square root of k), the squared
distance is at least k (m_x - m_c)^2 + (v_x - v_c)^2.  Without the second term,
the bound also holds for all centroids further out, so the search ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.workspace import materialize, run_folder

#: Largest size of a component after scaling; squared distances of up to 2**20 components then fit in a long.
LARGEST = 1 << 20
#: Room for rounding in the bounds, which are floating-point numbers.  Distances themselves are exact.
SLACK = 1e-9


def moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each row's components, and the root of the sum of their squared differences from their mean."""
    total = x.sum(axis=1)
    spread = np.einsum("ij,ij->i", x, x) - total.astype(np.float64) ** 2 / x.shape[1]
    return total, np.sqrt(np.maximum(spread, 0))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every row; of equally near ones, the smallest number.

    Both arrays hold 64-bit integers.
    """
    k = x.shape[1]
    total, spread = moments(x)
    sums, spreads = moments(centroids)
    number = np.lexsort((np.arange(len(sums)), sums))
    sums, spreads, rows = sums[number], spreads[number], centroids[number]
    # Sentinels beyond both ends are infinitely far away.
    ends = np.concatenate(([-np.inf], sums, [np.inf]))
    right = np.searchsorted(sums, total) + 1
    left = right - 1
    best = np.full(len(x), np.iinfo(np.int64).max)
    chosen = np.full(len(x), len(sums))
    live = np.arange(len(x))
    while len(live):
        below, above = total[live] - ends[left[live]], ends[right[live]] - total[live]
        down = below <= above
        by_mean = np.minimum(below, above) ** 2 / k
        limit = best[live] * (1 + SLACK) + SLACK
        going = (by_mean <= limit) & np.isfinite(by_mean)
        live, down, by_mean, limit = live[going], down[going], by_mean[going], limit[going]
        at = np.where(down, left[live], right[live]) - 1
        left[live] -= down
        right[live] += ~down
        close = by_mean + (spread[live] - spreads[at]) ** 2 * (1 - SLACK) <= limit
        row, at = live[close], at[close]
        apart = x[row] - rows[at]
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = (distance < best[row]) | ((distance == best[row]) & (number[at] < chosen[row]))
        best[row[nearer]], chosen[row[nearer]] = distance[nearer], number[at[nearer]]
    return chosen, best


def whole_vectors(vectors: DataFrame, vec_id: str, vector: str, components: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the floor of ``scale`` times each component as 32-bit integers in one binary value.

    Vectors of another length are left out, as are those with a null or a
    component that isn't finite.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            b = b.filter(pc.fill_null(pc.equal(pc.list_value_length(b.column(1)), components), False))
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
            finite = np.isfinite(x).all(axis=1)
            x = np.clip(np.floor(x[finite] * scale), -LARGEST, LARGEST).astype("<i4")
            yield pa.RecordBatch.from_arrays([b.column(0).filter(pa.array(finite)), pa.array([r.tobytes() for r in x], pa.binary())], ["vec_id", "vector"])

    id_type = vectors.schema[vec_id].dataType.simpleString()
    return vectors.select(vec_id, vector).mapInArrow(convert, f"vec_id {id_type}, vector binary")


def _integers(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(len(vectors), -1).astype(np.int64)


def mean_vectors(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """The floor of the mean of the vectors nearest to each centroid, for centroids that have any.

    Every task adds up its own vectors; one row for each centroid reaches the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for b in batches:
            if len(b):
                x = _integers(b.column(0))
                cluster, _ = nearest(x, centroids)
                np.add.at(sums, cluster, x)
                counts += np.bincount(cluster, minlength=len(centroids))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    total = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect()
    return {r.cluster: [int(s) // r.n for s in r.sums] for r in rows}


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    components: int,
    scale: int = 256,
    seed: int = 2,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    work_dir: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """K-means over all vectors with ``components`` finite components.

    Components become integers (the floor of ``scale`` times their value, at
    most 2**20 in size).  The first centroids are the vectors whose ids come first in the
    order of SHA-256 of ``seed:id``; there are fewer than ``clusters`` if the vectors
    are fewer.  Each round moves every centroid to the floor of the mean of its
    vectors, or leaves it where it is if it has none.

    Returns one row per vector, ``vec_id, cluster, distance`` (squared), and one
    per centroid, ``cluster, centroid``.  Other vectors are in neither; both are
    empty for a table without usable vectors.  Rows that repeat an id count each.
    The integers are written once under ``work_dir`` (a new folder of the
    session's checkpoint folder by default).
    """
    spark, folder = vectors.sparkSession, work_dir or run_folder(vectors.sparkSession, "clusters")
    whole = materialize(whole_vectors(vectors, vec_id, vector, components, scale), f"{folder}/vectors")
    mixed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(mixed.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([np.frombuffer(r.vector, "<i4") for r in first], dtype=np.int64).reshape(-1, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for cluster, mean in mean_vectors(whole, centroids).items():
            centroids[cluster] = mean

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                cluster, distance = nearest(_integers(b.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    assigned = materialize(whole.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), f"{folder}/assigned")
    return assigned, spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<int>")
