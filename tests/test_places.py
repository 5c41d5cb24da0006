"""Nearest places and regional clusters, against all distances and planted cases."""

from __future__ import annotations

import math
import random

import pytest

from compare import assert_same_rows, duckdb_result
from ratescope.operators.places import nearest_places, nearest_usage, usage_clusters
from ratescope.plans import bed_usage
from ratescope.plans import reference_sql as sql

SCHEMA = "id string, latitude double, longitude double"


def km(a: tuple, b: tuple) -> float:
    p, q, r, s = map(math.radians, (a[1], b[1], a[2], b[2]))
    return 12742 * math.asin(min(1, math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((s - r) / 2) ** 2)))


@pytest.mark.parametrize("k,others", [(1, False), (5, True)])
def test_nearest_places_equal_those_of_all_distances(spark, k, others):
    """Dense towns on both sides of the date line, places at the poles, far-off points and equal locations."""
    rng = random.Random(k)
    town = lambda lat, lon, n: [(lat + rng.gauss(0, 0.2), (lon + rng.gauss(0, 0.2) + 180) % 360 - 180) for _ in range(n)]
    spots = town(-17, 180, 60) + town(52, 13, 60) + town(52.3, 13.4, 30) + [(90.0, 0.0), (-90.0, 50.0), (0.0, 0.0)]
    spots += [(10.0, 20.0)] * 9  # ties
    places = [(f"p{i:03}", *s) for i, s in enumerate(spots)]
    points = places if others else [(f"q{i:03}", *s) for i, s in enumerate(town(-17, 179.9, 20) + town(40, -100, 20) + [(89.0, 7.0), (10.0, 21.0), (0.0, 180.0)])]
    want = set()
    for p in points:
        near = sorted((round(km(p, q), 6), q[0]) for q in places if not (others and p[0] == q[0]))
        want |= {(p[0], name, rank + 1) for rank, (_, name) in enumerate(near[:k])}
    got = nearest_places(spark.createDataFrame(points, SCHEMA), spark.createDataFrame([*places, ("none", None, 1.0)], SCHEMA), k, others)
    assert {(r.id, r.place, r.rank) for r in got.collect()} == want


def test_communities_without_any_hospital_have_no_usage(spark):
    places = spark.createDataFrame([("00001", 1.0, 2.0), ("00002", 3.0, 4.0)], "zip5 string, latitude double, longitude double")
    usage = spark.createDataFrame([("99999", 0.5), ("00002", -0.1)], "zip string, mean_usage double")
    assert sorted(map(tuple, nearest_usage(places, usage.where("zip = '99999'")).collect())) == [("00001", None, None, None), ("00002", None, None, None)]
    rows = {r.zip5: r for r in nearest_usage(places, usage).collect()}
    assert rows["00001"].hospital_zip == "00002" and rows["00001"].mean_usage == -0.1
    assert rows["00001"].distance_km == pytest.approx(km((0, 1, 2), (0, 3, 4)))
    assert (rows["00002"].hospital_zip, rows["00002"].distance_km) == ("00002", 0)


def test_a_region_of_full_hospitals_stands_out(spark):
    rng = random.Random(1)
    rows = [(f"full{i}", 48 + i / 50, 11.0, 0.95) for i in range(8)]
    rows += [(f"usual{i:02}", 30 + rng.random() * 10, -90 + rng.random() * 10, 0.5 + rng.random() / 5) for i in range(60)]
    hospitals = spark.createDataFrame(rows, f"{SCHEMA}, mean_usage double")
    found = {r.zip: r for r in usage_clusters(hospitals).collect()}
    for name, r in found.items():
        assert r.p_value == pytest.approx(math.erfc(abs(r.z) / math.sqrt(2)))
        assert r.p_adjusted == pytest.approx(min(1, r.p_value * 68))
        assert (r.p_adjusted < 0.01 and r.z > 0) == name.startswith("full")
    few = usage_clusters(hospitals.limit(6)).collect()
    assert len(few) == 6 and all(r.z is None and r.p_adjusted is None for r in few)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_jobs_match_reference_sql(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    nearest = bed_usage.nearest_hospital_usage(spark, folder)
    assert_same_rows(nearest.toPandas(), duckdb_result(folder, sql.NEAREST_HOSPITAL_USAGE), abs_=1e-6)
    groups = bed_usage.bed_usage_clusters(spark, folder).drop("p_value", "p_adjusted")
    assert_same_rows(groups.toPandas(), duckdb_result(folder, sql.BED_USAGE_CLUSTERS_GROUPS))
