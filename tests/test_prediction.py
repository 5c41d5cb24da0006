"""Predictions of left-out points equal those of models fitted without them."""

from __future__ import annotations

import numpy as np
import pytest

from ratescope.operators.prediction import predict_left_out
from ratescope.plans import text_study


def refit(x: np.ndarray, y: np.ndarray, i: int, penalty: float = 0.1) -> float:
    """Least squares over all rows but one; the penalty enters as one more row for each weight."""
    rest = np.arange(len(y)) != i
    ones = np.column_stack((np.ones(rest.sum()), x[rest]))
    rows = np.column_stack((np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty**0.5))
    solved = np.linalg.lstsq(np.vstack((ones, rows)), np.concatenate((y[rest], np.zeros(x.shape[1]))), rcond=None)[0]
    return solved[0] + x[i] @ solved[1:]


def frames(spark, x, y):
    usage = [(f"z{i}", f"t{j}", float(x[i, j])) for i, j in zip(*np.nonzero(x), strict=True)]
    return (
        spark.createDataFrame(usage, "point string, term string, usage double").repartition(3),
        spark.createDataFrame([(f"z{i}", float(v)) for i, v in enumerate(y)], "point string, outcome double").repartition(3),
        spark.createDataFrame([(f"t{j}",) for j in range(x.shape[1])], "term string"),
    )


@pytest.mark.parametrize("points", [2, 5, 40])
def test_left_out_predictions_equal_refitted_models(spark, points):
    rng = np.random.default_rng(points)
    x = rng.random((points, 7)) * (rng.random((points, 7)) < 0.5)
    x[0] = 0  # a point without any term
    y = rng.random(points)
    rows = {r.point: r for r in predict_left_out(*frames(spark, x, y)).collect()}
    assert len(rows) == points
    for i in range(points):
        r = rows[f"z{i}"]
        assert r.outcome == y[i] and r.prediction == pytest.approx(refit(x, y, i), abs=1e-9)
        assert r.baseline == pytest.approx((y.sum() - y[i]) / (points - 1))


def test_one_point_or_none(spark):
    usage, outcomes, terms = frames(spark, np.ones((1, 2)), np.array([0.7]))
    assert [tuple(r) for r in predict_left_out(usage, outcomes, terms).collect()] == [("z0", 0.7, None, None)]
    assert predict_left_out(usage, outcomes.limit(0), terms).count() == 0


def test_job_equals_refitted_models(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pairs = text_study.usage_outcome_pairs(spark, folder).toPandas()
    table = pairs[pairs["outcome"] >= 0].pivot(index="zip", columns="term", values="usage")
    y = pairs.drop_duplicates("zip").set_index("zip")["outcome"].loc[table.index].to_numpy()
    got = text_study.predict_bed_usage_from_terms(spark, folder).toPandas().set_index("zip")
    assert sorted(got.index) == sorted(table.index)
    for i, code in enumerate(table.index):
        assert got.loc[code, "prediction"] == pytest.approx(refit(table.to_numpy(), y, i), abs=1e-8)
