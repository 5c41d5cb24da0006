"""Corrected probabilities against all possible orders of the outcomes."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from ratescope.operators.resampling import resampled_association
from ratescope.plans import text_study


def test_probabilities_equal_those_of_all_orders(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.random((7, 5)), 2)
    x[:, 1] = x[:, 0] + rng.random(7) / 50  # two terms that occur together
    x[:, 4] = 0.5  # constant
    y = x[:, 0] + rng.random(7) / 2
    r = np.array([np.corrcoef(x[:, j], y)[0, 1] for j in range(4)])
    unit = (x[:, :4] - x[:, :4].mean(axis=0)) / x[:, :4].std(axis=0)
    orders = (np.array(list(permutations(y))) - y.mean()) / y.std()
    largest = np.abs(orders @ unit / 7).max(axis=1).round(12)
    want = [(largest >= abs(v).round(12)).mean() for v in r]

    usage = [(f"z{i}", f"t{j}", float(x[i, j])) for i in range(7) for j in range(5)]
    outcomes = spark.createDataFrame([(f"z{i}", float(v)) for i, v in enumerate(y)], "point string, outcome double")
    terms = spark.createDataFrame([(f"t{j}",) for j in range(6)], "term string")
    got = []
    for parts in (1, 5):
        df = spark.createDataFrame(usage[:: 1 if parts == 1 else -1], "point string, term string, usage double").repartition(parts)
        got.append({r.term: tuple(r)[1:] for r in resampled_association(df, outcomes.repartition(parts), terms).collect()})
    assert got[0] == got[1]
    for j in range(4):
        n, value, p = got[0][f"t{j}"]
        assert n == 7 and value == pytest.approx(r[j]) and p == pytest.approx(want[j], abs=0.01)
    assert got[0]["t4"] == got[0]["t5"] == (7, None, None)
    two = resampled_association(spark.createDataFrame(usage, "point string, term string, usage double"), outcomes.limit(2), terms)
    assert all(tuple(r)[1:] == (2, None, None) for r in two.collect())


def test_job_orders_terms_by_their_correlation(spark, data_root):
    rows = text_study.term_association_resampled(spark, f"{data_root}/sf0.01").collect()
    tested = sorted((r for r in rows if r.r is not None), key=lambda r: abs(r.r))
    assert len(tested) > 50 and len({r.n for r in rows}) == 1
    assert all(a.p_adjusted >= b.p_adjusted for a, b in zip(tested, tested[1:]))
