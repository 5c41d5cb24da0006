"""Physical plans: no cartesian products or nested-loop joins, no
row-at-a-time Python, and filters and column pruning reach the scan."""

from __future__ import annotations

import pytest

from ratescope.plans import bed_usage, recommender, text_study

PLANS = [
    recommender.predict_user_based,
    recommender.predict_item_based,
    recommender.unseen_candidate_items,
    recommender.target_user_ratings,
    bed_usage.outcome_by_zip,
    bed_usage.weekly_bed_usage_by_zip,
    text_study.usage_by_zip,
    text_study.usage_outcome_pairs,
    text_study.top_correlated_terms,
    text_study.term_usage_overall,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANS, ids=[j.__name__ for j in PLANS])
def test_no_cartesian_or_python_rows(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.01"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_rating_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(recommender.prepared(spark, f"{data_root}/sf0.01"))
    assert "text" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(user_id)" in plan
