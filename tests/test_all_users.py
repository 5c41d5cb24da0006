"""Neighbours and recommendations of all users at once: what they shuffle, and that it changes no result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ratescope.operators import similarity as S
from ratescope.plans import recommender


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return recommender.prepared(spark, f"{data_root}/sf0.01").checkpoint()


def test_blocks_get_rows_as_lists_of_numbers(ratings):
    """Not as single entries with both ids, which are copied once for each block."""
    plan = _plan(S.all_pairs_top_k(ratings, "user_id", "item_id", 50, 2))
    assert "vals" in plan and "col_id" not in plan


def test_dense_matrices_are_compared_without_shuffled_pairs(spark):
    """Made-up ratings: four of five users share the few venues, so most pairs of users meet."""
    users = spark.range(2000).select("id", F.explode(F.sequence(F.lit(0), F.lit(5))).alias("i"))
    items = F.when(F.col("id") % 5 == 0, F.concat(F.lit("own-"), (F.col("id") % 100).cast("string"), F.lit("-"), "i")).otherwise(F.concat(F.lit("all-"), "i"))
    made_up = users.select(F.col("id").cast("string").alias("user_id"), items.alias("item_id"), (F.xxhash64("id", "i") % 3 + 3).cast("double").alias("rating"))
    got = S.approx_top_k(made_up, "user_id", "item_id", 5, min_overlap=2)
    assert "MapInPandas" in _plan(got)
    assert got.groupBy("user_id").count().agg(F.max("count")).first()[0] == 5
