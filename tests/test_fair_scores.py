"""Fair venue scores against a direct solution of the same system."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ratescope.operators.fair_scores import fair_scores
from ratescope.operators.ratings import latest_rating
from ratescope.plans.recommender import fair_venue_scores
from ratescope.sources.tables import read_table


def solved_directly(ratings: pd.DataFrame, penalty: float = 5.0) -> dict[str, float]:
    users, items = pd.factorize(ratings.user_id)[0], pd.factorize(ratings.item_id)
    n_users, mean = users.max() + 1, ratings.rating.mean()
    a = np.zeros((len(ratings), n_users + len(items[1])))
    a[np.arange(len(ratings)), users] = a[np.arange(len(ratings)), n_users + items[0]] = 1
    found = np.linalg.solve(a.T @ a + penalty * np.eye(a.shape[1]), a.T @ (ratings.rating - mean).to_numpy())
    return dict(zip(items[1], mean + found[n_users:]))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_scores_of_the_review_log(spark, data_root, dataset):
    ratings = latest_rating(read_table(spark, f"{data_root}/{dataset}", "reviews")).toPandas()
    scores = fair_venue_scores(spark, f"{data_root}/{dataset}").toPandas()
    assert scores.columns.tolist() == ["item_id", "n_ratings", "mean_rating", "score"]
    expected = solved_directly(ratings)
    assert dict(zip(scores.item_id, scores.score)) == pytest.approx(expected, abs=1e-8)
    plain = ratings.groupby("item_id").rating.agg(["size", "mean"])
    assert dict(zip(scores.item_id, scores.n_ratings)) == plain["size"].to_dict()
    assert dict(zip(scores.item_id, scores.mean_rating)) == pytest.approx(plain["mean"].to_dict())


def test_a_strict_rater_counts_less_against_a_venue(spark):
    """Ann gives 1 star everywhere and Bob 5; one venue was rated by Ann alone, one by Bob alone."""
    rows = [("ann", f"v{i}", 1.0) for i in range(20)] + [("bob", f"v{i}", 5.0) for i in range(20)]
    rows += [("ann", "only ann", 1.0), ("bob", "only bob", 5.0)]
    score = {r.item_id: r.score for r in fair_scores(spark.createDataFrame(rows, "user_id string, item_id string, rating double")).collect()}
    assert score["v0"] == pytest.approx(3)
    # A leniency of 2 less a fifth or so for the penalty leaves little for the venue.
    assert 2.9 < score["only ann"] < 3 < score["only bob"] < 3.1


def test_equal_ratings_and_empty_table(spark):
    rows = spark.createDataFrame([("a", "x", 4.0), ("b", "x", 4.0), ("b", "y", 4.0)], "user_id string, item_id string, rating double")
    assert {(r.item_id, r.n_ratings, r.score) for r in fair_scores(rows).collect()} == {("x", 2, 4.0), ("y", 1, 4.0)}
    assert fair_scores(rows.limit(0)).count() == 0
