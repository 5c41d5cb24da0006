"""Local venues for new users, on a worked example."""

from __future__ import annotations

from ratescope.operators.local_favorites import recommend_local_favorites


def test_best_unrated_open_venues_of_the_users_cities(spark):
    venues = [("a", "Ulm", "X", 1), ("b", "Ulm", "X", 1), ("c", "Ulm", "X", 1), ("shut", "Ulm", "X", 0), ("d", "Ulm", "Y", 1), ("e", "Bonn", "X", 1)]
    businesses = spark.createDataFrame(venues, "business_id string, city string, state string, is_open long")
    crowd = {"a": (5, 3), "b": (4, 4), "c": (5, 5), "shut": (5, 5), "d": (5, 5), "e": (2, 3)}
    ratings = [(f"crowd{i}", item, float(stars)) for item, two in crowd.items() for i, stars in enumerate(two)]
    ratings += [("new", "c", 2.0), ("new", "rare", 4.0), ("both", "e", 3.0), ("both", "a", 4.0), ("away", "unlisted", 5.0)]
    df = spark.createDataFrame(ratings, "user_id string, item_id string, rating double")
    served = spark.createDataFrame([("new",), ("both",), ("away",)], "user_id string")
    got = recommend_local_favorites(df, businesses, served, n=2, min_users=2).collect()
    # "a" and "b" both have a mean of 4, so "a" comes first; c's mean fell to 4 through the rating by "new".
    assert sorted((r.user_id, r.rank, r.item_id, r.mean_rating) for r in got) == [
        ("both", 1, "b", 4.0), ("both", 2, "c", 4.0), ("new", 1, "a", 4.0), ("new", 2, "b", 4.0)
    ]
