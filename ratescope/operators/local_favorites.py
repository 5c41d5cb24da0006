"""Well-rated local venues for users with too few ratings for collaborative filtering.

Every city has one ranked list of its venues, cut to what a single user can
need: the length of a recommendation and as many venues more as any user of the
city has rated among them.  A user meets one row for each of their cities, never
all of its venues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.operators.ratings import MIN_USERS_PER_ITEM, item_rater_counts

CITY = ["city", "state"]
MEAN_DECIMALS = 12


def recommend_local_favorites(
    ratings: DataFrame, businesses: DataFrame, served: DataFrame, n: int = 10, min_users: int = MIN_USERS_PER_ITEM
) -> DataFrame:
    """The ``n`` best-rated open venues in the cities where each user of ``served`` has rated, without those they rated.

    ``ratings`` has one row per user and venue.  Venues need ratings by
    ``min_users`` users.  Returns ``user_id, rank, item_id, mean_rating``; equal means
    (to 12 decimals) are in the order of venue ids.
    """
    venues = businesses.select(F.col("business_id").alias("item_id"), *CITY, (F.col("is_open") == 1).alias("is_open"))
    means = item_rater_counts(ratings).where(F.col("n_users") >= min_users).select("item_id", "mean_rating")
    favorites = venues.where("is_open").join(means, "item_id").withColumn("order", -F.round("mean_rating", MEAN_DECIMALS))
    known = favorites.select("item_id", F.lit(True).alias("is_favorite"))
    own = ratings.join(served.select("user_id"), "user_id", "left_semi").select("user_id", "item_id")
    own = own.join(venues.select("item_id", *CITY), "item_id").join(known, "item_id", "left")
    # One row for each user and city, with the favorites that the user has rated.
    visits = own.groupBy("user_id", *CITY).agg(F.collect_set(F.when(F.col("is_favorite"), F.col("item_id"))).alias("rated"))

    needed = visits.groupBy(*CITY).agg(F.max(F.size("rated")).alias("most_rated"))
    in_city = Window.partitionBy(*CITY).orderBy("order", "item_id")
    best = favorites.withColumn("place", F.row_number().over(in_city)).join(needed, CITY).where(F.col("place") <= n + F.col("most_rated"))
    lists = best.groupBy(*CITY).agg(F.sort_array(F.collect_list(F.struct("order", "item_id", "mean_rating"))).alias("best"))

    unseen = F.filter("best", lambda venue: ~F.array_contains("rated", venue["item_id"]))
    offers = visits.join(lists, CITY).select("user_id", F.explode(F.slice(unseen, 1, n)).alias("venue")).select("user_id", "venue.*")
    ranked = offers.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("order", "item_id")).cast("long"))
    return ranked.where(F.col("rank") <= n).select("user_id", "rank", "item_id", "mean_rating")
