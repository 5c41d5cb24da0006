"""Rating-matrix preparation: latest rating per pair, support filters,
sparse vectors, mean-centring and norms.

The rating matrix is kept as a long table ``(user_id, item_id, rating)``.
Per-user and per-item statistics are computed with ``groupBy`` (which
aggregates partially before the shuffle) and joined back, rather than with
whole-partition windows: a window needs all rows of one user or item in one
task, while the aggregate-and-join plan lets adaptive execution split a hot
venue or a very active user across tasks (skew-join handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.functions.validity import is_valid_review

MIN_USERS_PER_ITEM = 30
MIN_ITEMS_PER_USER = 5


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with ids, date and in-range stars."""
    return reviews.where(is_valid_review())


def latest_rating(reviews: DataFrame, keep_date: bool = False) -> DataFrame:
    """One rating per (user, venue): the valid review with the greatest date
    string; on equal dates the higher stars wins.

    ``max(struct(date, stars))`` orders by date, then stars, so the result
    does not depend on row order and exact repeats need no separate pass.
    """
    latest = (
        valid_reviews(reviews)
        .groupBy("user_id", "business_id")
        .agg(F.max(F.struct("date", "stars")).alias("w"))
    )
    cols = [
        F.col("user_id"),
        F.col("business_id").alias("item_id"),
        F.col("w.stars").alias("rating"),
    ]
    if keep_date:
        cols.append(F.col("w.date").alias("date"))
    return latest.select(*cols)


def merge_latest(current: DataFrame | None, reviews: DataFrame) -> DataFrame:
    """Fold a batch of reviews into a latest-rating table
    ``(user_id, item_id, rating, date)``.

    The merge keeps, per pair, the greatest ``(date, rating)``, so a late
    row with an older date never replaces a newer rating, and merging
    batches one by one gives the same table as one pass over all of them.
    """
    new = latest_rating(reviews, keep_date=True)
    if current is None:
        return new
    both = current.select("user_id", "item_id", "rating", "date").unionByName(new)
    return (
        both.groupBy("user_id", "item_id")
        .agg(F.max(F.struct("date", "rating")).alias("w"))
        .select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.date").alias("date"))
    )


def item_rater_counts(ratings: DataFrame) -> DataFrame:
    """Distinct raters and mean rating per item of a one-row-per-pair table."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating")
    )


def approx_distinct_raters(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per venue.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps
    the error well inside 5 % while each task only holds one small sketch
    per venue, however hot the venue is.
    """
    return (
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    )


def _keep_keys_with_support(ratings: DataFrame, key: str, minimum: int) -> DataFrame:
    supported = (
        ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= minimum)
    )
    return ratings.join(supported.select(key), key, "left_semi").select(*ratings.columns)


def filter_item_support(ratings: DataFrame, min_users: int = MIN_USERS_PER_ITEM) -> DataFrame:
    """Keep ratings of items with at least ``min_users`` distinct raters."""
    return _keep_keys_with_support(ratings, "item_id", min_users)


def filter_user_support(ratings: DataFrame, min_items: int = MIN_ITEMS_PER_USER) -> DataFrame:
    """Keep ratings of users with at least ``min_items`` distinct items."""
    return _keep_keys_with_support(ratings, "user_id", min_items)


def prepare_ratings(
    reviews: DataFrame,
    min_users: int = MIN_USERS_PER_ITEM,
    min_items: int = MIN_ITEMS_PER_USER,
) -> DataFrame:
    """The cleaned rating matrix: latest rating per pair, then the item
    support filter, then the user support filter, each applied once (an
    item may end with fewer than ``min_users`` raters)."""
    return filter_user_support(
        filter_item_support(latest_rating(reviews), min_users), min_items
    )


def rating_kcore(
    ratings: DataFrame,
    min_users: int = MIN_USERS_PER_ITEM,
    min_items: int = MIN_ITEMS_PER_USER,
) -> DataFrame:
    """The largest sub-matrix in which every item has ``min_users`` raters
    and every user ``min_items`` items.

    Repeats both filters until a pass removes nothing.  Each pass is
    checkpointed to the shared checkpoint folder so the lineage (and the
    plan Catalyst must optimise) stays one pass long.
    """
    from ratescope.workspace import shared_root

    shared_root(ratings.sparkSession)
    current = ratings.checkpoint()
    size = current.count()
    while True:
        nxt = filter_user_support(filter_item_support(current, min_users), min_items).checkpoint()
        new_size = nxt.count()
        if new_size == size:
            return nxt
        current, size = nxt, new_size


def user_vectors(ratings: DataFrame) -> DataFrame:
    """One row per user: ``ratings`` maps item_id to rating (sorted by key)."""
    return ratings.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("item_id", "rating")))).alias(
            "ratings"
        ),
        F.count(F.lit(1)).alias("n_items"),
    )


def item_vectors(ratings: DataFrame) -> DataFrame:
    """One row per item: ``ratings`` maps user_id to rating (sorted by key)."""
    return ratings.groupBy("item_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("user_id", "rating")))).alias(
            "ratings"
        ),
        F.count(F.lit(1)).alias("n_users"),
    )


def _group_stats(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.avg("rating").alias("mean")
    )


def center(ratings: DataFrame, key: str) -> DataFrame:
    """Add ``centered = rating - mean rating of key``."""
    stats = _group_stats(ratings, key).select(key, "mean")
    return ratings.join(stats, key).select(
        "user_id", "item_id", "rating", (F.col("rating") - F.col("mean")).alias("centered")
    )


def center_by_user(ratings: DataFrame) -> DataFrame:
    return center(ratings, "user_id")


def center_by_item(ratings: DataFrame) -> DataFrame:
    return center(ratings, "item_id")


def scaled_centering(ratings: DataFrame, key: str) -> DataFrame:
    """Centred ratings scaled by the group size, ``cs = n * rating - sum``,
    with the group's squared norm ``nsq = sum(cs^2)``.

    Cosine similarity ignores scale, so ``cs`` gives the same similarities
    as ``rating - mean``; for whole-number ratings every ``cs``, dot product
    and squared norm is an exact integer in double precision, which keeps
    ``sim > 0`` tests and rank ties free of rounding noise.
    Output: ``key, other, rating, cs, n, nsq``.
    """
    stats = _group_stats(ratings, key).select(key, "n", "s")
    scaled = ratings.join(stats, key).withColumn(
        "cs", F.col("n").cast("double") * F.col("rating") - F.col("s")
    )
    norms = scaled.groupBy(key).agg(F.sum(F.col("cs") * F.col("cs")).alias("nsq"))
    return scaled.join(norms, key).drop("s")


def vector_norms(ratings: DataFrame, key: str = "user_id") -> DataFrame:
    """L2 norm of each key's mean-centred rating vector (0 for a key whose
    ratings are all equal)."""
    stats = _group_stats(ratings, key).select(key, "n", "s")
    scaled = ratings.join(stats, key).withColumn(
        "cs", F.col("n").cast("double") * F.col("rating") - F.col("s")
    )
    return scaled.groupBy(key).agg(
        (F.sqrt(F.sum(F.col("cs") * F.col("cs"))) / F.max("n").cast("double")).alias("norm")
    )
