"""Venue scores that allow for lenient and strict raters.

Each rating is taken as the overall mean plus its user's leniency plus its
venue's merit.  The leniencies and merits that fit best, with a penalty on their
squares, solve a sparse linear system with one equation per user and venue.
For given merits the best leniencies are plain averages, which leaves a system
of the venues alone.  It is solved by conjugate gradients, whose steps
are joins and sums over the ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratescope.workspace import materialize, run_folder

PENALTY = 5.0
ROUNDING = 1e-14


def _without_leniency(ratings: DataFrame, value: Column, penalty: float) -> DataFrame:
    """``item_id, n, rest``: the sum of ``value`` over each venue's ratings, less what its users' leniency explains."""
    users = ratings.groupBy("user_id").agg((F.sum(value) / (F.count(F.lit(1)) + penalty)).alias("leniency"))
    return ratings.join(users, "user_id").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(value - F.col("leniency")).alias("rest")
    )


def fair_scores(
    ratings: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-9, max_steps: int = 1000, work_dir: str | None = None
) -> DataFrame:
    """``item_id, n_ratings, mean_rating, score`` of every rated venue.

    ``ratings`` has one ``rating`` per ``user_id`` and ``item_id``.  ``score`` is the overall mean
    plus the venue's merit, and differs from the exact solution by at most ``tolerance``: no eigenvalue
    of the system is below ``penalty``, so the length of what is left of its right side, divided by
    ``penalty``, bounds the error of every venue.  Where sums are so large that doubles don't allow
    this, what is left is at most ``ROUNDING`` of the right side.  Each step writes one row per venue
    under ``work_dir`` and goes on from there.  Raises an error if ``max_steps`` aren't enough.
    """
    folder = work_dir or run_folder(ratings.sparkSession, "fair_scores")
    ratings = materialize(ratings.select("user_id", "item_id", "rating"), f"{folder}/ratings")
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    start = _without_leniency(ratings, F.col("rating") - F.lit(mean), penalty)
    zero, weight = F.lit(0.0), F.col("n") + F.lit(penalty)
    # merit: the solution so far; rest: what is left of the right side; way: the direction of the next step.
    venues = materialize(start.select("item_id", "n", zero.alias("merit"), "rest", (F.col("rest") / weight).alias("way")), f"{folder}/step-0")
    lengths = lambda rest: (F.sum(rest * rest / weight), F.sum(rest * rest))
    size, left = venues.agg(*lengths(F.col("rest"))).first()
    enough = max(tolerance * penalty, ROUNDING * (left or 0.0) ** 0.5)
    for step in range(1, max_steps + 1):
        if (left or 0.0) ** 0.5 <= enough:
            break
        ways = ratings.join(venues.select("item_id", "way"), "item_id")
        moved = _without_leniency(ways, F.col("way"), penalty).select("item_id", F.col("rest").alias("moved"))
        venues = venues.join(moved, "item_id").withColumn("change", F.col("moved") + F.lit(penalty) * F.col("way"))
        venues = materialize(venues, f"{folder}/step-{step}")
        length = F.lit(size / venues.agg(F.sum(F.col("way") * F.col("change"))).first()[0])
        rest = F.col("rest") - length * F.col("change")
        before, (size, left) = size, venues.agg(*lengths(rest)).first()
        way = rest / weight + F.lit(size / before) * F.col("way")
        venues = venues.select("item_id", "n", (F.col("merit") + length * F.col("way")).alias("merit"), rest.alias("rest"), way.alias("way"))
    else:
        raise RuntimeError(f"Venue scores are still off by up to {left ** 0.5 / penalty} after {max_steps} steps.")
    means = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return means.join(venues, "item_id").select("item_id", "n_ratings", "mean_rating", (F.lit(mean) + F.col("merit")).alias("score"))
