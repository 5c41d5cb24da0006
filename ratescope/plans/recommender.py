"""Recommender jobs: review log to prepared ratings, neighbour tables and
user-based / item-based collaborative filtering reports.

Each job takes the Spark session and the folder holding the input tables.
Jobs whose result is a reusable table (prepared ratings, neighbour tables,
recommendation reports) write it under a fresh run folder of the shared
root and return a DataFrame reading it back, which also cuts the lineage
for the steps that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.operators import local_favorites as V
from ratescope.operators import predict as P
from ratescope.operators import ratings as R
from ratescope.operators import similarity as S
from ratescope.operators.fair_scores import fair_scores
from ratescope.operators.relational import filter_by_keys, first_n_per_key
from ratescope.sources.tables import read_table
from ratescope.workspace import materialize, run_folder

NEIGHBORS = 50
REPORT_SIZE = 10


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "target_users")


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared ratings as a plan (no write)."""
    return R.prepare_ratings(_reviews(spark, data_dir))


def _prepared_table(spark: SparkSession, data_dir: str, job: str, out_root: str | None) -> DataFrame:
    return materialize(prepared(spark, data_dir), run_folder(spark, f"{job}/prepared_ratings", out_root))


# --- rating preparation -----------------------------------------------------

def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent valid rating per user and venue."""
    return R.latest_rating(_reviews(spark, data_dir))


def item_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raters and mean latest rating per venue."""
    return R.item_rater_counts(R.latest_rating(_reviews(spark, data_dir)))


def fair_venue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every venue after taking out how lenient or strict its raters are."""
    return fair_scores(R.latest_rating(_reviews(spark, data_dir)))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct-user estimate per venue."""
    return R.approx_distinct_raters(_reviews(spark, data_dir))


def filter_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ratings of venues with at least 30 distinct raters."""
    return R.filter_item_support(R.latest_rating(_reviews(spark, data_dir)))


def filter_user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest ratings of users with at least 5 venues (no venue filter)."""
    return R.filter_user_support(R.latest_rating(_reviews(spark, data_dir)))


def prepare_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The prepared rating matrix, written as a table and read back."""
    return _prepared_table(spark, data_dir, "prepare_ratings", out_root)


def target_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched user's first 10 prepared ratings by venue id."""
    mine = filter_by_keys(prepared(spark, data_dir), "user_id", _targets(spark, data_dir))
    return first_n_per_key(mine, "user_id", [F.col("item_id").asc()], REPORT_SIZE).select(
        "user_id", "rank", "item_id", "rating"
    )


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_vectors(prepared(spark, data_dir))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.item_vectors(prepared(spark, data_dir))


def center_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.center_by_user(prepared(spark, data_dir))


def center_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.center_by_item(prepared(spark, data_dir))


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vector_norms(prepared(spark, data_dir), "user_id")


def rating_kcore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support filters repeated to a fixed point."""
    return R.rating_kcore(R.latest_rating(_reviews(spark, data_dir)))


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated local venues for the users whom collaborative filtering
    leaves out because they have too few prepared ratings."""
    folder = run_folder(spark, "cold_start")
    latest = materialize(R.latest_rating(_reviews(spark, data_dir)), f"{folder}/ratings")
    kept = R.filter_user_support(R.filter_item_support(latest)).select("user_id")
    served = latest.select("user_id").distinct().join(kept, "user_id", "left_anti")
    return V.recommend_local_favorites(latest, read_table(spark, data_dir, "businesses"), served)


# --- user-based, watched users ----------------------------------------------

def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.co_rated_pairs(prepared(spark, data_dir), _targets(spark, data_dir))


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.user_similarity(prepared(spark, data_dir), _targets(spark, data_dir))


def _user_neighbors(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    return S.top_k_neighbors(S.user_similarity(ratings, targets), "target_id", NEIGHBORS)


def top_k_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _user_neighbors(prepared(spark, data_dir), _targets(spark, data_dir))


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = prepared(spark, data_dir)
    return P.neighbor_ratings(_user_neighbors(ratings, _targets(spark, data_dir)), ratings)


def unseen_candidate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = prepared(spark, data_dir)
    return P.unseen_candidate_items(_user_neighbors(ratings, _targets(spark, data_dir)), ratings)


def predict_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = prepared(spark, data_dir)
    return P.predict_user_based(_user_neighbors(ratings, _targets(spark, data_dir)), ratings)


def recommend_user_based(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Watched users' first 10 user-based predictions by venue id."""
    ratings = _prepared_table(spark, data_dir, "recommend_user_based", out_root)
    preds = P.predict_user_based(_user_neighbors(ratings, _targets(spark, data_dir)), ratings)
    return materialize(
        P.first_predictions(preds, REPORT_SIZE),
        run_folder(spark, "recommend_user_based/recommendations", out_root),
    )


# --- user-based, every user -------------------------------------------------

def _all_user_neighbors(ratings: DataFrame) -> DataFrame:
    return S.all_pairs_top_k(ratings, "user_id", "item_id", NEIGHBORS, min_overlap=2)


def top_neighbors_all_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Top-50 neighbour table of every prepared user."""
    table = _all_user_neighbors(prepared(spark, data_dir)).select("user_id", "rank", "neighbor_id", "sim")
    return materialize(table, run_folder(spark, "top_neighbors_all_users", out_root))


def recommend_user_based_all_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """First 10 user-based predictions of every prepared user."""
    ratings = _prepared_table(spark, data_dir, "recommend_user_based_all_users", out_root)
    neighbors = materialize(
        _all_user_neighbors(ratings).select("user_id", "rank", "neighbor_id", "sim"),
        run_folder(spark, "recommend_user_based_all_users/neighbors", out_root),
    )
    return materialize(
        P.first_user_based(neighbors, ratings, REPORT_SIZE),
        run_folder(spark, "recommend_user_based_all_users/recommendations", out_root),
    )


def approx_top_neighbors_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-50 neighbours of every prepared user (exact sims)."""
    approx = S.approx_top_k(prepared(spark, data_dir), "user_id", "item_id", NEIGHBORS, min_overlap=2)
    return approx.select("user_id", "neighbor_id", "sim")


# --- item-based, watched users ----------------------------------------------

def target_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.target_items(prepared(spark, data_dir), _targets(spark, data_dir))


def item_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_candidate_pairs(prepared(spark, data_dir), _targets(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.item_similarity(prepared(spark, data_dir), _targets(spark, data_dir))


def _item_neighbors(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    return S.top_k_neighbors(S.item_similarity(ratings, targets), "item_id", NEIGHBORS)


def top_k_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_neighbors(prepared(spark, data_dir), _targets(spark, data_dir))


def _item_predictions(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    users = S.present_targets(ratings, targets)
    return P.predict_item_based(_item_neighbors(ratings, targets), ratings, users)


def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    return _item_predictions(prepared(spark, data_dir), _targets(spark, data_dir))


def recommend_item_based(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Watched users' first 10 item-based predictions by venue id."""
    ratings = _prepared_table(spark, data_dir, "recommend_item_based", out_root)
    preds = _item_predictions(ratings, _targets(spark, data_dir))
    return materialize(
        P.first_predictions(preds, REPORT_SIZE),
        run_folder(spark, "recommend_item_based/recommendations", out_root),
    )


# --- item-based, every venue and user ----------------------------------------

def _all_item_neighbors(ratings: DataFrame) -> DataFrame:
    return S.all_pairs_top_k(ratings, "item_id", "user_id", NEIGHBORS, min_overlap=1)


def item_neighbors_all_items(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Top-50 neighbour table of every prepared venue."""
    table = _all_item_neighbors(prepared(spark, data_dir)).select("item_id", "rank", "neighbor_id", "sim")
    return materialize(table, run_folder(spark, "item_neighbors_all_items", out_root))


def recommend_item_based_all_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """First 10 item-based predictions of every prepared user."""
    ratings = _prepared_table(spark, data_dir, "recommend_item_based_all_users", out_root)
    neighbors = materialize(
        _all_item_neighbors(ratings).select("item_id", "rank", "neighbor_id", "sim"),
        run_folder(spark, "recommend_item_based_all_users/neighbors", out_root),
    )
    return materialize(
        P.first_item_based(neighbors, ratings, REPORT_SIZE),
        run_folder(spark, "recommend_item_based_all_users/recommendations", out_root),
    )


# --- latent factors ------------------------------------------------------------

def latent_factor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched users' 10 best unseen venues under an ALS factor model."""
    from ratescope.operators.factors import recommend_unseen

    return recommend_unseen(prepared(spark, data_dir), _targets(spark, data_dir), REPORT_SIZE)


# --- evaluation ---------------------------------------------------------------

def recommendation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, RMSE and MAE of user-based, item-based and factor predictions
    of each user's most recent prepared rating, held out from training."""
    from ratescope.operators.evaluation import holdout_errors

    reviews = _reviews(spark, data_dir)
    prepared_ratings = materialize(
        R.prepare_ratings(reviews), run_folder(spark, "recommendation_holdout_error/prepared_ratings")
    )
    return holdout_errors(prepared_ratings, R.latest_rating(reviews, keep_date=True))
