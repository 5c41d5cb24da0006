"""Queries whose result SQL cannot state, checked against brute force,
exact round trips, error bounds or held-out data."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from ratescope.operators import similarity as S
from ratescope.plans import recommender, text_study
from ratescope.plans import reference_sql as sql


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rating_kcore_is_the_fixed_point(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    latest = duckdb_result(data_dir, sql.LATEST_RATING)
    while True:
        items = latest.groupby("item_id")["user_id"].transform("size")
        users_left = latest[items >= 30]
        users = users_left.groupby("user_id")["item_id"].transform("size")
        nxt = users_left[users >= 5]
        if len(nxt) == len(latest):
            break
        latest = nxt
    got = recommender.rating_kcore(spark, data_dir).toPandas()
    assert_same_rows(got, latest.reset_index(drop=True)[["user_id", "item_id", "rating"]])
    assert got.groupby("item_id").size().min() >= 30
    assert got.groupby("user_id").size().min() >= 5


@pytest.mark.parametrize("job,key,other,count", [
    (recommender.user_vectors, "user_id", "item_id", "n_items"),
    (recommender.item_vectors, "item_id", "user_id", "n_users"),
])
def test_vectors_round_trip(spark, data_root, job, key, other, count):
    data_dir = f"{data_root}/sf0.01"
    vecs = job(spark, data_dir)
    exploded = vecs.select(key, F.explode("ratings").alias(other, "rating")).toPandas()
    prepared = duckdb_result(data_dir, sql.PREPARE_RATINGS)
    assert_same_rows(exploded[[key, other, "rating"]], prepared[[key, other, "rating"]])
    sizes = vecs.select(count, F.size("ratings").alias("s")).toPandas()
    assert (sizes[count] == sizes["s"]).all()


def test_approx_distinct_raters_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = recommender.approx_distinct_raters_per_item(spark, data_dir).toPandas()
    exact = duckdb_result(
        data_dir,
        "SELECT business_id, count(DISTINCT user_id) AS n FROM reviews "
        "WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY business_id",
    )
    merged = exact.merge(got, on="business_id", how="outer")
    assert merged["n"].notna().all() and merged["approx_users"].notna().all()
    err = (merged["approx_users"] - merged["n"]).abs()
    assert (err <= (0.05 * merged["n"]).clip(lower=1)).all()


def _exact_pairs(data_dir):
    exact = duckdb_result(data_dir, sql.TOP_NEIGHBORS_ALL_USERS)
    return {(r.user_id, r.neighbor_id): r.sim for r in exact.itertuples()}


def _check_approx(got: pd.DataFrame, exact: dict, all_sims: dict, min_recall: float):
    assert got.groupby("user_id").size().max() <= 50
    for r in got.itertuples():
        assert r.sim == pytest.approx(all_sims[(r.user_id, r.neighbor_id)], rel=1e-9)
    found = {(r.user_id, r.neighbor_id) for r in got.itertuples()}
    recall = len(found & set(exact)) / len(exact)
    assert recall >= min_recall, recall


def _all_qualifying(data_dir):
    statement = sql.TOP_NEIGHBORS_ALL_USERS.replace(
        "SELECT target_id AS user_id, rnk AS rank, neighbor_id, sim FROM unbr",
        "SELECT target_id AS user_id, neighbor_id, sim FROM usim",
    )
    return {(r.user_id, r.neighbor_id): r.sim for r in duckdb_result(data_dir, statement).itertuples()}


def test_approx_neighbors_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = recommender.approx_top_neighbors_all_users(spark, data_dir).toPandas()
    _check_approx(got, _exact_pairs(data_dir), _all_qualifying(data_dir), 0.9)


@pytest.mark.parametrize("recall", [0.9, 0.97])
def test_neighbors_by_rare_columns_keep_their_recall(spark, data_root, recall):
    """Forced, since so few users are compared whole otherwise: every returned
    pair must qualify and carry its exact similarity, and few may be missed."""
    data_dir = f"{data_root}/sf0.01"
    prepared = recommender.prepared(spark, data_dir)
    got = S.approx_top_k(prepared, "user_id", "item_id", 50, min_overlap=2, recall=recall, worth=float("inf")).toPandas()
    _check_approx(got, _exact_pairs(data_dir), _all_qualifying(data_dir), recall - 0.01)


def test_neighbors_in_many_towns_take_few_comparisons(spark, data_root):
    """Towns with venues of their own and one chain that all users know: the
    work must grow with the users, not with their square."""
    data_dir = f"{data_root}/sf0.01"
    prepared = recommender.prepared(spark, data_dir)
    chain = prepared.groupBy("item_id").count().orderBy(F.desc("count")).first()["item_id"]
    towns = prepared.withColumn("town", F.explode(F.sequence(F.lit(1), F.lit(8))))
    own = F.when(F.col("item_id") == chain, chain).otherwise(F.concat("item_id", F.lit("-"), "town"))
    towns = towns.select(F.concat("user_id", F.lit("-"), "town").alias("user_id"), own.alias("item_id"), "rating")
    got = S.approx_top_k(towns, "user_id", "item_id", 50, min_overlap=2)
    assert "MapInPandas" not in got._jdf.queryExecution().executedPlan().toString()
    exact = S.all_pairs_top_k(towns, "user_id", "item_id", 50, 2).select("user_id", "neighbor_id", "sim")
    want = {(r.user_id, r.neighbor_id): r.sim for r in exact.collect()}
    found = {(r.user_id, r.neighbor_id): r.sim for r in got.collect()}
    assert len(found.keys() & want.keys()) >= 0.93 * len(want)
    assert all(found[p] == pytest.approx(want[p]) for p in found.keys() & want.keys())


def test_blocked_all_pairs_independent_of_block_size(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    prepared = recommender.prepared(spark, data_dir)
    one = S.all_pairs_top_k(prepared, "user_id", "item_id", 50, 2, rows_per_block=100000).toPandas()
    many = S.all_pairs_top_k(prepared, "user_id", "item_id", 50, 2, rows_per_block=25).toPandas()
    assert_same_rows(many, one)


def test_token_hit_count_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = text_study.token_hit_count(spark, data_dir).toPandas().set_index("review_id")
    reviews = duckdb_result(
        data_dir,
        "SELECT DISTINCT review_id, text FROM reviews WHERE text IS NOT NULL AND length(text) >= 256",
    )
    lex = duckdb_result(data_dir, "SELECT DISTINCT trim(term) AS term FROM lexicon")
    patterns = []
    for t in lex["term"]:
        if t.endswith("*"):
            patterns.append(re.compile(r"(?<!\w)" + re.escape(t[:-1]), re.IGNORECASE))
        else:
            patterns.append(re.compile(r"(?<!\w)" + re.escape(t) + r"(?!\w)"))
    assert len(got) == len(reviews)
    for r in reviews.itertuples():
        tokens = r.text.split()
        n = sum(1 for p in patterns for tok in tokens if p.search(tok))
        assert got.loc[r.review_id, "n_hits"] == n, r.review_id
        assert got.loc[r.review_id, "n_tokens"] == len(tokens)


def test_blocked_all_pairs_across_small_batches(spark, data_root):
    """Tiny Arrow batches split columns and block pairs across batches."""
    data_dir = f"{data_root}/sf0.01"
    expected = duckdb_result(data_dir, sql.ITEM_NEIGHBORS_ALL_ITEMS)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        prepared = recommender.prepared(spark, data_dir)
        got = S.all_pairs_top_k(prepared, "item_id", "user_id", 50, 1, rows_per_block=7)
        got = got.select("item_id", "rank", "neighbor_id", "sim").toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert_same_rows(got, expected)
