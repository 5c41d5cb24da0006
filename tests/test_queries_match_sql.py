"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables (the sf0.01 tables and the small table set
with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_result
from ratescope.plans import bed_usage, ingest, recommender, text_study
from ratescope.plans import reference_sql as sql

CASES = [
    ("ingest_reviews", ingest.ingest_reviews, sql.INGEST_REVIEWS),
    ("ingest_businesses", ingest.ingest_businesses, sql.INGEST_BUSINESSES),
    ("ingest_hospital_reports", ingest.ingest_hospital_reports, sql.INGEST_HOSPITAL_REPORTS),
    ("ingest_lexicon", ingest.ingest_lexicon, sql.INGEST_LEXICON),
    ("report_rejection_counts", ingest.report_rejection_counts, sql.REPORT_REJECTION_COUNTS),
    ("stream_reviews_to_table", ingest.stream_reviews_to_table, sql.INGEST_REVIEWS),
    ("upsert_latest_ratings", ingest.upsert_latest_ratings, sql.LATEST_RATING_WITH_DATE),
    ("merge_hospital_reports", ingest.merge_hospital_reports, sql.INGEST_HOSPITAL_REPORTS),
    ("stream_bed_usage_by_zip", ingest.stream_bed_usage_by_zip, sql.BED_USAGE_BY_ZIP),
    ("stream_term_usage_by_zip", ingest.stream_term_usage_by_zip, sql.TERM_USAGE_BY_ZIP),
    ("stream_item_rater_counts", ingest.stream_item_rater_counts, sql.ITEM_RATER_COUNTS),
    ("stream_user_recommendations", ingest.stream_user_recommendations, sql.RECOMMEND_USER_BASED),
    ("stream_full_hospital_alerts", ingest.stream_full_hospital_alerts, sql.FULL_HOSPITAL_ALERTS),
    ("stream_usage_with_outcome", ingest.stream_usage_with_outcome, sql.USAGE_WITH_OUTCOME),
    ("latest_rating", recommender.latest_rating, sql.LATEST_RATING),
    ("item_rater_counts", recommender.item_rater_counts, sql.ITEM_RATER_COUNTS),
    ("filter_item_support", recommender.filter_item_support, sql.FILTER_ITEM_SUPPORT),
    ("filter_user_support", recommender.filter_user_support, sql.FILTER_USER_SUPPORT),
    ("cold_start_recommendations", recommender.cold_start_recommendations, sql.COLD_START_RECOMMENDATIONS),
    ("prepare_ratings", recommender.prepare_ratings, sql.PREPARE_RATINGS),
    ("target_user_ratings", recommender.target_user_ratings, sql.TARGET_USER_RATINGS),
    ("center_by_user", recommender.center_by_user, sql.CENTER_BY_USER),
    ("center_by_item", recommender.center_by_item, sql.CENTER_BY_ITEM),
    ("vector_norms", recommender.vector_norms, sql.VECTOR_NORMS),
    ("co_rated_pairs", recommender.co_rated_pairs, sql.CO_RATED_PAIRS),
    ("user_similarity", recommender.user_similarity, sql.USER_SIMILARITY),
    ("top_k_neighbors", recommender.top_k_neighbors, sql.TOP_K_NEIGHBORS),
    ("neighbor_ratings", recommender.neighbor_ratings, sql.NEIGHBOR_RATINGS),
    ("unseen_candidate_items", recommender.unseen_candidate_items, sql.UNSEEN_CANDIDATE_ITEMS),
    ("predict_user_based", recommender.predict_user_based, sql.PREDICT_USER_BASED),
    ("recommend_user_based", recommender.recommend_user_based, sql.RECOMMEND_USER_BASED),
    ("top_neighbors_all_users", recommender.top_neighbors_all_users, sql.TOP_NEIGHBORS_ALL_USERS),
    ("recommend_user_based_all_users", recommender.recommend_user_based_all_users, sql.RECOMMEND_USER_BASED_ALL_USERS),
    ("target_items", recommender.target_items, sql.TARGET_ITEMS),
    ("item_candidate_pairs", recommender.item_candidate_pairs, sql.ITEM_CANDIDATE_PAIRS),
    ("item_similarity", recommender.item_similarity, sql.ITEM_SIMILARITY),
    ("top_k_item_neighbors", recommender.top_k_item_neighbors, sql.TOP_K_ITEM_NEIGHBORS),
    ("predict_item_based", recommender.predict_item_based, sql.PREDICT_ITEM_BASED),
    ("recommend_item_based", recommender.recommend_item_based, sql.RECOMMEND_ITEM_BASED),
    ("item_neighbors_all_items", recommender.item_neighbors_all_items, sql.ITEM_NEIGHBORS_ALL_ITEMS),
    ("recommend_item_based_all_users", recommender.recommend_item_based_all_users, sql.RECOMMEND_ITEM_BASED_ALL_USERS),
    ("record_usage_ratio", bed_usage.record_usage_ratio, sql.RECORD_USAGE_RATIO),
    ("hospital_mean_usage", bed_usage.hospital_mean_usage, sql.HOSPITAL_MEAN_USAGE),
    ("bed_usage_by_zip", bed_usage.bed_usage_by_zip, sql.BED_USAGE_BY_ZIP),
    ("target_zip_bed_usage", bed_usage.target_zip_bed_usage, sql.TARGET_ZIP_BED_USAGE),
    ("weekly_bed_usage_by_zip", bed_usage.weekly_bed_usage_by_zip, sql.WEEKLY_BED_USAGE_BY_ZIP),
    ("over_capacity_spells", bed_usage.over_capacity_spells, sql.OVER_CAPACITY_SPELLS),
    ("review_postal_codes", text_study.review_postal_codes, sql.REVIEW_POSTAL_CODES),
    ("review_term_matches", text_study.review_term_matches, sql.REVIEW_TERM_MATCHES),
    ("reviews_per_zip", text_study.reviews_per_zip, sql.REVIEWS_PER_ZIP),
    ("term_usage_by_zip", text_study.term_usage_by_zip, sql.TERM_USAGE_BY_ZIP),
    ("weekly_term_usage_by_zip", text_study.weekly_term_usage_by_zip, sql.WEEKLY_TERM_USAGE_BY_ZIP),
    ("top_terms_by_zip", text_study.top_terms_by_zip, sql.TOP_TERMS_BY_ZIP),
    ("target_zip_top_terms", text_study.target_zip_top_terms, sql.TARGET_ZIP_TOP_TERMS),
    ("term_usage_executed_case", text_study.term_usage_executed_case, sql.TERM_USAGE_EXECUTED_CASE),
    ("frequent_phrases_by_zip", text_study.frequent_phrases_by_zip, sql.FREQUENT_PHRASES_BY_ZIP),
    ("term_usage_overall", text_study.term_usage_overall, sql.TERM_USAGE_OVERALL),
    ("usage_outcome_pairs", text_study.usage_outcome_pairs, sql.USAGE_OUTCOME_PAIRS),
    ("zscore_by_term", text_study.zscore_by_term, sql.ZSCORE_BY_TERM),
    ("term_outcome_association", text_study.term_outcome_association, sql.TERM_OUTCOME_ASSOCIATION),
    ("top_correlated_terms", text_study.top_correlated_terms, sql.TOP_CORRELATED_TERMS),
    ("term_association_sparse", text_study.term_association_sparse, sql.TERM_ASSOCIATION_SPARSE),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, dataset, name, job, statement):
    data_dir = f"{data_root}/{dataset}"
    actual = job(spark, data_dir).toPandas()
    expected = duckdb_result(data_dir, statement)
    assert len(expected) > 0, f"{name} has no rows on {dataset}"
    assert_same_rows(actual, expected)
