"""Ingest jobs: land raw inputs as clean typed tables, plus the data
quality report of what was set aside.

Batch jobs write their tables (and quarantines) under a fresh run folder of
the shared root and return the landed table.  The incremental jobs run the
streaming versions in :mod:`ratescope.streaming.jobs` over the table as it
is stored and return their final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratescope.operators import lexicon as L
from ratescope.sources import ingest as I
from ratescope.sources.tables import read_table
from ratescope.streaming import jobs as J
from ratescope.workspace import materialize, run_folder, write_table


def ingest_reviews(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Valid reviews, once per review_id, with invalid rows quarantined."""
    folder = run_folder(spark, "ingest_reviews", out_root)
    clean, rejected = I.clean_reviews(read_table(spark, data_dir, "reviews"))
    write_table(rejected, f"{folder}/quarantine")
    return materialize(clean, f"{folder}/reviews")


def ingest_businesses(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The venue table, postal codes and categories as delivered."""
    folder = run_folder(spark, "ingest_businesses", out_root)
    return materialize(I.clean_businesses(read_table(spark, data_dir, "businesses")), f"{folder}/businesses")


def ingest_hospital_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed weekly reports: headers dropped, sentinels null, one row per
    hospital and week; rows with unparsable bed values quarantined."""
    folder = run_folder(spark, "ingest_hospital_reports", out_root)
    clean, rejected = I.clean_reports(read_table(spark, data_dir, "hospital_reports"))
    write_table(rejected, f"{folder}/quarantine")
    return materialize(clean, f"{folder}/hospital_reports")


def ingest_lexicon(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The prepared dictionary: distinct normalised terms with stem and kind."""
    folder = run_folder(spark, "ingest_lexicon", out_root)
    return materialize(L.prepare_lexicon(read_table(spark, data_dir, "lexicon")), f"{folder}/lexicon")


def report_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected input rows per table and reason."""
    return I.rejection_counts(
        read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "hospital_reports")
    )


def stream_reviews_to_table(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.stream_reviews_to_table(spark, data_dir, run_folder(spark, "stream_reviews_to_table", out_root))


def upsert_latest_ratings(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.upsert_latest_ratings(spark, data_dir, run_folder(spark, "upsert_latest_ratings", out_root))


def merge_hospital_reports(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.merge_hospital_reports(spark, data_dir, run_folder(spark, "merge_hospital_reports", out_root))


def stream_bed_usage_by_zip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.stream_bed_usage_by_zip(spark, data_dir, run_folder(spark, "stream_bed_usage_by_zip", out_root))


def stream_term_usage_by_zip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.stream_term_usage_by_zip(spark, data_dir, run_folder(spark, "stream_term_usage_by_zip", out_root))


def stream_item_rater_counts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.stream_item_rater_counts(spark, data_dir, run_folder(spark, "stream_item_rater_counts", out_root))


def stream_user_recommendations(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    return J.stream_user_recommendations(
        spark, data_dir, run_folder(spark, "stream_user_recommendations", out_root)
    )


def stream_full_hospital_alerts(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """One alert when a hospital's beds fill up, and one when it has free beds again or stops reporting."""
    return J.stream_full_hospital_alerts(spark, data_dir, run_folder(spark, "stream_full_hospital_alerts", out_root))


def stream_usage_with_outcome(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Each community's weekly term usage beside its weekly hospital bed usage, from two streams."""
    return J.stream_usage_with_outcome(spark, data_dir, run_folder(spark, "stream_usage_with_outcome", out_root))
