"""Cleaning rules that land raw inputs as typed tables.

Each ``clean_*`` function returns the accepted rows and, where rows can be
rejected, the rejected rows with a ``reason``.  They are plain DataFrame
transformations, so the same rules serve the batch ingest jobs, the merge
jobs and the streaming jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.functions.validity import (
    MISSING_SENTINELS,
    is_header_row,
    is_missing,
    parse_decimal,
    review_reject_reason,
)

REVIEW_COLUMNS = [
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "useful",
    "funny",
    "cool",
    "text",
    "date",
    "ingested_at",
]
BUSINESS_COLUMNS = [
    "business_id",
    "name",
    "city",
    "state",
    "postal_code",
    "is_open",
    "categories",
]
REPORT_COLUMNS = [
    "hospital_pk",
    "collection_week",
    "state",
    "hospital_name",
    "hospital_subtype",
    "zip",
    "total_beds",
    "beds_used",
]
CAPACITY = "total_beds_7_day_avg"
USED = "inpatient_beds_used_7_day_avg"


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """All review columns plus ``reason`` (null for a valid row)."""
    return reviews.select(*REVIEW_COLUMNS, review_reject_reason().alias("reason"))


def clean_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid reviews, one row per review_id; rejected rows with reason).

    Copies of a review are exact, so keeping any one per review_id
    collapses repeats.
    """
    classified = classify_reviews(reviews)
    valid = (
        classified.where(F.col("reason").isNull())
        .select(*REVIEW_COLUMNS)
        .dropDuplicates(["review_id"])
    )
    rejected = classified.where(F.col("reason").isNotNull())
    return valid, rejected


def clean_businesses(businesses: DataFrame) -> DataFrame:
    """Venue rows with the columns copied unchanged (ids are unique)."""
    return businesses.select(*BUSINESS_COLUMNS)


def _bed_value(col: str, sentinels: Sequence[str]) -> tuple:
    missing = is_missing(col, sentinels)
    parsed = parse_decimal(col)
    bad = ~missing & parsed.isNull()
    return F.when(~missing, parsed), bad


def classify_reports(reports: DataFrame, sentinels: Sequence[str] = MISSING_SENTINELS) -> DataFrame:
    """Header lines removed; typed report columns plus ``reason`` (null when
    the row is accepted, ``unparsable_number`` when a bed value is neither a
    sentinel nor a number)."""
    body = reports.where(~is_header_row(reports.columns))
    total, bad_total = _bed_value(CAPACITY, sentinels)
    used, bad_used = _bed_value(USED, sentinels)
    return body.select(
        "hospital_pk",
        F.try_to_date(F.col("collection_week"), "yyyy/MM/dd").alias("collection_week"),
        "state",
        "hospital_name",
        "hospital_subtype",
        F.when(~is_missing("zip", sentinels), F.col("zip")).alias("zip"),
        total.alias("total_beds"),
        used.alias("beds_used"),
        F.when(bad_total | bad_used, F.lit("unparsable_number")).alias("reason"),
    )


def clean_reports(reports: DataFrame, sentinels: Sequence[str] = MISSING_SENTINELS) -> tuple[DataFrame, DataFrame]:
    """(typed reports, one row per hospital and week; rejected rows)."""
    classified = classify_reports(reports, sentinels)
    accepted = (
        classified.where(F.col("reason").isNull())
        .select(*REPORT_COLUMNS)
        .dropDuplicates(["hospital_pk", "collection_week"])
    )
    rejected = classified.where(F.col("reason").isNotNull())
    return accepted, rejected


def review_rejections(reviews: DataFrame) -> DataFrame:
    """``reason`` for every rejected stored review row, repeats included.

    A row is a duplicate when an identical row was stored before it.  Rows
    sharing a review_id are identical copies, so grouping by the id and the
    fields the rules read finds the copies without shuffling review text.
    """
    ranked = reviews.groupBy("review_id", "user_id", "business_id", "date", "stars").agg(
        F.count(F.lit(1)).alias("copies")
    )
    reason = review_reject_reason()
    # The first copy keeps the reason its own fields give; the other copies are duplicates.
    firsts = ranked.select(reason.alias("reason"), F.lit(1).cast("long").alias("n"))
    dups = ranked.where(F.col("copies") > 1).select(
        F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("n")
    )
    return firsts.unionByName(dups).where(F.col("reason").isNotNull())


def report_rejections(
    reports: DataFrame, min_capacity: float = 30.0, sentinels: Sequence[str] = MISSING_SENTINELS
) -> DataFrame:
    """``reason`` for every rejected stored report row, repeats included.

    Reasons in order: header, duplicate, missing_zip, missing_capacity,
    missing_used, low_capacity.
    """
    cols = reports.columns
    grouped = reports.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count(F.lit(1)).alias("copies")
    )
    header = is_header_row(cols)
    capacity = parse_decimal(CAPACITY)
    reason = (
        F.when(is_missing("zip", sentinels), F.lit("missing_zip"))
        .when(is_missing(CAPACITY, sentinels) | capacity.isNull(), F.lit("missing_capacity"))
        .when(is_missing(USED, sentinels) | parse_decimal(USED).isNull(), F.lit("missing_used"))
        .when(F.isnan(capacity) | (capacity < F.lit(float(min_capacity))), F.lit("low_capacity"))
    )
    headers = grouped.where(header).select(F.lit("header").alias("reason"), F.col("copies").alias("n"))
    body = grouped.where(~header)
    firsts = body.select(reason.alias("reason"), F.lit(1).cast("long").alias("n"))
    dups = body.where(F.col("copies") > 1).select(
        F.lit("duplicate").alias("reason"), (F.col("copies") - 1).alias("n")
    )
    return headers.unionByName(dups).unionByName(firsts).where(F.col("reason").isNotNull())


def rejection_counts(reviews: DataFrame, reports: DataFrame) -> DataFrame:
    """``table_name, reason, n_rows`` for every reason with at least one row."""
    r = review_rejections(reviews).withColumn("table_name", F.lit("reviews"))
    h = report_rejections(reports).withColumn("table_name", F.lit("hospital_reports"))
    return (
        r.unionByName(h)
        .groupBy("table_name", "reason")
        .agg(F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_rows") >= 1)
    )
