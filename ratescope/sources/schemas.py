"""Declared schemas of the input tables.

Inputs are read with these schemas instead of inferring them, so a changed
or malformed file fails loudly and every job sees the same column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

BUSINESSES = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("is_open", T.LongType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
    ]
)

# Weekly capacity reports arrive as text; the column order is the delivered one.
HOSPITAL_REPORT_COLUMNS = [
    "hospital_pk",
    "collection_week",
    "state",
    "ccn",
    "hospital_name",
    "address",
    "city",
    "zip",
    "hospital_subtype",
    "fips_code",
    "is_metro_micro",
    "total_beds_7_day_avg",
    "all_adult_hospital_beds_7_day_avg",
    "all_adult_hospital_inpatient_beds_7_day_avg",
    "inpatient_beds_used_7_day_avg",
    "icu_beds_used_7_day_avg",
]
HOSPITAL_REPORTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in HOSPITAL_REPORT_COLUMNS]
)

LEXICON = T.StructType([T.StructField("term", T.StringType())])
TARGET_USERS = T.StructType([T.StructField("user_id", T.StringType())])
TARGET_ZIPS = T.StructType([T.StructField("postal_code", T.StringType())])

TABLES: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "hospital_reports": HOSPITAL_REPORTS,
    "lexicon": LEXICON,
    "target_users": TARGET_USERS,
    "target_zips": TARGET_ZIPS,
}
