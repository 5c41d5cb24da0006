"""Outcome per group from repeated measurements: hospital bed usage by zip.

A weekly report row carries a hospital's capacity (``total_beds_7_day_avg``)
and use (``inpatient_beds_used_7_day_avg``).  The outcome of a postal code
is the unweighted mean, over the hospitals assigned to it, of each
hospital's mean weekly usage ratio.  Pooling beds across hospitals would
let large hospitals dominate, so means are always taken per hospital first.

All steps are narrow filters plus two small aggregations whose partial
(map-side) aggregation keeps shuffles to one row per hospital per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.functions.validity import (
    MISSING_SENTINELS,
    is_header_row,
    is_missing,
    parse_decimal,
)

CAPACITY = "total_beds_7_day_avg"
USED = "inpatient_beds_used_7_day_avg"


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove every row equal to the header line, wherever it appears."""
    return df.where(~is_header_row(df.columns))


def drop_sentinel_rows(
    df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = MISSING_SENTINELS
) -> DataFrame:
    """Keep rows in which none of ``cols`` is null or a sentinel string."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c, sentinels)
    return df.where(cond)


def filter_min_capacity(df: DataFrame, minimum: float = 30.0) -> DataFrame:
    """Keep rows whose numeric ``capacity`` is at least ``minimum``.

    NaN never passes (Spark orders NaN above every number).
    """
    return df.where(
        F.col("capacity").isNotNull()
        & ~F.isnan("capacity")
        & (F.col("capacity") >= F.lit(float(minimum)))
    )


def usage_ratio(df: DataFrame) -> DataFrame:
    """Add ``ratio = used / capacity``; it is not clamped to [0, 1]."""
    return df.withColumn("ratio", F.try_divide(F.col("used"), F.col("capacity")))


def record_usage_ratio(
    reports: DataFrame,
    min_capacity: float = 30.0,
    sentinels: Sequence[str] = MISSING_SENTINELS,
) -> DataFrame:
    """Valid weekly records with their usage ratio.

    Header lines are dropped, sentinel or unparsable values invalidate a
    record, capacity must reach ``min_capacity``, and exact repeats count
    once.  Output: ``hospital_pk, collection_week, zip, capacity, used,
    ratio`` with week and zip as stored.
    """
    cleaned = drop_sentinel_rows(drop_header_rows(reports), ["zip", CAPACITY, USED], sentinels)
    typed = cleaned.select(
        "hospital_pk",
        "collection_week",
        "zip",
        parse_decimal(CAPACITY).alias("capacity"),
        parse_decimal(USED).alias("used"),
    ).where(F.col("used").isNotNull())
    valid = filter_min_capacity(typed, min_capacity).distinct()
    return usage_ratio(valid)


def hospital_mean_usage(records: DataFrame) -> DataFrame:
    """Mean ratio per hospital, its zip (smallest of its records' zips) and
    the number of records behind the mean."""
    return records.groupBy("hospital_pk").agg(
        F.min("zip").alias("zip"),
        F.avg("ratio").alias("mean_ratio"),
        F.count(F.lit(1)).alias("n_records"),
    ).select("hospital_pk", "zip", "mean_ratio", "n_records")


def bed_usage_by_zip(hospitals: DataFrame) -> DataFrame:
    """Unweighted mean of hospital means per zip, with the hospital count."""
    return hospitals.groupBy("zip").agg(
        F.avg("mean_ratio").alias("mean_usage"),
        F.count(F.lit(1)).alias("n_hospitals"),
    )


def over_capacity_spells(records: DataFrame, full: float = 1.0) -> DataFrame:
    """Longest runs of consecutive weeks in which a hospital's ratio was at
    least ``full``, with their length and highest ratio.

    Of several records of a hospital and week, the highest ratio counts.
    Only full weeks are sorted, at most one row per hospital and week.
    """
    weeks = (
        records.where((F.col("ratio") >= full) & ~F.isnan("ratio"))
        .select("hospital_pk", F.try_to_date(F.col("collection_week"), "yyyy/MM/dd").alias("week"), "ratio")
        .where(F.col("hospital_pk").isNotNull() & F.col("week").isNotNull())
        .groupBy("hospital_pk", "week")
        .agg(F.max("ratio").alias("ratio"))
    )
    in_order = Window.partitionBy("hospital_pk").orderBy("week")
    follows = F.coalesce(F.date_add(F.lag("week").over(in_order), 7) == F.col("week"), F.lit(False))
    spells = weeks.withColumn("begins", (~follows).cast("int")).withColumn("spell", F.sum("begins").over(in_order))
    return (
        spells.groupBy("hospital_pk", "spell")
        .agg(
            F.min("week").alias("start_week"),
            F.max("week").alias("end_week"),
            F.count(F.lit(1)).alias("n_weeks"),
            F.max("ratio").alias("peak_ratio"),
        )
        .drop("spell")
    )


def hospital_weeks(records: DataFrame) -> DataFrame:
    """``hospital_pk, week, ratio``: each hospital's highest ratio in a week.
    Negative ratios come from an unrecognised missing value and count as no record."""
    week = F.try_to_date(F.col("collection_week"), "yyyy/MM/dd")
    weeks = records.where((F.col("ratio") >= 0) & ~F.isnan("ratio")).select("hospital_pk", week.alias("week"), "ratio")
    return weeks.where("hospital_pk IS NOT NULL AND week IS NOT NULL").groupBy("hospital_pk", "week").agg(F.max("ratio").alias("ratio"))


def full_hospital_alerts(weeks: DataFrame, latest: DataFrame, full: float = 1.0) -> DataFrame:
    """One alert when a hospital fills up, and one in the week after its last
    full week: ``free`` if beds are free again, ``silent`` if it doesn't report.

    ``weeks`` comes from :func:`hospital_weeks`; ``latest`` has the latest ``week`` that
    any hospital reported, up to which silence counts.
    """
    in_order = Window.partitionBy("hospital_pk").orderBy("week")
    is_full, day_after = F.col("ratio") >= full, F.date_add("week", 7)
    begins = ~F.coalesce((F.date_add(F.lag("week").over(in_order), 7) == F.col("week")) & (F.lag("ratio").over(in_order) >= full), F.lit(False))
    reports = F.coalesce(F.lead("week").over(in_order) == day_after, F.lit(False))
    ends = F.when(~reports, "silent").when(F.lead("ratio").over(in_order) < full, "free")
    events = weeks.select("hospital_pk", "week", is_full.alias("is_full"), F.when(begins, "full").alias("begins"), ends.alias("ends")).where("is_full")
    alerts = events.select("hospital_pk", "week", F.col("begins").alias("alert")).unionByName(events.select("hospital_pk", day_after.alias("week"), F.col("ends").alias("alert")))
    until = F.broadcast(latest.agg(F.max("week").alias("until"), F.lit("silent").alias("kind")))
    known = alerts.where("alert IS NOT NULL").join(until, F.col("alert") == F.col("kind"), "left")
    return known.where((F.col("alert") != "silent") | (F.col("week") <= F.col("until"))).select("hospital_pk", "week", "alert")


def weekly_bed_usage_by_zip(records: DataFrame) -> DataFrame:
    """Per zip and week: mean over hospitals of each hospital's mean ratio
    that week.  Each record counts for the zip stored on it."""
    per_hospital = records.groupBy("zip", "collection_week", "hospital_pk").agg(
        F.avg("ratio").alias("hospital_ratio")
    )
    return (
        per_hospital.groupBy("zip", "collection_week")
        .agg(
            F.avg("hospital_ratio").alias("mean_usage"),
            F.count(F.lit(1)).alias("n_hospitals"),
        )
        .select(
            "zip",
            F.try_to_date(F.col("collection_week"), "yyyy/MM/dd").alias("collection_week"),
            "mean_usage",
            "n_hospitals",
        )
    )
