"""Bed usage jobs: hospital capacity reports to an outcome per postal code.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.functions.validity import plain_postal_code
from ratescope.operators import outcomes as O
from ratescope.operators import places as G
from ratescope.operators.relational import filter_by_keys
from ratescope.sources.tables import read_table
from ratescope.workspace import materialize, run_folder


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.record_usage_ratio(read_table(spark, data_dir, "hospital_reports"))


def record_usage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid weekly records with ``ratio = used / capacity``."""
    return _records(spark, data_dir)


def hospital_mean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage ratio, zip and record count per hospital."""
    return O.hospital_mean_usage(_records(spark, data_dir))


def outcome_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per zip as a plan (no write): ``zip, mean_usage, n_hospitals``."""
    return O.bed_usage_by_zip(O.hospital_mean_usage(_records(spark, data_dir)))


def bed_usage_by_zip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Mean over hospitals of hospital mean usage, per zip; written as the
    outcome table and read back."""
    return materialize(outcome_by_zip(spark, data_dir), run_folder(spark, "bed_usage_by_zip", out_root))


def target_zip_bed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of the watched postal codes that have one."""
    watched = read_table(spark, data_dir, "target_zips")
    return filter_by_keys(outcome_by_zip(spark, data_dir), "zip", watched, "postal_code")


def weekly_bed_usage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean of hospital usage ratios per zip."""
    return O.weekly_bed_usage_by_zip(_records(spark, data_dir))


def over_capacity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a hospital's beds were full week after week."""
    return O.over_capacity_spells(_records(spark, data_dir))


def normalized_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue with its plain five-digit postal code and the number of
    hospitals that ever reported from that code, whatever its format."""
    reports = read_table(spark, data_dir, "hospital_reports")
    hospitals = reports.select(plain_postal_code(F.col("zip")).alias("zip5"), "hospital_pk").where(F.col("zip5").isNotNull())
    counts = hospitals.distinct().groupBy("zip5").agg(F.count("hospital_pk").alias("n_hospitals"))
    venues = read_table(spark, data_dir, "businesses").select(
        "business_id", "postal_code", plain_postal_code(F.col("postal_code")).alias("zip5")
    )
    return venues.join(counts, "zip5", "left").select(
        "business_id", "postal_code", "zip5", F.coalesce("n_hospitals", F.lit(0)).cast("long").alias("n_hospitals")
    )


def _places(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Communities and bed usage per zip, written once since the searches read them several times."""
    folder = run_folder(spark, "places")
    places = G.communities(read_table(spark, data_dir, "businesses"))
    return materialize(places, f"{folder}/communities"), materialize(outcome_by_zip(spark, data_dir), f"{folder}/usage")


def nearest_hospital_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every community with venues and the bed usage of its nearest hospital
    zip, so that communities without a hospital can enter the study."""
    return G.nearest_usage(*_places(spark, data_dir))


def bed_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose hospitals, together with those of the five nearest other
    places, are fuller or emptier than elsewhere.  A negative usage comes from
    an unrecognised missing value, so such places are left out."""
    places, usage = _places(spark, data_dir)
    return G.usage_clusters(G.hospital_places(places, usage.where("mean_usage >= 0")))


__all__ = [
    "bed_usage_clusters",
    "nearest_hospital_usage",
    "normalized_postal_code",
    "over_capacity_spells",
    "record_usage_ratio",
    "hospital_mean_usage",
    "bed_usage_by_zip",
    "target_zip_bed_usage",
    "weekly_bed_usage_by_zip",
    "outcome_by_zip",
]
