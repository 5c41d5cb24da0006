"""Text study jobs: dictionary term usage per postal code and its
association with hospital bed usage.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.functions.stats import bonferroni, t_test_p_value
from ratescope.operators import association as A
from ratescope.operators import lexicon as L
from ratescope.operators import prediction as P
from ratescope.operators.phrases import frequent_phrases
from ratescope.operators.relational import filter_by_keys
from ratescope.operators.resampling import resampled_association
from ratescope.plans.bed_usage import outcome_by_zip, weekly_bed_usage_by_zip
from ratescope.sources.tables import read_table
from ratescope.workspace import materialize, run_folder


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
        read_table(spark, data_dir, "lexicon"),
    )


def review_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each long review with its venue's postal code and length."""
    reviews, businesses, _ = _inputs(spark, data_dir)
    return L.review_postal_codes(reviews, businesses)


def review_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(review_id, term)`` for every dictionary term a long review mentions."""
    return L.review_term_matches(*_inputs(spark, data_dir))


def reviews_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of long reviews per postal code."""
    reviews, businesses, _ = _inputs(spark, data_dir)
    return L.docs_per_group(reviews, businesses)


def usage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term usage per postal code as a plan (no write)."""
    return L.term_usage(*_inputs(spark, data_dir))


def term_usage_by_zip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Share of long reviews mentioning each term, per postal code; written
    as the term usage table and read back."""
    return materialize(usage_by_zip(spark, data_dir), run_folder(spark, "term_usage_by_zip", out_root))


def weekly_term_usage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of long reviews mentioning each term, per postal code and
    Sunday-based review week (the weeks of the hospital reports)."""
    return L.weekly_term_usage(*_inputs(spark, data_dir))


def top_terms_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used terms of every postal code."""
    return L.top_terms_per_group(usage_by_zip(spark, data_dir))


def target_zip_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most used terms of each watched postal code.

    The watched codes restrict the venues before any text is matched.
    """
    reviews, businesses, lexicon = _inputs(spark, data_dir)
    watched = read_table(spark, data_dir, "target_zips")
    venues = filter_by_keys(businesses, "postal_code", watched, "postal_code")
    return L.top_terms_per_group(L.term_usage(reviews, venues, lexicon, prefilter=True))


def term_usage_executed_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term usage where prefix terms ignore case and whole words do not."""
    return L.term_usage(*_inputs(spark, data_dir), case_mode="mixed")


def token_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per long review, matching (pattern, white-space token) pairs."""
    reviews, _, lexicon = _inputs(spark, data_dir)
    return L.token_hit_count(reviews, lexicon)


def term_usage_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all long reviews mentioning each term."""
    return L.term_usage_overall(*_inputs(spark, data_dir))


def frequent_phrases_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that a community's reviews use often and the dictionary lacks,
    as candidates for new terms."""
    reviews, businesses, lexicon = _inputs(spark, data_dir)
    return frequent_phrases(reviews, businesses, L.prepare_lexicon(lexicon))


def _usage_and_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Term usage where terms occur, the postal codes with reviews, and the terms.

    The counts behind the first two are written once, so that reviews are read once.
    """
    reviews, businesses, lexicon = _inputs(spark, data_dir)
    counts = materialize(L.term_counts(reviews, businesses, lexicon), run_folder(spark, "term_counts"))
    return L.usage_shares(counts, "postal_code"), counts.where("term IS NULL").select("postal_code"), L.prepare_lexicon(lexicon)


def _aligned(spark: SparkSession, data_dir: str, fill_zero: bool = True):
    usage, codes, terms = _usage_and_codes(spark, data_dir)
    return A.join_usage_outcome(usage, outcome_by_zip(spark, data_dir), codes, terms, fill_zero), terms


def usage_outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's usage next to the outcome, for every code with both."""
    return _aligned(spark, data_dir)[0]


def zscore_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and outcome standardised within each term."""
    return A.zscore_by_term(_aligned(spark, data_dir)[0])


def association_tests(spark: SparkSession, data_dir: str, fill_zero: bool = True) -> DataFrame:
    """Correlation tests of every term as a plan over the written term counts."""
    if not fill_zero:
        aligned, terms = _aligned(spark, data_dir, fill_zero)
        return A.term_tests(A.term_correlation(aligned), terms)
    usage, codes, terms = _usage_and_codes(spark, data_dir)
    hits = usage.withColumnRenamed("postal_code", "point")
    outcomes = A.outcome_groups(outcome_by_zip(spark, data_dir), codes)
    return A.term_tests(A.correlation_from_hits(hits, outcomes.withColumnRenamed("zip", "point"), terms, []), terms)


def weekly_term_outcome_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every postal code and term: does the share of a week's long reviews
    mentioning the term follow that week's hospital bed usage?

    Weeks count if the code has both reviews and an outcome.  P-values are
    corrected for all tests made.
    """
    reviews, businesses, lexicon = _inputs(spark, data_dir)
    counts = materialize(L.weekly_term_counts(reviews, businesses, lexicon), run_folder(spark, "weekly_term_counts"))
    outcome = weekly_bed_usage_by_zip(spark, data_dir).select(
        F.col("zip").alias("postal_code"), F.col("collection_week").alias("point"), F.col("mean_usage").alias("outcome")
    )
    weeks = counts.where("term IS NULL").select("postal_code", F.col("week").alias("point"))
    outcome = outcome.join(weeks, ["postal_code", "point"], "left_semi")
    hits = L.usage_shares(counts, "postal_code", "week").withColumnRenamed("week", "point")
    tests = A.correlation_from_hits(hits, outcome, L.prepare_lexicon(lexicon), ["postal_code"])
    tests = materialize(tests, run_folder(spark, "weekly_term_correlation"))
    p = t_test_p_value(F.col("r"), F.col("n"))
    family = tests.where(F.col("r").isNotNull()).count()
    return tests.select("postal_code", "term", "n", "r", p.alias("p_value"), bonferroni(p, family).alias("p_adjusted"))


def _hits_and_outcomes(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Term usage where terms occur, the outcomes of postal codes with reviews, and the terms.

    Negative outcomes come from an unrecognised missing value and are left out.
    """
    usage, codes, terms = _usage_and_codes(spark, data_dir)
    folder = run_folder(spark, job)
    hits = materialize(usage.select(F.col("postal_code").alias("point"), "term", "usage"), f"{folder}/usage")
    outcomes = A.outcome_groups(outcome_by_zip(spark, data_dir), codes).where("outcome >= 0")
    outcomes = materialize(outcomes.withColumnRenamed("zip", "point"), f"{folder}/outcomes")
    return hits, outcomes, terms


def predict_bed_usage_from_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the food vocabulary of a community as a whole predicts its
    hospital bed usage, each community predicted from the others."""
    return P.predict_left_out(*_hits_and_outcomes(spark, data_dir, "usage_model")).withColumnRenamed("point", "zip")


def term_association_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every term with hospital bed usage, with a multiple-test
    correction that respects that terms occur together."""
    return resampled_association(*_hits_and_outcomes(spark, data_dir, "resampled_association"))


def term_outcome_association(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Correlation, p-value and Bonferroni-corrected p-value of every term;
    written as the association table and read back."""
    return materialize(
        association_tests(spark, data_dir), run_folder(spark, "term_outcome_association", out_root)
    )


def top_correlated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most positively and 20 most negatively correlated terms."""
    return A.top_correlated_terms(association_tests(spark, data_dir))


def term_association_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation over only the codes where each term occurs."""
    return association_tests(spark, data_dir, fill_zero=False)
