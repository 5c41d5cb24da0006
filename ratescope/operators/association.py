"""Term/outcome association: does the share of reviews using a term track
hospital bed usage across postal codes?

For each dictionary term the usage shares and outcomes of the postal codes
that have both are correlated (Pearson's r), tested against r = 0 with
Student's t on n - 2 degrees of freedom, and corrected for testing every
dictionary term (Bonferroni).

Aggregates are per term over postal codes, a table whose size is the
dictionary times the number of codes; statistics are computed with
central-moment aggregates (``covar_pop``, ``var_pop``), which are stable
for constant series, and every division is a ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.functions.stats import bonferroni, t_test_p_value
from ratescope.operators.relational import grid_join

TOP_CORRELATED = 20
R_DECIMALS = 12


def outcome_groups(outcome: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Postal codes with an outcome and at least one qualifying review:
    ``zip, outcome``."""
    return outcome.join(
        n_docs.select(F.col("postal_code").alias("zip")), "zip", "left_semi"
    ).select("zip", F.col("mean_usage").alias("outcome"))


def join_usage_outcome(
    usage: DataFrame, outcome: DataFrame, n_docs: DataFrame, terms: DataFrame, fill_zero: bool = True
) -> DataFrame:
    """``term, zip, usage, outcome`` aligned for correlation.

    With ``fill_zero`` every term gets a row for every code with an outcome
    and reviews, usage 0 where the term has no hit.  Without it, only codes
    where the term occurs are kept.  The full grid is built by
    :func:`grid_join` (code rows copied to hash buckets of the dictionary).
    """
    groups = outcome_groups(outcome, n_docs)
    u = usage.select(F.col("postal_code").alias("zip"), "term", "usage")
    if not fill_zero:
        return u.join(groups, "zip").select("term", "zip", "usage", "outcome")
    buckets = int(usage.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grid = grid_join(groups, terms.select("term"), buckets)
    return grid.join(u, ["zip", "term"], "left").select(
        "term", "zip", F.coalesce(F.col("usage"), F.lit(0.0)).alias("usage"), "outcome"
    )


def zscore_by_term(aligned: DataFrame) -> DataFrame:
    """Standardise usage and outcome within each term (population standard
    deviation); null where the deviation is 0."""
    w = Window.partitionBy("term")

    def z(c: str):
        sd = F.stddev_pop(c).over(w)
        return F.when(sd > 0, (F.col(c) - F.avg(c).over(w)) / sd)

    return aligned.select("term", "zip", z("usage").alias("usage_z"), z("outcome").alias("outcome_z"))


def term_correlation(aligned: DataFrame) -> DataFrame:
    """Pearson's ``r`` of usage and outcome per term, with ``n`` codes; null
    when ``n < 3`` or either variance is 0."""
    stats = aligned.groupBy("term").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("usage", "outcome").alias("cov"),
        F.var_pop("usage").alias("vx"),
        F.var_pop("outcome").alias("vy"),
    )
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vx")) * F.sqrt(F.col("vy")))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    ok = (F.col("n") >= 3) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return stats.select("term", "n", F.when(ok, r).alias("r"))


def correlation_from_hits(hits: DataFrame, outcomes: DataFrame, terms: DataFrame, by: list[str]) -> DataFrame:
    """Pearson's ``r`` per term where points without a hit count as usage 0.

    ``outcomes`` has one ``outcome`` per ``point`` and group ``by`` (no
    columns: one group); ``hits`` has the ``usage`` of a ``term`` at the
    points where it occurs.  Zeros add nothing to the sums over usage, so no
    row per term and point is built.  Every group gets every term: ``by,
    term, n, r``, with ``n`` points; ``r`` is null when ``n < 3`` or either
    series is constant to 12 decimals.
    """
    low, high = (F.round(f("outcome"), R_DECIMALS) for f in (F.min, F.max))
    groups = outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("outcome").alias("mean"), F.var_pop("outcome").alias("vy"), (low == high).alias("flat_y")
    ).where("n > 0")
    sums = hits.join(outcomes, [*by, "point"]).groupBy(*by, "term").agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.avg("usage").alias("mx"),
        F.var_pop("usage").alias("vx"),
        F.avg(F.col("usage") * F.col("outcome")).alias("mxy"),
        F.round(F.min("usage"), R_DECIMALS).alias("low"),
        F.round(F.max("usage"), R_DECIMALS).alias("high"),
    )
    buckets = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = grid_join(terms.select("term"), groups, buckets).join(sums, [*by, "term"], "left")
    # Variance over all points from that over the hits: within the hits, and between hits and zeros.
    share = F.col("n_hits") / F.col("n")
    vx = share * F.col("vx") + share * (1 - share) * F.col("mx") * F.col("mx")
    covariance = share * (F.col("mxy") - F.col("mx") * F.col("mean"))
    r = F.try_divide(covariance, F.sqrt(vx) * F.sqrt("vy"))
    flat_x = F.when(F.col("n_hits") == F.col("n"), F.col("low") == F.col("high")).otherwise(F.col("high") == 0)
    ok = (F.col("n") >= 3) & ~F.col("flat_y") & ~flat_x
    return full.select(*by, "term", "n", F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))


def term_tests(corrs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every dictionary term with ``n, r, p_value, p_adjusted``; the family
    size ``m`` is the number of dictionary terms (one small count)."""
    m = terms.count()
    full = terms.select("term").join(corrs, "term", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    p = t_test_p_value(F.col("r"), n)
    return full.select(
        "term",
        n.alias("n"),
        "r",
        p.alias("p_value"),
        bonferroni(p, m).alias("p_adjusted"),
    )


def top_correlated_terms(tests: DataFrame, k: int = TOP_CORRELATED) -> DataFrame:
    """The ``k`` most positively and ``k`` most negatively correlated terms:
    ``direction, rank, term, r, p_value, p_adjusted``."""
    signed = tests.where(F.col("r").isNotNull() & (F.col("r") != 0)).withColumn(
        "direction", F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative"))
    )
    w = Window.partitionBy("direction").orderBy(
        F.round(F.abs("r"), R_DECIMALS).desc(), F.col("term").asc()
    )
    return (
        signed.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("direction", "rank", "term", "r", "p_value", "p_adjusted")
    )
