"""Statistical column expressions: safe ratios, Student's t p-values and
Bonferroni correction.

The p-value of a Pearson correlation ``r`` over ``n`` pairs under the null
hypothesis ``r = 0`` uses the identity

    p = I(1 - r^2; (n - 2) / 2, 1 / 2)

where ``I`` is the regularised incomplete beta function.  Spark ships
Apache Commons Math, whose ``Beta.regularizedBeta`` evaluates ``I`` inside
the JVM, so no Python code runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or null when ``den`` is zero or null (never an error)."""
    return F.try_divide(num, den)


def t_test_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson's ``r`` over ``n`` pairs (df = n - 2).

    Null when ``r`` is null or ``n < 3``.
    """
    df = n.cast("double") - F.lit(2.0)
    x = F.least(F.greatest(F.lit(1.0) - r * r, F.lit(0.0)), F.lit(1.0))
    beta = F.call_function(
        "java_method",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return F.when(r.isNotNull() & (n >= 3), beta)


def normal_p_value(z: Column) -> Column:
    """Two-sided probability of ``z`` or more under the standard normal distribution; null for a null."""
    erfc = F.call_function(
        "java_method", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.coalesce(F.abs(z), F.lit(0.0)) / F.sqrt(F.lit(2.0))
    )
    return F.when(z.isNotNull(), erfc.cast("double"))


def bonferroni(p: Column, m: Column | int) -> Column:
    """``min(1, p * m)``; null when ``p`` is null."""
    mm = m if isinstance(m, Column) else F.lit(m)
    return F.when(p.isNotNull(), F.least(F.lit(1.0), p * mm.cast("double")))
