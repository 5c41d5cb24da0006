"""Row validity rules shared by the ingest, rating and outcome jobs.

Each rule is a Column expression, so it runs inside whole-stage code
generation and is pushed down next to the scan where Catalyst can.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that mean "no value" in the hospital capacity reports: empty, two
# apostrophes, and the negative nines.  They are matched as exact strings,
# so a numeric-looking '-999999.0' is not one of them.
MISSING_SENTINELS = ["", "''", "-99", "-999", "-9999", "-99999", "-999999"]

# Ratings outside this closed range are invalid.
MIN_STARS = 1.0
MAX_STARS = 5.0


def review_reject_reason() -> Column:
    """Why a review row is invalid, or null when it is valid.

    The first failing rule wins: missing id, missing date, missing or
    out-of-range stars.
    """
    return (
        F.when(
            F.col("review_id").isNull()
            | F.col("user_id").isNull()
            | F.col("business_id").isNull(),
            F.lit("missing_id"),
        )
        .when(F.col("date").isNull(), F.lit("missing_date"))
        .when(
            F.col("stars").isNull()
            | F.isnan("stars")
            | (F.col("stars") < MIN_STARS)
            | (F.col("stars") > MAX_STARS),
            F.lit("bad_stars"),
        )
    )


def is_valid_review() -> Column:
    return review_reject_reason().isNull()


def is_missing(col: str | Column, sentinels: Sequence[str] = MISSING_SENTINELS) -> Column:
    """True when a text value is null or one of the sentinel strings."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(*sentinels)


def sentinel_to_null(col: str, sentinels: Sequence[str] = MISSING_SENTINELS) -> Column:
    """The value, or null when it is a sentinel string."""
    return F.when(~is_missing(col, sentinels), F.col(col))


def parse_decimal(col: str | Column) -> Column:
    """Decimal text as a double, or null when the text is not a number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def is_header_row(columns: Iterable[str]) -> Column:
    """True for a row whose every value equals its own column name."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"`{c}`").eqNullSafe(F.lit(c))
    return cond


def plain_postal_code(code: Column) -> Column:
    """The five digits of a postal code, alone or before a hyphen, without
    white space around it; null for any other text."""
    found = F.regexp_extract(code, r"(?sU)^\s*([0-9]{5})(?:\s*|-.*)$", 1)
    return F.nullif(found, F.lit(""))
