"""Small relational helpers: key filters and first-n-per-key reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.workspace import shared_root


def filter_by_keys(df: DataFrame, col: str, keys: DataFrame | Sequence[str], key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is one of ``keys``.

    ``keys`` is a DataFrame (semi-join, no size assumption) or a short list
    of literals.
    """
    if isinstance(keys, DataFrame):
        kc = key_col or keys.columns[0]
        return df.join(keys.select(F.col(kc).alias(col)).distinct(), col, "left_semi").select(
            *df.columns
        )
    return df.where(F.col(col).isin(list(keys)))


def first_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column], n: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each ``key`` in ``order``, numbered 1..n."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(
        F.col(rank_col) <= n
    )


def numbered(df: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key``, each with a ``number`` that ascends with them; written once, so that it stays."""
    shared_root(df.sparkSession)
    return df.select(key).distinct().orderBy(key).withColumn(number, F.monotonically_increasing_id()).checkpoint()


def grid_join(replicated: DataFrame, partitioned: DataFrame, buckets: int) -> DataFrame:
    """Every row of ``replicated`` next to every row of ``partitioned``, as an
    equi-join on hash buckets.

    ``partitioned`` is split into ``buckets`` hash buckets and each row of
    ``replicated`` is copied once per bucket, so the product is spread over
    ``buckets`` join keys instead of being built in one place.  Use it only
    where the product itself is the required result (a term-by-code grid,
    watched users by venues) and put the smaller side first.
    """
    k = max(int(buckets), 1)
    first = partitioned.columns[0]
    return replicated.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).join(
        partitioned.withColumn("_bucket", F.pmod(F.xxhash64(F.col(f"`{first}`")), F.lit(k)).cast("int")),
        "_bucket",
    ).drop("_bucket")
