"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.workspace import materialize


def connect(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has the long columns ``a`` and ``b``.  Rounds of two steps turn
    each component into a star around its root: every node links its larger
    neighbours, then its smaller ones, to the smallest of them.  The number of
    links never grows, and the rounds needed grow with the logarithm of a
    component's size.  Each round is written to ``folder``, so that a lost
    executor costs one round at most.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links")
    state = None
    for i in range(1_000_000):
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.where("a != b").distinct(), f"{folder}/round-{i}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
