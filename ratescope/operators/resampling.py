"""Correlation tests that respect that terms occur together.

If outcomes are dealt to the points at random, some term will still correlate
with them.  How strongly the best one does, over many random orders, tells how
likely a term's correlation is to be chance among all terms tested.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Random orders, which keep the error of a probability below 0.01 (four standard deviations of it).
ORDERS = 40_000
ORDERS_PER_TASK = 1000
#: Numbers in the table of points and terms that each task holds (8 bytes each).  All 41,000 postal codes
#: of a large country with 200 terms have 8 million.
MOST_CELLS = 50_000_000
DECIMALS = 12


def count_orders(x: np.ndarray, y: np.ndarray, orders: range, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The correlation of each column of ``x`` with ``y`` (NaN if undefined), and in how many
    of the random ``orders`` of ``y`` the largest correlation of any column is at least that large."""
    flat = lambda v: np.round(v.max(axis=0), DECIMALS) == np.round(v.min(axis=0), DECIMALS)
    r, reached = np.full(x.shape[1], np.nan), np.zeros(x.shape[1], dtype=np.int64)
    usable = np.flatnonzero(~flat(x))
    if len(y) < 3 or flat(y) or not len(usable):
        return r, reached
    x = x[:, usable] - x[:, usable].mean(axis=0)
    x /= np.sqrt((x**2).sum(axis=0))
    y = y - y.mean()
    y = y / np.sqrt((y**2).sum())
    r[usable] = np.clip(y @ x, -1, 1)
    own = np.round(np.abs(r[usable]), DECIMALS)
    for first in range(orders.start, orders.stop, 100):
        shuffled = np.stack([np.random.default_rng([seed, i]).permutation(y) for i in range(first, min(first + 100, orders.stop))])
        largest = np.sort(np.round(np.abs(shuffled @ x).max(axis=1), DECIMALS))
        reached[usable] += len(largest) - np.searchsorted(largest, own)
    return r, reached


def resampled_association(usage: DataFrame, outcomes: DataFrame, terms: DataFrame, orders: int = ORDERS, seed: int = 1) -> DataFrame:
    """Correlation of every term's usage with the outcome, corrected for all terms at once.

    ``outcomes`` has one ``outcome`` per ``point``, ``usage`` the ``usage`` of each ``term`` at
    the points where it isn't 0.  Returns ``term, n, r, p_adjusted``: the number of
    points, Pearson's correlation, and the share of random orders of the outcomes in
    which the largest correlation of any term, positive or negative, reaches this
    term's.  Both are null for fewer than 3 points or a constant series.  The orders
    are numbered and seeded, so the result is always the same.
    """
    n, size = outcomes.count(), terms.count()
    if n * size > MOST_CELLS:
        raise ValueError(f"{n} points with {size} terms are more than the {MOST_CELLS} numbers that fit in a task.")
    entries = usage.groupBy("point").agg(F.collect_list(F.struct("term", "usage")).alias("usages"))
    starts = F.explode(F.sequence(F.lit(0), F.lit(orders - 1), F.lit(ORDERS_PER_TASK))).alias("start")
    points = outcomes.join(entries, "point", "left").select("point", "outcome", "usages", starts)

    def test(group: pa.Table) -> pa.Table:
        rows = sorted(zip(*(group[c].to_pylist() for c in ("point", "outcome", "usages")), strict=True), key=lambda row: row[0])
        names = sorted({u["term"] for *_, usages in rows for u in usages or ()})
        number = {name: i for i, name in enumerate(names)}
        x = np.zeros((len(rows), len(names)))
        for i, (*_, usages) in enumerate(rows):
            for u in usages or ():
                x[i, number[u["term"]]] = u["usage"]
        start = group["start"][0].as_py()
        r, reached = count_orders(x, np.array([row[1] for row in rows]), range(start, min(start + ORDERS_PER_TASK, orders)), seed)
        return pa.table({"term": pa.array(names, pa.string()), "r": pa.array(r, mask=np.isnan(r)), "reached": reached})

    counted = points.groupBy("start").applyInArrow(test, "term string, r double, reached long")
    # The first of equal values: tasks may differ in the last bit of r.
    tested = counted.groupBy("term").agg(F.min("r").alias("r"), (F.sum("reached") / orders).alias("share"))
    share = F.when(F.col("r").isNotNull(), F.col("share"))
    return terms.select("term").join(tested, "term", "left").select("term", F.lit(n).cast("long").alias("n"), "r", share.alias("p_adjusted"))
