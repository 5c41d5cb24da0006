"""Cosine similarity of mean-centred rating vectors, and top-k neighbours.

Two plan shapes are used.

*Anchored* similarity compares a bounded set of anchor rows (the watched
users, or the venues they rated) with every other row.  It is an equi-join
on the shared axis (item for users, user for items) between the anchors'
entries and all entries, followed by ``groupBy(anchor, candidate)``.  Rows
that share nothing never meet, and the anchor side is small, so a hot item
only multiplies its raters by the number of anchors that rated it.

*All-pairs* similarity (every user against every user) would make the same
self-join emit every pair of raters of a hot item as shuffled rows.
Instead :func:`all_pairs_top_k` splits the rows into blocks.  A task holds one
block while another streams past it (``mapInPandas``), and keeps only each
row's top ``k``.  Memory per task is bounded by the block size, whatever the
skew of the data; shuffled are the rows' entries, once for each block, and the
neighbours found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.operators.ratings import scaled_centering
from ratescope.operators.relational import numbered
from ratescope.workspace import shared_root

DEFAULT_K = 50
SIM_DECIMALS = 12


def present_targets(ratings: DataFrame, targets: DataFrame, key: str = "user_id") -> DataFrame:
    """Target ids that have rows in ``ratings`` (one column, ``key``)."""
    return targets.select(key).distinct().join(ratings.select(key), key, "left_semi")


def _anchored_pairs(
    ratings: DataFrame, row: str, col: str, anchors: DataFrame, with_sim: bool
) -> DataFrame:
    """(anchor, cand, overlap[, dot, nsa, nsc]) for every anchor row and every
    other row sharing at least one ``col`` value with it."""
    if with_sim:
        scaled = scaled_centering(ratings, row).where(F.col("nsq") > 0)
        base = scaled.select(row, col, "cs", "nsq")
    else:
        base = ratings.select(row, col)
    a = base.join(anchors.select(row), row, "left_semi").select(
        F.col(row).alias("anchor"),
        F.col(col),
        *([F.col("cs").alias("ca"), F.col("nsq").alias("nsa")] if with_sim else []),
    )
    c = base.select(
        F.col(row).alias("cand"),
        F.col(col),
        *([F.col("cs").alias("cc"), F.col("nsq").alias("nsc")] if with_sim else []),
    )
    joined = a.join(c, col).where(F.col("anchor") != F.col("cand"))
    aggs = [F.count(F.lit(1)).alias("overlap")]
    if with_sim:
        aggs += [
            F.sum(F.col("ca") * F.col("cc")).alias("dot"),
            F.max("nsa").alias("nsa"),
            F.max("nsc").alias("nsc"),
        ]
    return joined.groupBy("anchor", "cand").agg(*aggs)


def _with_sim(pairs: DataFrame, min_overlap: int) -> DataFrame:
    sim = F.try_divide(F.col("dot"), F.sqrt("nsa") * F.sqrt("nsc"))
    return (
        pairs.where(F.col("overlap") >= min_overlap)
        .withColumn("sim", sim)
        .where(F.col("sim").isNotNull() & (F.col("sim") > 0))
    )


def co_rated_pairs(ratings: DataFrame, targets: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Each target user with every other user sharing ``min_overlap`` items."""
    anchors = present_targets(ratings, targets)
    pairs = _anchored_pairs(ratings, "user_id", "item_id", anchors, with_sim=False)
    return pairs.where(F.col("overlap") >= min_overlap).select(
        F.col("anchor").alias("target_id"), F.col("cand").alias("neighbor_id"), "overlap"
    )


def user_similarity(ratings: DataFrame, targets: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Cosine of user-centred vectors between target users and other users.

    Norms cover each user's whole vector; the dot product runs over
    co-rated items.  Pairs need ``min_overlap`` co-rated items, non-zero
    norms and ``sim > 0``.
    """
    anchors = present_targets(ratings, targets)
    pairs = _anchored_pairs(ratings, "user_id", "item_id", anchors, with_sim=True)
    return _with_sim(pairs, min_overlap).select(
        F.col("anchor").alias("target_id"), F.col("cand").alias("neighbor_id"), "overlap", "sim"
    )


def target_items(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Items rated by any target user, with the number of targets rating it."""
    t = ratings.join(present_targets(ratings, targets), "user_id", "left_semi")
    return t.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_targets"))


def item_candidate_pairs(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Every item paired with each target item sharing at least one rater."""
    anchors = target_items(ratings, targets).select("item_id")
    pairs = _anchored_pairs(ratings, "item_id", "user_id", anchors, with_sim=False)
    return pairs.select(
        F.col("cand").alias("item_id"), F.col("anchor").alias("neighbor_id"), "overlap"
    )


def item_similarity(ratings: DataFrame, targets: DataFrame, min_overlap: int = 1) -> DataFrame:
    """Cosine of item-centred vectors between every item (``item_id``) and
    the target users' items (``neighbor_id``)."""
    anchors = target_items(ratings, targets).select("item_id")
    pairs = _anchored_pairs(ratings, "item_id", "user_id", anchors, with_sim=True)
    return _with_sim(pairs, min_overlap).select(
        F.col("cand").alias("item_id"), F.col("anchor").alias("neighbor_id"), "overlap", "sim"
    )


def top_k_neighbors(
    sims: DataFrame, key: str, k: int = DEFAULT_K, neighbor: str = "neighbor_id"
) -> DataFrame:
    """The ``k`` most similar neighbours per ``key``: ``sim`` rounded to 12
    decimals descending, then neighbour id ascending; ``rank`` 1..k.

    Catalyst plans this as a per-partition group limit before the shuffle,
    so at most ``k`` rows per key and task cross the network.
    """
    w = Window.partitionBy(key).orderBy(
        F.round("sim", SIM_DECIMALS).desc(), F.col(neighbor).asc()
    )
    return (
        sims.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select(key, "rank", neighbor, "sim")
    )


# ---------------------------------------------------------------------------
# All-pairs top-k by blocks
# ---------------------------------------------------------------------------

_BLOCK_RESULT = "row_id string, neighbors array<long>, sims array<double>"

# Rows that a task holds while others stream past them.
ROWS_PER_BLOCK = 32768
# Dot products that a task holds at once, and products of two entries.
_TILE = 1 << 20
_PRODUCTS = 1 << 20


def _compare_blocks(k: int, min_overlap: int):
    """Per-partition function for :func:`_nearest`.

    Rows arrive by pair of blocks, the left block first and both in the order
    of their numbers.  The left block is held; the right one streams past it,
    and each left row keeps its best ``k`` so far.  What can't get among them any
    more goes at once.
    """
    # Helpers are defined here, not at module level, so that the function
    # shipped to the Python workers carries them by value and the workers
    # need nothing but NumPy and pandas.
    class Left:
        def __init__(self, parts: list[pd.DataFrame]):
            rows = pd.concat(parts, ignore_index=True)
            self.ids, self.codes = rows["row_id"].to_numpy(object), rows["code"].to_numpy(np.int64)
            self.norm = np.sqrt(rows["nsq"].to_numpy(np.float64))
            self.n = n = len(rows)
            row, col, val = entries(rows)
            self.cols, col = np.unique(col, return_inverse=True)
            counts = np.bincount(col, minlength=len(self.cols))
            # Columns that many rows have are multiplied as a matrix, the others entry by entry.
            common = np.argsort(-counts, kind="stable")[:64]
            common = common[counts[common] * 32 > n]
            self.place = np.full(len(self.cols), -1)
            self.place[common] = np.arange(len(common))
            self.matrix = np.zeros((len(common), n))
            self.has = np.zeros(n, np.uint64)
            at = self.place[col]
            dense = at >= 0
            self.matrix[at[dense], row[dense]] = val[dense]
            np.bitwise_or.at(self.has, row[dense], np.uint64(1) << at[dense].astype(np.uint64))
            order = np.argsort(col, kind="stable")
            self.row, self.val = row[order], val[order]
            self.start = np.concatenate(([0], np.cumsum(counts)))
            self.least = np.full(n, 1e-300)  # a dot product over the right row's norm must reach this
            self.best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            self.found: list[tuple] = []
            self.n_found = 0

        def compare(self, right: pd.DataFrame) -> None:
            codes, norm = right["code"].to_numpy(np.int64), np.sqrt(right["nsq"].to_numpy(np.float64))
            row, col, val = entries(right)
            at = np.minimum(np.searchsorted(self.cols, col), len(self.cols) - 1)
            known = self.cols[at] == col
            row, col, val = row[known], at[known], val[known]
            step = max(1, _TILE // self.n)
            for begin in range(0, len(right), step):
                stop = min(begin + step, len(right))
                i, j = np.searchsorted(row, (begin, stop))
                self.tile(codes[begin:stop], norm[begin:stop], row[i:j] - begin, col[i:j], val[i:j])

        def tile(self, codes, norm, row, col, val) -> None:
            at = self.place[col]
            dense = at >= 0
            values = np.zeros((len(codes), len(self.matrix)))
            values[row[dense], at[dense]] = val[dense]
            has = np.zeros(len(codes), np.uint64)
            np.bitwise_or.at(has, row[dense], np.uint64(1) << at[dense].astype(np.uint64))
            dots = (values @ self.matrix).ravel()
            products = []
            row, col, val = row[~dense], col[~dense], val[~dense]
            counts = self.start[col + 1] - self.start[col]
            total = np.cumsum(counts)
            begin = 0
            while begin < len(col):
                done = total[begin - 1] if begin else 0
                stop = max(int(np.searchsorted(total, done + _PRODUCTS, side="right")), begin + 1)
                some = counts[begin:stop]
                entry = np.repeat(np.arange(begin, stop), some)
                place = np.arange(len(entry)) + np.repeat(self.start[col[begin:stop]] - (total[begin:stop] - some - done), some)
                cell = row[entry] * self.n + self.row[place]
                np.add.at(dots, cell, val[entry] * self.val[place])
                products.append(cell)
                begin = stop
            cell = np.flatnonzero(dots.reshape(len(codes), self.n) >= np.multiply.outer(norm, self.least))
            r, l = np.divmod(cell, self.n)
            keep = self.codes[l] != codes[r]
            if min_overlap > 1:
                overlap = np.bitwise_count(self.has[l] & has[r]).astype(np.int64)
                if products and len(cell):
                    reached = np.zeros(len(dots), bool)
                    reached[cell] = True
                    for p in products:
                        overlap += np.bincount(np.searchsorted(cell, p[reached[p]]), minlength=len(cell))
                keep &= overlap >= min_overlap
            cell, r, l = cell[keep], r[keep], l[keep]
            self.found.append((l, codes[r], dots[cell] / (self.norm[l] * norm[r])))
            self.n_found += len(l)
            if self.n_found > max(_PRODUCTS, self.n * k):
                self.shrink()

        def shrink(self) -> None:
            """Keep each row's best; of equal ones those that came first, which have the smaller numbers."""
            l, codes, sims = (np.concatenate(x) for x in zip(self.best, *self.found, strict=True))
            order = np.argsort((l << 41) - np.rint(sims * 10**SIM_DECIMALS).astype(np.int64), kind="stable")
            l = l[order]
            first = np.searchsorted(l, np.arange(self.n))
            kept = np.arange(len(l)) - first[l] < k
            order, l = order[kept], l[kept]
            self.best = (l, codes[order], sims[order])
            self.found, self.n_found = [], 0
            end = np.searchsorted(l, np.arange(self.n), side="right")
            full = np.flatnonzero(np.bincount(l, minlength=self.n) == k)
            self.least[full] = np.maximum((self.best[2][end[full] - 1] - 1e-11) * self.norm[full], 1e-300)

        def result(self):
            self.shrink()
            l, codes, sims = self.best
            ends = np.searchsorted(l, np.arange(self.n + 1))
            for begin in range(0, self.n, 4096):
                rows = [i for i in range(begin, min(begin + 4096, self.n)) if ends[i] < ends[i + 1]]
                lists = [[x[ends[i] : ends[i + 1]] for i in rows] for x in (codes, sims)]
                yield pd.DataFrame({"row_id": pd.Series(self.ids[rows], dtype=object), "neighbors": pd.Series(lists[0], dtype=object), "sims": pd.Series(lists[1], dtype=object)})

    def entries(rows: pd.DataFrame):
        """Row, column and value of all entries, by row."""
        cols, vals = rows["cols"].to_numpy(object), rows["vals"].to_numpy(object)
        return np.repeat(np.arange(len(rows)), [len(c) for c in cols]), np.concatenate(cols).astype(np.int64), np.concatenate(vals).astype(np.float64)

    def run(batches):
        pair, parts, left = None, [], None
        for batch in batches:
            for (now, side), rows in batch.groupby(["pair", "side"], sort=True):
                if now != pair:
                    if left is not None:
                        yield from left.result()
                    pair, parts, left = now, [], None
                if side == 0:
                    parts.append(rows)
                elif parts or left is not None:
                    if left is None:
                        left, parts = Left(parts), []
                    left.compare(rows)
        if left is not None:
            yield from left.result()

    return run


def _scaled_rows(ratings: DataFrame, row: str, col: str) -> DataFrame:
    """Centred entries of rows with a non-zero norm, checkpointed to the
    shared folder: several steps read them, and a lost executor recomputes
    from the checkpoint, not from the raw log."""
    shared_root(ratings.sparkSession)
    scaled = scaled_centering(ratings, row).where(F.col("nsq") > 0)
    scaled = scaled.select(F.col(row).alias("row_id"), F.col(col).alias("col_id"), "cs", "nsq")
    return scaled.checkpoint()


def _packed_rows(scaled: DataFrame) -> DataFrame:
    """One row for each row of the matrix: ``row_id, code, nsq, cols, vals``, with numbers for ids."""
    entries = scaled.join(numbered(scaled, "col_id", "col"), "col_id")
    rows = entries.groupBy("row_id").agg(F.max("nsq").alias("nsq"), F.collect_list(F.struct("col", "cs")).alias("e"))
    rows = rows.join(numbered(scaled, "row_id", "code"), "row_id")
    return rows.select("row_id", "code", "nsq", F.col("e.col").alias("cols"), F.col("e.cs").alias("vals")).checkpoint()


def _nearest(lefts: DataFrame, rows: DataFrame, k: int, min_overlap: int, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``lefts``: ``row_id, rank, neighbor_id, sim``.

    Both come from :func:`_packed_rows`.  They are dealt into blocks, and each task
    compares one block of either side.
    """
    n_left, n_right = lefts.count(), rows.count()
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    a = max(1, math.ceil(n_left / rows_per_block))
    b = max(4, math.ceil(n_right / (8 * rows_per_block)), math.ceil(tasks / a))
    block = lambda n: F.pmod(F.xxhash64("code"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    common = ["code", "nsq", "cols", "vals"]
    left = lefts.select(block(a).alias("a"), every(b).alias("b"), F.lit(0).alias("side"), "row_id", *common)
    right = rows.select(every(a).alias("a"), block(b).alias("b"), F.lit(1).alias("side"), F.lit(None).cast("string").alias("row_id"), *common)
    pairs = left.unionByName(right).select((F.col("a") * b + F.col("b")).alias("pair"), "side", "row_id", *common)
    dealt = pairs.repartition(a * b, "pair").sortWithinPartitions("pair", "side", "code")
    found = dealt.mapInPandas(_compare_blocks(k, min_overlap), _BLOCK_RESULT).repartition("row_id")
    found = found.select("row_id", F.explode(F.arrays_zip("neighbors", "sims")).alias("n"))
    best = top_k_neighbors(found.select("row_id", F.col("n.neighbors").alias("code"), F.col("n.sims").alias("sim")), "row_id", k, "code")
    names = rows.select("code", F.col("row_id").alias("neighbor_id"))
    return best.join(names, "code").select("row_id", "rank", "neighbor_id", "sim")


def all_pairs_top_k(
    ratings: DataFrame,
    row: str,
    col: str,
    k: int = DEFAULT_K,
    min_overlap: int = 1,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Top-``k`` cosine neighbours of every ``row`` among all other rows.

    ``ratings`` has one rating for each pair of ``row`` and ``col``.  Rows are centred
    on their own mean.  Every row is copied once for each block of
    ``rows_per_block`` rows, as a list of numbers, and no pair of rows is ever a
    shuffled row, except for the best ``k`` that a row finds in a block.

    Output: ``row, rank, neighbor_id, sim``.
    """
    rows = _packed_rows(_scaled_rows(ratings, row, col))
    return _nearest(rows, rows, k, min_overlap, rows_per_block).withColumnRenamed("row_id", row)


def _least_common_limit(scaled: DataFrame, counts: DataFrame, nearest: DataFrame, recall: float) -> int | None:
    """How common a column may be so that the share ``recall`` of the ``nearest`` pairs has one at most that common; None without pairs."""
    side = lambda name: scaled.select(F.col("row_id").alias(name), "col_id")
    shared = nearest.join(side("anchor"), "anchor").join(side("cand"), ["cand", "col_id"]).join(counts, "col_id")
    least = shared.groupBy("anchor", "cand").agg(F.min("n").alias("n")).groupBy("n").count().orderBy("n").collect()
    wanted, found = recall * sum(r["count"] for r in least), 0
    for r in least:
        found += r["count"]
        if found >= wanted:
            return r["n"]
    return None


def _pairs_by_rare_columns(scaled: DataFrame, counts: DataFrame, limit: int) -> DataFrame:
    """All pairs that share a column of at most ``limit`` rows, with overlap and dot product over all columns.

    Products over rare columns are summed by pair.  Those over common columns,
    of which a row has few, are added to these pairs alone.
    """
    entries = scaled.join(counts, "col_id")
    rare = entries.where(F.col("n") <= limit)
    side = lambda name: rare.select("col_id", F.col("row_id").alias(name), F.col("cs").alias(f"cs_{name}"), F.col("nsq").alias(f"ns{name}"))
    pairs = side("a").join(side("c"), "col_id").where("a < c").groupBy("a", "c").agg(
        F.count(F.lit(1)).alias("overlap"), F.sum(F.col("cs_a") * F.col("cs_c")).alias("dot"), F.max("nsa").alias("nsa"), F.max("nsc").alias("nsc")
    )
    common = entries.where(F.col("n") > limit).groupBy("row_id").agg(F.map_from_entries(F.collect_list(F.struct("col_id", "cs"))).alias("common"))
    for name in ("a", "c"):
        pairs = pairs.join(common.select(F.col("row_id").alias(name), F.col("common").alias(f"common_{name}")), name, "left")
    both = F.array_intersect(F.map_keys("common_a"), F.map_keys("common_c"))
    more = F.aggregate(both, F.lit(0.0), lambda total, c: total + F.col("common_a")[c] * F.col("common_c")[c])
    return pairs.select(
        F.col("a").alias("anchor"),
        F.col("c").alias("cand"),
        (F.col("overlap") + F.coalesce(F.size(both), F.lit(0))).alias("overlap"),
        (F.col("dot") + F.coalesce(more, F.lit(0.0))).alias("dot"),
        "nsa",
        "nsc",
    )


def approx_top_k(
    ratings: DataFrame,
    row: str,
    col: str,
    k: int = DEFAULT_K,
    min_overlap: int = 1,
    recall: float = 0.95,
    sample_rows: int = 300,
    worth: float = 0.9,
    most_per_row: float = 1000,
) -> DataFrame:
    """Approximate top-``k`` cosine neighbours of every row, exact sims.

    Most of the work of comparing all rows goes into the few columns that very
    many rows have, and most near neighbours share a rarer one as well.  So
    only rows that share a column up to some frequency are compared.  The exact
    neighbours of about ``sample_rows`` rows tell how frequent it has to be to
    find the share ``recall`` of them.  If that takes more than ``worth`` times the
    comparisons of all pairs, or over ``most_per_row`` for each row, as in dense
    matrices, all pairs are compared, and the result is exact: a comparison in
    :func:`all_pairs_top_k` costs far less than a shuffled pair of rows.

    Output: ``row, neighbor_id, sim`` with at most ``k`` rows per ``row``.
    """
    scaled = _scaled_rows(ratings, row, col)
    rows = _packed_rows(scaled)
    n_rows = rows.count()
    counts = scaled.groupBy("col_id").agg(F.count(F.lit(1)).alias("n"))
    anchors = rows.where(F.pmod(F.xxhash64("row_id"), F.lit(max(1, n_rows // sample_rows))) == 0)
    nearest = _nearest(anchors, rows, k, min_overlap).select(F.col("row_id").alias("anchor"), F.col("neighbor_id").alias("cand")).checkpoint()
    limit = _least_common_limit(scaled, counts, nearest, recall)
    work = counts.where(F.col("n") <= limit).agg(F.sum(F.col("n") * F.col("n"))).first()[0] if limit else None
    if work is None or work > n_rows * min(worth * n_rows, most_per_row):
        return _nearest(rows, rows, k, min_overlap).select(F.col("row_id").alias(row), "neighbor_id", "sim")
    pairs = _with_sim(_pairs_by_rare_columns(scaled, counts, limit), min_overlap)
    ways = F.explode(F.array(F.struct(F.col("anchor").alias(row), F.col("cand").alias("neighbor_id")), F.struct(F.col("cand").alias(row), F.col("anchor").alias("neighbor_id"))))
    sims = pairs.select(ways.alias("way"), "sim").select("way.*", "sim")
    return top_k_neighbors(sims, key=row, k=k).select(row, "neighbor_id", "sim")
