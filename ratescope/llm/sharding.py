"""Shards of equal size by histogram sort, in DataFrame operations only.

Rows are ordered by a 63-bit key.  The boundaries between shards are found
first: the bytes below evenly spaced probes are counted exactly in one
aggregation, and only the intervals that hold a boundary are probed again,
more finely, until each boundary is close enough to its target.  Then the rows
move once, each to its final shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.workspace import materialize, run_folder

KEY_BITS = 63
#: Probes in each interval under search are 2 to this power.
FIRST_BITS, MORE_BITS = 12, 7


def grouping_key(content: Column, row: Column) -> Column:
    """Sort key that keeps rows of equal ``content`` side by side and orders them by ``row``.

    39 bits come from the content and 24 from the row, so a boundary can also
    fall inside a very large group of equal contents.
    """
    head = F.shiftrightunsigned(F.xxhash64(content), 25)
    return head * F.lit(1 << 24) + F.shiftrightunsigned(F.xxhash64(row), 40)


def find_splitters(sizes: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Keys at which shards 1 to ``shards`` - 1 begin.

    ``sizes`` has ``key`` (0 to 2**63 - 1) and ``size``.  A boundary is final
    once the bytes before it differ from its share by at most ``tolerance`` of
    a shard, or once no key lies between its two nearest probes.  Each round
    brings at most ``shards`` times 128 sums to the driver (4096 in the first).
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    allowed = tolerance * total / shards
    found: dict[int, int] = {}
    # Intervals under search: start key -> (bytes below it, goals in it); all are 2**bits wide.
    bits, open_at = KEY_BITS, {0: (0, list(range(len(goals))))}
    while open_at and bits:
        finer = max(0, bits - (FIRST_BITS if bits == KEY_BITS else MORE_BITS))
        rows = sizes if bits == KEY_BITS else sizes.where(F.shiftright("key", bits).isin([k >> bits for k in open_at]))
        counted = rows.groupBy(F.shiftright("key", finer).alias("probe")).agg(F.sum("size").alias("size")).collect()
        cells: dict[int, list[tuple[int, int]]] = {}
        for probe, size in sorted(counted):
            cells.setdefault((probe << finer) >> bits << bits, []).append((probe << finer, size))
        following: dict[int, tuple[int, list[int]]] = {}
        for start, (below, wanted) in open_at.items():
            wanted = list(wanted)
            for cell, size in cells.get(start, []):
                while wanted and below + size >= goals[wanted[0]]:
                    goal = goals[wanted[0]]
                    before, after = goal - below, below + size - goal
                    if min(before, after) <= allowed or not finer:
                        found[wanted[0]] = cell if before <= after else cell + (1 << finer)
                    else:
                        following.setdefault(cell, (below, []))[1].append(wanted[0])
                    wanted.pop(0)
                below += size
            for i in wanted:  # only for a table without bytes
                found[i] = 1 << KEY_BITS
        bits, open_at = finer, following
    return [min(found[i], (1 << KEY_BITS) - 1) for i in range(len(goals))]


def shard_by_bytes(
    rows: DataFrame,
    key: Column,
    size: Column,
    shards: int,
    tolerance: float = 0.001,
    ties: Sequence[Column] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Deal all rows to ``shards`` shards of nearly equal total ``size``.

    Keeps the columns of ``rows`` and adds ``shard`` (0 to ``shards`` - 1) and
    ``slot``, the row's place in its shard, from 0 without gaps; columns of
    these names are replaced.  Shards are ranges of ``key``, so each differs
    from an equal share by the tolerance or by the row at its boundary.  Keys
    may repeat (``ties`` then orders the rows) or be null (sorted as 0); rows with a null size count as empty.
    An empty table stays empty.  The keys and sizes are written once under
    ``work_dir`` (a new folder of the session's checkpoint folder by default),
    so that the rounds of the search don't read the rows again.
    """
    key, size = F.coalesce(key, F.lit(0)), F.coalesce(size, F.lit(0)).cast("long")
    folder = work_dir or run_folder(rows.sparkSession, "shard_sizes")
    sizes = materialize(rows.select(key.alias("key"), size.alias("size")), folder)
    splitters = find_splitters(sizes, shards, tolerance)
    shard = sum(((key >= F.lit(s)).cast("int") for s in splitters), F.lit(0))
    rest = [c for c in rows.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("shard").orderBy(key, *ties)
    return rows.withColumn("shard", shard).select(*rest, "shard", (F.row_number().over(order) - 1).cast("long").alias("slot"))
