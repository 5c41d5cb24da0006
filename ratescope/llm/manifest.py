"""Merkle manifest of a dataset, with proofs for all of its rows at once.

The rows of each source are the leaves of a tree: every 16 consecutive nodes
have the digest of their digests as parent, up to one subroot.  The subroots
are the leaves of one more tree, whose root stands for the whole dataset.

A row's proof holds the siblings of all nodes on its way to the root.  Looking
them up row by row would fetch the upper nodes again and again.  Instead, rows
are proved in parts of consecutive leaves, each with one multiproof in the
manner of the "octopus" authentication of hash trees: a part works out which
nodes it needs but can't derive from its own leaves, fetches these once,
derives all others, and reads the proofs of its rows from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.workspace import materialize, run_folder

FAN_BITS = 4
FAN = 1 << FAN_BITS
#: Rows whose proofs are made together are 2 to this power.
PART_BITS = 12
#: Tree number of the tree over the subroots; the trees of the sources count from 0.
TOP = -1


def row_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of a row's values, each with its length in front so that they can't run into each other."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


class Manifest(NamedTuple):
    """``leaves``: ``doc_id, source, leaf, claimed, tree, place, size, trees, at``; ``nodes``: ``tree, level, place, size, digest``."""

    leaves: DataFrame
    nodes: DataFrame


def number_rows(rows: DataFrame, group: str | None, order: list[str], folder: str) -> DataFrame:
    """Add each row's ``place`` in its group, from 0 in ``order``, and the group's ``size``.

    With a ``group``, also adds its own number ``tree`` among all ``trees`` groups.
    ``at`` grows in the order of groups and rows; from bit 33 on it is the number of
    the task that wrote the row.  Rows are dealt by ranges of group and order
    together, so a very large group is spread over many tasks.
    """
    by = [group] if group else []
    ordered = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    ordered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), f"{folder}/ordered")
    task = F.shiftright("at", 33)
    # One row for each task and group in it.
    spans = ordered.groupBy(task.alias("task"), *(F.col(g).alias("name") for g in by)).agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    of_group = Window.partitionBy("name" if group else F.lit(0))
    before = F.sum("n").over(of_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("shift", F.coalesce(before, F.lit(0)) - F.col("begin")).withColumn("size", F.sum("n").over(of_group))
    same = task == F.col("task")
    added = [(F.col("at") + F.col("shift")).alias("place"), "size", "at"]
    if group:
        names = number_rows(spans.select(F.col("name").alias("group_name")).distinct(), None, ["group_name"], f"{folder}/groups")
        names = names.select("group_name", F.col("place").alias("tree"), F.col("size").alias("trees"))
        spans = spans.join(names, F.col("name").eqNullSafe(F.col("group_name")))
        same &= F.col(group).eqNullSafe(F.col("name"))
        added += ["tree", "trees"]
    return ordered.join(spans, same).select(*rows.columns, *added)


def grow_trees(leaves: DataFrame, folder: str) -> DataFrame:
    """All nodes of the trees over ``leaves``: ``tree, level, place, size, digest``, with the leaves at level 0.

    ``leaves`` has ``tree``, ``place``, ``size`` and ``digest``.  ``size`` is the number
    of nodes on the node's level of its tree, so it is 1 for roots.
    """
    nodes = level = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    height, size = 0, leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        height, size = height + 1, -(-size // FAN)
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))
        level = (
            level.where("size > 1")
            .groupBy("tree", F.shiftright("place", FAN_BITS).alias("place"))
            .agg(F.ceil(F.first("size") / FAN).alias("size"), F.sha2(F.array_join(run["digest"], "").cast("binary"), 256).alias("digest"))
        )
        level = materialize(level.select("tree", F.lit(height).alias("level"), "place", "size", "digest"), f"{folder}/level-{height}")
        nodes = nodes.unionByName(level)
    return nodes


def build_manifest(
    docs: DataFrame, digest: Column, claimed: Column | None = None, source: str = "source", doc_id: str = "doc_id", work_dir: str | None = None
) -> Manifest:
    """The Merkle trees over all rows of ``docs``, written under ``work_dir`` (by default a new folder of the session's checkpoint folder).

    ``digest`` is a row's leaf, as :func:`row_digest` makes it.  ``claimed`` is
    what :func:`prove_rows` holds against the manifest (the leaf itself where it
    is null).  Leaves are in the order of ``doc_id``, null first; rows that
    repeat an id are leaves of their own, in the order of their digests.
    Sources are in the order of their UTF-8 bytes, null first.
    """
    folder = work_dir or run_folder(docs.sparkSession, "manifest")
    leaves = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), digest.alias("leaf"), (claimed if claimed is not None else F.lit(None).cast("string")).alias("claimed"))
    leaves = materialize(leaves, f"{folder}/digests")  # the only step that reads texts
    leaves = materialize(number_rows(leaves, "source", ["doc_id", "leaf"], f"{folder}/order"), f"{folder}/leaves")
    nodes = grow_trees(leaves.withColumnRenamed("leaf", "digest"), f"{folder}/sources")
    trees = leaves.agg(F.max("trees")).first()[0] or 0
    subroots = nodes.where("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), "digest"
    )
    return Manifest(leaves, nodes.unionByName(grow_trees(materialize(subroots, f"{folder}/subroots"), f"{folder}/top")))


def climb(tree: np.ndarray, place: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The runs to digest, level by level, to get from some leaves to the roots of their trees.

    Yields the level, the tree, number and length of every run, and which of a
    run's places are known, being given leaves or derived one level below.
    """
    level = 0
    while (size > 1).any():
        tree, place, size = (x[size > 1] for x in (tree, place, size))
        order = np.lexsort((place, tree))
        tree, place, size = tree[order], place[order], size[order]
        run = place >> FAN_BITS
        new = np.ones(len(tree), dtype=bool)
        new[1:] = (tree[1:] != tree[:-1]) | (run[1:] != run[:-1])
        known = np.zeros((int(new.sum()), FAN), dtype=bool)
        known[np.cumsum(new) - 1, place & (FAN - 1)] = True
        tree, run, size = tree[new], run[new], size[new]
        yield level, tree, run, np.minimum(size - run * FAN, FAN), known
        level, place, size = level + 1, run, -(-size // FAN)


def leaf_places(part: pa.Table) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Tree, place and size of a part's leaves, and of their subroots in the tree above."""
    tree, place, size, trees = (part[c].to_numpy() for c in ("tree", "place", "size", "trees"))
    subroots = np.unique(tree)
    return (tree, place, size), (np.full(len(subroots), TOP), subroots, np.full(len(subroots), trees[0]))


def missing_nodes(part: pa.Table) -> pa.Table:
    """The fewest nodes that, with the leaves of a part, give all nodes on their way to the root."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for leaves in leaf_places(part):
        for level, tree, run, length, known in climb(*leaves):
            at, child = np.nonzero(~known & (np.arange(FAN) < length[:, None]))
            found.append(np.column_stack((tree[at], np.full(len(at), level), run[at] * FAN + child)))
    tree, level, place = np.concatenate(found).T
    number = np.full(len(tree), part["part"][0].as_py())
    return pa.table({"part": number, "tree": tree, "level": level.astype(np.int32), "place": place})


def expand_proofs(part: pa.Table, fetched: pa.Table) -> pa.Table:
    """Derive the nodes above the leaves of a part, and read the leaves' proofs from them."""
    columns = lambda table, *names: zip(*(table[n].to_pylist() for n in names), strict=True)
    digests = {(t, level, p): d for t, level, p, d in columns(fetched, "tree", "level", "place", "digest")}
    digests |= {(t, 0, p): d for t, p, d in columns(part, "tree", "place", "leaf")}
    runs: dict[tuple[int, int, int], str] = {}

    def derive(tree: np.ndarray, place: np.ndarray, size: np.ndarray) -> dict[int, str]:
        """Digest the runs above these leaves, and return the root of each tree."""
        roots = {t: digests[t, 0, p] for t, p in zip(tree.tolist(), place.tolist(), strict=True)}
        for level, *found, _ in climb(tree, place, size):
            for t, run, length in zip(*(f.tolist() for f in found), strict=True):
                runs[t, level, run] = text = "".join(digests[t, level, run * FAN + i] for i in range(length))
                roots[t] = digests[t, level + 1, run] = sha256(text.encode()).hexdigest()
        return roots

    leaves, above = leaf_places(part)
    subroots = derive(*leaves)
    digests |= {(TOP, 0, t): d for t, d in subroots.items()}
    root = derive(*above)[TOP]

    @cache
    def proof(tree: int, level: int, place: int) -> tuple[str, tuple[tuple[str, str], ...]]:
        """All siblings from this node on, and those before and after it in each run."""
        run = runs.get((tree, level, place >> FAN_BITS))
        if run is None:  # a root
            return ("", ()) if tree == TOP else proof(TOP, 0, tree)
        own = 64 * (place & (FAN - 1))
        sides = run[:own], run[own + 64 :]
        siblings, steps = proof(tree, level + 1, place >> FAN_BITS)
        return "".join(sides) + siblings, (sides, *steps)

    out = []
    for doc_id, leaf, claimed, tree, place in columns(part, "doc_id", "leaf", "claimed", "tree", "place"):
        siblings, steps = proof(tree, 0, place)
        folded = claimed or leaf
        for left, right in steps:
            folded = sha256(f"{left}{folded}{right}".encode()).hexdigest()
        out.append((doc_id, leaf, subroots[tree], root, sha256(siblings.encode()).hexdigest(), folded))
    names = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")
    types = (part.schema.field("doc_id").type, *[pa.string()] * 5)
    return pa.table({n: pa.array(c, t) for n, c, t in zip(names, zip(*out, strict=True), types, strict=True)})


def prove_rows(manifest: Manifest) -> DataFrame:
    """Fold each row's claimed leaf with its proof: a row is as the manifest has it if this gives the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` (digest of the proof: all
    siblings from the leaf's run to the root's children, left to right) and
    ``folded_root``.  A table without rows has no proofs.
    """
    leaves = manifest.leaves.withColumn("part", F.shiftright("at", PART_BITS))
    shape = leaves.select("part", "tree", "place", "size", "trees")
    wanted = shape.groupBy("part").applyInArrow(missing_nodes, "part long, tree long, level int, place long")
    # At most a few dozen requests for each 4096 rows.
    fetched = wanted.join(manifest.nodes, ["tree", "level", "place"]).select("part", "tree", "level", "place", "digest")
    id_type = leaves.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    parts = leaves.select("part", "doc_id", "leaf", "claimed", "tree", "place", "size", "trees").groupBy("part")
    return parts.cogroup(fetched.groupBy("part")).applyInArrow(expand_proofs, schema)
