"""Groups of near-duplicate documents, by DartMinHash signatures and banded joining.

A document is the weighted set of its five-word shingles, weighted by how
often they occur; similarity is weighted Jaccard similarity.  Every element
throws darts into the region that its weight spans, at hashed moments and
coordinates.  The earliest dart of each coordinate forms the signature, so two
documents agree in a coordinate with a probability equal to their similarity.
The number of darts depends on the signature's length, not on the document's.

Documents that agree in a band of coordinates are candidates.  Each is paired
with the band's hub, the document that meets most others in all bands, instead
of with all of them.  Edited copies are closer to their original than to each
other, and the original is the hub of most of their bands, so a group of copies
costs little more than a pair for each member.  Where that leaves a band's
documents in several classes, all pairs between these are compared as well.  In
crowded bands this happens block by block inside the tasks, which return only
links that join classes, so results never grow with the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.components import connect
from ratescope.llm.wordscan import ALPHANUMERIC, U64, Words, mix, powers, slice_hashes
from ratescope.workspace import materialize, run_folder

SHINGLE = 5
SIMILARITY = 0.8
COORDINATES, BAND = 128, 4
#: Two signatures differ from the true similarity by over this with a probability of about 1 in 2000.
MARGIN = 0.12
#: Pairs of keys with up to so many documents are joined as rows; larger keys are compared in blocks.
SMALL = 64
#: A block holds about so many documents, and so many bytes of their elements, at most.
BLOCK, BLOCK_BYTES = 4096, 32 << 20


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, and the hash and text number of every weighted element of the texts.

    The n-th occurrence of a shingle in its text is an element of its own.  A
    text of fewer words, but not none, is one shingle.
    """
    words = Words(texts, ALPHANUMERIC, lower=True)
    at, hashes = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    hashes = np.concatenate((hashes, slice_hashes(words.hashes, words.first[short], words.first[short + 1])))
    doc = np.concatenate((words.doc[at], short))
    order = np.argsort(words.in_doc(hashes, doc), kind="stable")
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return words, mix(hashes + (np.arange(len(order)) - first).astype(U64) * U64(0x8CB92BA72F3D8DD7)), doc


def dart_signatures(elements: np.ndarray, doc: np.ndarray, docs: int, size: int = COORDINATES) -> np.ndarray:
    """A row of ``size`` darts for each of ``docs`` weighted sets; all ones for an empty set.

    An element's darts arrive at exponentially spaced moments, each for a
    random coordinate.  They are thrown up to the moment by which all
    coordinates have one on average; sets that still lack one go on for longer.
    """
    none = U64(0xFFFFFFFFFFFFFFFF)
    found = np.full(docs * size, none, dtype=U64)
    weight = np.bincount(doc, minlength=docs)
    until = size * (np.log(size) + 2) / np.maximum(weight, 1)
    open_docs = weight > 0
    while open_docs.any():
        live = np.flatnonzero(open_docs[doc])
        e, d, moment, throw = elements[live], doc[live], np.zeros(len(live)), 0
        while len(e):
            throw += 1
            dart = mix(e + U64(throw * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
            moment = moment - np.log(((dart >> U64(11)).astype(np.float64) + 1) * 2.0**-53)
            early = moment <= until[d]
            e, d, moment, dart = e[early], d[early], moment[early], mix(dart[early])
            cell = d * size + (dart % U64(size)).astype(np.int64)
            np.minimum.at(found, cell, moment.astype(np.float32).view(np.uint32).astype(U64) << U64(32) | dart >> U64(32))
        lacking = (found.reshape(docs, size) == none).any(axis=1)
        open_docs &= lacking
        until = until * 2
    return found.reshape(docs, size)


def band_keys(signatures: np.ndarray, band: int = BAND) -> np.ndarray:
    """A join key for every band."""
    docs, size = signatures.shape
    parts = mix(signatures).reshape(docs, size // band, band)
    return mix((parts * powers(0xA24BAED4963EE407, band)).sum(axis=2) + np.arange(size // band, dtype=U64))


def sign_documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``node`` (equal for equal weighted sets), ``keys``, ``sketch`` and ``elements`` of every row.

    Elements are 32-bit hashes, sorted.  Two documents of a million words share about 200
    of them by chance, which changes their similarity by 0.0002.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("text_key", T.LongType()),
            T.StructField("node", T.LongType()),
            T.StructField("keys", T.ArrayType(T.LongType())),
            T.StructField("sketch", T.BinaryType()),
            T.StructField("elements", T.BinaryType()),
        ]
    )

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, elements, doc = shingles(b.column(2))
            signatures = dart_signatures(elements, doc, len(words.counts))
            worded = words.counts > 0
            node = np.zeros(len(worded), dtype=U64)
            np.add.at(node, doc, mix(elements))
            node = np.where(worded, mix(node), b.column(1).to_numpy().view(U64)).view(np.int64)
            keys = band_keys(signatures)[worded]
            ends = np.concatenate(([0], np.cumsum(worded) * keys.shape[1])).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))
            sketch = [row.tobytes() for row in (signatures & U64(0xFFFF)).astype("<u2")]
            ranked = np.sort(doc.astype(U64) << U64(32) | elements >> U64(32)).astype("<u4")
            sets = [part.tobytes() for part in np.split(ranked, np.cumsum(np.bincount(doc, minlength=len(worded)))[:-1])]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(node), lists, pa.array(sketch, pa.binary()), pa.array(sets[: len(worded)], pa.binary())],
                schema.names,
            )

    return docs.select(doc_id, F.xxhash64(text), text).mapInArrow(sign, schema)


@F.arrow_udf(T.DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal coordinates of two sketches."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(len(x), -1) for x in (a, b))
    return pa.array((left == right).mean(axis=1) if len(a) else [], pa.float64())


def similarity_to_each(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of one sorted array of elements to each of some others."""
    sizes = np.array([len(x) for x in others])
    joined = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, joined), len(one) - 1)
    both = np.add.reduceat(one[at] == joined, np.cumsum(sizes) - sizes, dtype=np.int64)
    return both / (len(one) + sizes - both)


@F.arrow_udf(T.DoubleType())
def weighted_jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two documents, each given by its elements."""
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([float(similarity_to_each(np.frombuffer(x, "<u4"), [np.frombuffer(y, "<u4")])[0]) for x, y in pairs], pa.float64())


def shared_keys(dealt: DataFrame) -> DataFrame:
    """The different rows of ``key``, ``band`` and ``node`` whose key has at least two nodes."""
    shared = dealt.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    # A merge join, since shared keys grow with the documents and are never small for long.
    return dealt.join(shared.select("key").hint("merge"), "key").distinct()


def add_hubs(members: DataFrame) -> DataFrame:
    """Add each key's ``hub``: of its nodes, the one that meets most others under all of its keys."""
    sizes = members.groupBy("key").agg(F.count("*").alias("nodes"))
    met = members.join(sizes, "key").groupBy("node").agg(F.sum("nodes").alias("met"))
    hubs = members.join(met, "node").groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    return members.join(hubs, "key")


def place(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of keys whose nodes are in several classes, with their ``root`` and the key's number of ``nodes``."""
    placed = members.join(roots, "node", "left").select("key", "band", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("nodes"))
    return placed.join(mixed.where("low < high").select("key", "nodes"), "key")


def pairs_of_small_keys(placed: DataFrame) -> DataFrame:
    """All pairs that share a key of up to ``SMALL`` nodes, but not a class."""
    small = placed.where(F.col("nodes") <= SMALL)
    other = small.select("key", F.col("node").alias("b"), F.col("root").alias("other"))
    return small.join(other, "key").where("node > b AND root != other").select(F.col("node").alias("a"), "b").distinct()


def links_between(left: dict[str, np.ndarray], right: dict[str, np.ndarray], band: int, similarity: float) -> Iterator[tuple[int, int]]:
    """Links of the given similarity that join classes of two blocks, fewer than there are classes.

    A block can also be compared with itself.  Both sides have the ``node``, ``root``, ``sketch`` and ``elements`` of documents
    that agree in ``band``.  Pairs that also agree in an earlier band are left to that.
    Sketches settle clear cases, elements the others.
    """
    roots = np.concatenate((left["root"], right["root"]))
    ours, theirs = roots[: len(left["node"])], roots[len(left["node"]) :]
    columns = right["sketch"]
    for i, (node, sketch) in enumerate(zip(left["node"].tolist(), left["sketch"], strict=True)):
        others = np.flatnonzero(theirs != ours[i])
        if left is right:
            others = others[others > i]
        if not len(others):
            continue
        equal = columns[others] == sketch
        agreement = equal.mean(axis=1)
        likely = agreement >= similarity - MARGIN
        earlier = equal[likely, : band * BAND].reshape(int(likely.sum()), band, BAND).all(axis=2).any(axis=1)
        others, agreement = others[likely][~earlier], agreement[likely][~earlier]
        for sure in (True, False):
            found = others[(agreement >= similarity + MARGIN) == sure]
            found = found[theirs[found] != ours[i]]
            if len(found) and not sure:
                found = found[similarity_to_each(left["elements"][i], [right["elements"][j] for j in found]) >= similarity]
            joined, first = np.unique(theirs[found], return_index=True)
            if len(joined):
                yield from ((node, int(right["node"][j])) for j in found[first])
                roots[np.isin(roots, joined)] = ours[i]


def links_of_crowded_keys(placed: DataFrame, sides: DataFrame, similarity: float) -> DataFrame:
    """Links that join the classes in keys of over ``SMALL`` nodes.

    A key's nodes are dealt into blocks, and every two blocks meet in one
    group, so no task holds more than two blocks at a time.
    """
    crowded = placed.where(F.col("nodes") > SMALL).join(sides.select("node", "sketch", "elements"), "node")
    sizes = placed.where(F.col("nodes") > SMALL).join(sides.select("node", F.octet_length("elements").alias("bytes")), "node")
    sizes = sizes.groupBy("key").agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("bytes") / BLOCK_BYTES)).alias("blocks"))
    crowded = crowded.join(sizes, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    met = crowded.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "band", "block", "node", "root", "sketch", "elements")

    def compare(group: pa.Table) -> pa.Table:
        block = group["block"].to_numpy()

        def side(name: str) -> dict[str, np.ndarray]:
            part = group.filter(pa.array(block == group[name][0].as_py()))
            sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), "<u2").reshape(len(part), -1)
            elements = [np.frombuffer(x, "<u4") for x in part["elements"].to_pylist()]
            return {"node": part["node"].to_numpy(), "root": part["root"].to_numpy(), "sketch": sketches, "elements": elements}

        left = side("i")
        right = left if group["i"][0] == group["j"][0] else side("j")
        links = list(links_between(left, right, group["band"][0].as_py(), similarity))
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return met.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def join_classes(roots: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``roots`` after the classes that ``links`` connect have become one."""
    root = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
    links = links.join(root("a"), "a", "left").join(root("b"), "b", "left")
    merged = connect(links.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")), f"{folder}/merged")
    moved = roots.join(merged.select(F.col("node").alias("root"), F.col("root").alias("merged")), "root", "left")
    return materialize(moved.select("node", F.coalesce("merged", "root").alias("root")).union(merged), f"{folder}/roots")


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, doc_id: str = "doc_id", text: str = "text", work_dir: str | None = None
) -> DataFrame:
    """One row per row of ``docs`` with the class of near duplicates it belongs to.

    Two documents are linked if the weighted Jaccard similarity of their
    five-word shingles is ``similarity`` or more; classes are what the links
    connect.  Words are lower-cased runs of letters, digits and characters
    beyond ASCII.  Documents without words are alike only if their texts are
    equal; a null text equals a null.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``class_id`` (the
    class's smallest ``doc_id``, null only if all are), ``class_size`` in
    rows, and ``is_first``, true for the rows with the class's smallest id and
    text: one, unless that row is repeated.  Other columns play no part.
    Intermediate tables are written under ``work_dir`` (a new folder of the
    session's checkpoint folder by default).
    """
    folder = work_dir or run_folder(docs.sparkSession, "near_duplicates")
    # Row numbers pick one of the rows that share a node; there can be very many of these.
    signed = materialize(sign_documents(docs, doc_id, text).withColumn("row", F.monotonically_increasing_id()), f"{folder}/signed")
    members = materialize(shared_keys(signed.select("node", F.posexplode("keys").alias("band", "key"))), f"{folder}/shared")
    members = materialize(add_hubs(members), f"{folder}/members")
    chosen = signed.groupBy("node").agg(F.min("row").alias("row")).join(members.select("node").distinct(), "node", "left_semi")
    sides = materialize(signed.join(chosen.select("row"), "row").select("node", "sketch", "elements"), f"{folder}/sides")
    side = lambda name, *columns: sides.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    def link(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar.  Signatures settle clear cases; elements are compared for the others."""
        both = pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b").withColumn("agreement", _agreement("sketch_a", "sketch_b"))
        likely = materialize(both.where(F.col("agreement") >= similarity - MARGIN).select("a", "b", "agreement"), f"{folder}/{name}")
        sure = F.col("agreement") >= similarity + MARGIN
        unclear = likely.where(~sure).join(side("a", "elements"), "a").join(side("b", "elements"), "b")
        close = unclear.where(weighted_jaccard("elements_a", "elements_b") >= similarity)
        return likely.where(sure).select("a", "b").union(close.select("a", "b"))

    to_hubs = members.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    roots = connect(link(to_hubs, "hubs"), f"{folder}/classes")
    # Two documents can be alike though neither is like the hub.
    placed = materialize(place(members, roots), f"{folder}/placed")
    roots = join_classes(roots, link(pairs_of_small_keys(placed), "between"), f"{folder}/joined")
    crowded = materialize(place(placed.where(F.col("nodes") > SMALL).select("key", "band", "node"), roots), f"{folder}/crowded")
    roots = join_classes(roots, links_of_crowded_keys(crowded, sides, similarity), f"{folder}/uncrowded")

    rows = signed.select("doc_id", "text_key", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "text_key")).alias("first")
    classes = rows.groupBy("root").agg(first, F.count("*").alias("class_size"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return rows.join(classes, "root").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), "class_size", is_first.alias("is_first")
    )


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", work_dir: str | None = None) -> DataFrame:
    """The documents without near duplicates: of each class, the row with the smallest id stays.

    Keeps all columns.  If that row is repeated, one of the repeats stays.
    """
    folder = work_dir or run_folder(docs.sparkSession, "near_duplicates")
    classes = near_duplicate_classes(docs, doc_id=doc_id, text=text, work_dir=folder).where("is_first")
    stay = materialize(classes.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows")), f"{folder}/stay")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"))
    kept = rows.join(stay, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    once = kept.where("rows = 1").select("row.*")
    return once.unionByName(kept.where("rows > 1").dropDuplicates(["id", "key"]).select("row.*"))
