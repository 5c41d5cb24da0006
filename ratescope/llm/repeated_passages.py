"""Removal of passages that occur earlier in the collection.

A window of words is repeated if the same words start anywhere before it.  The
windows are dealt to shards by an anchor, the word sequence with the smallest
hash inside them, so equal windows always meet.  Each shard builds a
compressed FM-index of its passages and streams them through it: backward
search finds the windows that occur more than once, and those that aren't the
first are reported.

Neighbouring windows mostly share their anchor and travel as one run of words.
Most runs have an anchor that occurs nowhere else, and runs that are equal as
a whole need no search, so only the edges of repeated passages are indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.llm.fm_index import FmIndex
from ratescope.llm.wordscan import U64, Words, covered, mix, slice_hashes
from ratescope.workspace import materialize, run_folder

WINDOW = 20
ANCHOR = 8
#: Words in one index, unless the runs of a single anchor have more.
SHARD_WORDS = 1_000_000
#: An anchor is common if this many runs of one in ``SAMPLE`` documents have it.
COMMON, SAMPLE = 50, 64
#: Common anchors that every task holds (8 bytes each).
MOST_COMMON = 100_000

LAST = (1 << 63) - 1
RUNS = "anchor long, content long, doc long, start int, length int, repeated boolean"
PASSAGES = "doc long, start int, length int, content long"


class Runs:
    """The runs of windows of a batch of texts that share an anchor.

    A run begins at word ``start`` and has ``length`` words; ``content`` is
    their hash.
    """

    def __init__(self, words: Words, window: int):
        grams, hashes = words.windows(ANCHOR)
        wide = window - ANCHOR + 1
        # Order by hash and then by position, so that equal windows have their anchor at the same word.
        order = (hashes >> U64(31) << U64(31)) | np.arange(len(grams)).astype(U64)
        least, span = order, 1
        while span < wide:
            step = min(span, wide - span)
            least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
            span += step
        starts = np.flatnonzero(words.first[words.doc + 1] - np.arange(len(words)) >= window)
        anchor = (least[np.searchsorted(grams, starts)] & U64((1 << 31) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.start = starts[first]
        self.last = starts[np.append(first[1:], len(starts))[: len(first)] - 1]
        self.anchor = hashes[anchor[first]]

    def split(self, common: np.ndarray) -> None:
        """Let the windows of runs with a common anchor travel alone, each under a hash of all its words."""
        wide = np.isin(self.anchor, common)
        sizes = np.where(wide, self.last - self.start + 1, 1)
        which = np.repeat(np.arange(len(sizes)), sizes)
        step = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.start = self.start[which] + step
        self.last = np.where(wide[which], self.start, self.last[which])
        self.anchor, self.alone = self.anchor[which], wide[which]


def _runs(texts: pa.Array, doc_ids: np.ndarray, window: int, common: np.ndarray) -> pa.RecordBatch:
    words = Words(texts)
    runs = Runs(words, window)
    runs.split(common)
    end = runs.last + window
    content = slice_hashes(words.hashes, runs.start, end)
    anchor = np.where(runs.alone, content, runs.anchor)
    doc = words.doc[runs.start]
    ids, start = doc_ids[doc], runs.start - words.first[doc]
    # Of equal runs in this batch, only the first one has to meet those of other batches.
    order = np.lexsort((start, ids, content))
    ranked = content[order]
    again = np.zeros(len(order), dtype=bool)
    again[order[1:]] = (ranked[1:] == ranked[:-1]) & ((ids[order[1:]] != ids[order[:-1]]) | (start[order[1:]] != start[order[:-1]]))
    anchor = np.where(again, mix(ids.astype(U64) * U64(3) + start.astype(U64)), anchor)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids),
            pa.array(start.astype(np.int32)), pa.array((end - runs.start).astype(np.int32)), pa.array(again),
        ],
        ["anchor", "content", "doc", "start", "length", "repeated"],
    )


def common_anchors(rows: DataFrame, window: int) -> np.ndarray:
    """Anchors with so many different runs that these must not all go to one task.

    They are estimated on a sample and only decide how windows travel, not
    which are found.  Of more than ``MOST_COMMON``, those with the most runs are returned;
    any other then has less than one in ``MOST_COMMON`` of the sample's runs.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = Words(b.column(1))
            runs = Runs(words, window)
            content = slice_hashes(words.hashes, runs.start, runs.last + window)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (runs.anchor, content)], ["anchor", "content"])

    sample = rows.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLE)) == 0).mapInArrow(anchors, "anchor long, content long")
    found = sample.distinct().groupBy("anchor").count().where(F.col("count") >= COMMON)
    return np.array([r["anchor"] for r in found.orderBy(F.desc("count"), "anchor").limit(MOST_COMMON).collect()], np.int64).view(U64)


def sort_out(runs: DataFrame) -> DataFrame:
    """Add to each run whether it is ``repeated`` as a whole, and whether it has to be searched (``unclear``).

    A run is unclear if it is the first with its words, and its anchor has others.
    """
    anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy("doc", "start")
    later = (F.col("doc") != F.first("doc").over(equal)) | (F.col("start") != F.first("start").over(equal))
    dealt = runs.repartition("anchor").withColumns(
        {"later": later, "several": F.min("content").over(anchor) != F.max("content").over(anchor)}
    )
    repeated = F.col("repeated") | F.col("later")
    return dealt.select(
        "anchor", "content", "doc", "start", "length", repeated.alias("repeated"), (~repeated & F.col("several")).alias("unclear")
    ).where("repeated OR unclear")


def _fetch_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc, text, runs) to the word hashes of each run."""
    for b in batches:
        words = Words(b.column(1))
        rows = []
        for d, (doc, runs) in enumerate(zip(b.column(0).to_pylist(), b.column(2).to_pylist(), strict=True)):
            own = words.hashes[words.first[d] : words.first[d + 1]]
            rows += [(r["anchor"], doc, r["start"], r["content"], own[r["start"] : r["start"] + r["length"]]) for r in runs]
        if not rows:
            continue
        anchor, doc, start, content, own = zip(*rows, strict=True)
        ends = np.concatenate(([0], np.cumsum([len(w) for w in own])))
        flat = np.concatenate(own)
        # Another text under the same id doesn't have these words.
        right = slice_hashes(flat, ends[:-1], ends[1:]).view(np.int64) == np.array(content)
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(anchor, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
                pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(flat.view(np.int64))),
            ],
            ["anchor", "doc", "start", "words"],
        )
        yield batch.filter(pa.array(right))


def search_shard(doc: np.ndarray, start: np.ndarray, runs: list[np.ndarray], window: int) -> pa.RecordBatch:
    """Index the runs of a shard and report the passages in them that occur before, as ``PASSAGES``."""
    order = np.lexsort((start, doc))
    doc, start, runs = doc[order], start[order], [runs[i] for i in order]
    sizes = np.array([len(r) for r in runs])
    begin = np.cumsum(sizes + 1) - sizes - 1
    words = np.concatenate([x for r in runs for x in (r, r[:1])])  # room for the separators
    _, symbols = np.unique(words, return_inverse=True)
    symbols += 1
    symbols[begin + sizes] = 0
    index = FmIndex(symbols, window)
    counts = sizes - window + 1
    run = np.repeat(np.arange(len(runs)), counts)
    at = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[run]
    found, low, high = index.repeats(symbols, at, window)
    found = np.sort(found[found > index.first_places(low, high)])
    run = np.searchsorted(begin, found, side="right") - 1
    first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(run, prepend=-1) != 0))
    last = np.append(first[1:], len(found))[: len(first)] - 1
    length = found[last] - found[first] + window
    which = run[first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc[which]), pa.array((start[which] + found[first] - begin[which]).astype(np.int32)), pa.array(length.astype(np.int32)),
            pa.array(slice_hashes(words, found[first], found[first] + length).view(np.int64)),
        ],
        ["doc", "start", "length", "content"],
    )


def _search(window: int, shard_words: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def shard() -> pa.RecordBatch:
            doc, start, runs = zip(*held, strict=True)
            return search_shard(np.array(doc), np.array(start), list(runs), window)

        for b in batches:
            flat, ends = b.column(3).values.to_numpy().view(U64), b.column(3).offsets.to_numpy()
            rows = zip(*(b.column(i).to_numpy() for i in range(3)), ends[:-1], ends[1:], strict=True)
            for anchor, doc, start, at, end in rows:
                if size >= shard_words and anchor != last:
                    yield shard()
                    held, size = [], 0
                held.append((doc, start, flat[at:end]))
                size, last = size + end - at, anchor
        if held:
            yield shard()

    return search


def _remove(texts: pa.Array, passages: pa.Array) -> pa.Array:
    words = Words(texts)
    if isinstance(passages, pa.ChunkedArray):
        passages = passages.combine_chunks()
    doc = np.repeat(np.arange(len(passages)), pc.fill_null(pc.list_value_length(passages), 0).to_numpy())
    start, length, content = (c.to_numpy().astype(np.int64) for c in passages.flatten().flatten())
    fits = start + length <= words.counts[doc]
    start, length, content = start[fits] + words.first[doc[fits]], length[fits], content[fits]
    same = slice_hashes(words.hashes, start, start + length).view(np.int64) == content
    gone = covered(len(words), start[same], length[same])
    return pa.StructArray.from_arrays(
        [pa.array(words.counts.astype(np.int64)), pa.array(words.per_doc(gone)), words.joined(~gone)], ["n_words", "n_removed", "text"]
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text", shard_words: int = SHARD_WORDS, work_dir: str | None = None
) -> DataFrame:
    """Remove every word in a window of ``window`` words that occurs earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Windows are judged on the input, not on what is left of it.
    Words are separated by space, tab and line breaks.

    Keeps all rows and columns of ``docs``; ``text`` becomes the words kept,
    joined by single spaces, and ``n_words`` and ``n_removed`` are added
    (replacing columns of these names).  A null text becomes an empty one.
    Ids are integers; a null id comes after all others.  Rows with the same id
    are one document: what stands at the same place in each isn't repeated.
    Intermediate tables are written under ``work_dir`` (a new folder of the
    session's checkpoint folder by default).
    """
    spark = docs.sparkSession
    folder = work_dir or run_folder(spark, "repeated_passages")
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("doc"), F.col(text).alias("text"))
    common = spark.sparkContext.broadcast(common_anchors(rows, window))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield _runs(b.column(1), b.column(0).to_numpy(), window, common.value)

    sorted_out = materialize(sort_out(rows.mapInArrow(runs, RUNS)), f"{folder}/runs")
    unclear = sorted_out.where("unclear").select("doc", "anchor", "start", "length", "content").distinct()
    wanted = unclear.groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "length", "content")).alias("runs"))
    fetched = rows.join(wanted, "doc").select("doc", "text", "runs")
    fetched = fetched.mapInArrow(_fetch_words, "anchor long, doc long, start int, words array<long>").dropDuplicates(["doc", "start"])
    shards = fetched.repartition("anchor").sortWithinPartitions("anchor")
    searched = materialize(shards.mapInArrow(_search(window, shard_words), PASSAGES), f"{folder}/passages")

    passages = sorted_out.where("repeated").select("doc", "start", "length", "content").union(searched)
    passages = passages.groupBy("doc").agg(F.collect_list(F.struct("start", "length", "content")).alias("passages"))
    remove = F.arrow_udf(_remove, "n_words long, n_removed long, text string")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    found = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("doc"), row).join(passages, "doc", "left")
    found = found.select("row", remove(f"row.`{text}`", "passages").alias("kept"))
    rest = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return found.select(
        *(F.col("kept.text").alias(c) if c == text else F.col(f"row.`{c}`") for c in rest), "kept.n_words", "kept.n_removed"
    )
