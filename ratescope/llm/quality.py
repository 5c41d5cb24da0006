"""Quality rules: repeated content inside a document, and lines that a host repeats.

Navigation, notices and other boilerplate show up as the same line in many
documents of one host.  Lines are normalised and hashed, the distinct
documents of each host that hold a line are counted, and lines above the limit
are removed.  A document with too little left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.wordscan import Words, byte_hashes, covered, repeated, slice_hashes
from ratescope.workspace import materialize, run_folder

#: A line is boilerplate if more than this share of its host's documents hold it, and at least so many.
LINE_SHARE, LINE_DOCUMENTS = 0.02, 20
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3
#: Words that a document needs, before and after lines are removed.
LEAST_WORDS = 50

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Lines are compared in lower case with every digit as 0, so counters and dates don't tell them apart.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[48:58] = 48


class Lines:
    """The lines of a batch of texts that have a word."""

    def __init__(self, words: Words):
        breaks = np.flatnonzero(words.data == 10)
        line = np.searchsorted(breaks, words.starts) + words.doc  # also grows from text to text
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.last = np.append(self.first[1:], len(words))[: len(self.first)]
        self.doc = words.doc[self.first]
        at = np.searchsorted(breaks, words.starts[self.first])
        edges = np.concatenate(([-1], breaks, [len(words.data)]))
        self.starts = np.maximum(edges[at] + 1, words.offsets[self.doc])
        self.ends = np.minimum(edges[at + 1], words.offsets[self.doc + 1])
        self.counts = np.bincount(self.doc, minlength=len(words.counts))
        normal = byte_hashes(_NORMAL[words.data], words.starts, words.ends)
        self.keys = slice_hashes(normal, self.first, self.last).view(np.int64)


def _first_in_doc(words: Words, lines: Lines, hashes: np.ndarray) -> np.ndarray:
    _, first = np.unique(words.in_doc(hashes, lines.doc), return_index=True)
    return first


def _measure(texts: pa.Array) -> list[pa.Array]:
    words = Words(texts)
    lines = Lines(words)
    characters = (words.data & 0xC0) != 0x80
    at, threes = words.windows(3)
    again = covered(len(words), at[repeated(words.in_doc(threes, words.doc[at]))], 3)
    exact = _first_in_doc(words, lines, byte_hashes(words.data, lines.starts, lines.ends))
    own = np.sort(_first_in_doc(words, lines, lines.keys.view(np.uint64)))
    keys = words.in_doc(lines.keys.view(np.uint64), lines.doc)
    order = np.argsort(keys[own])
    held = np.zeros(len(own), np.int64)  # words in all copies of the line in its document
    np.add.at(held, order[np.searchsorted(keys[own], keys, sorter=order)], lines.last - lines.first)
    offsets = np.searchsorted(lines.doc[own], np.arange(len(words.counts) + 1)).astype(np.int32)
    columns = [
        words.counts,
        words.bytes_per_doc(characters & words.inside),
        words.bytes_per_doc(SYMBOLS[words.data]),
        lines.counts - np.bincount(lines.doc[exact], minlength=len(words.counts)),
        words.per_doc(again),
    ]
    return [
        *(pa.array(c.astype(np.int64)) for c in columns),
        pa.ListArray.from_arrays(offsets, pa.array(lines.keys[own])),
        pa.ListArray.from_arrays(offsets, pa.array(held)),
    ]


def base_failed(n_words, n_repeat_words):
    """Whether documents have too few or too often repeated words, for columns and arrays alike."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > 50 * n_words)


def enough_left(n_words, removed_words):
    """Whether documents aren't depleted without their removed words, for columns and arrays alike."""
    left = n_words - removed_words
    return (left >= LEAST_WORDS) & (left >= LEAST_LEFT * n_words)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts for every document, and the hashes of its lines.

    One row per row of ``docs``: ``doc_id``; ``host_key`` and ``text_key``,
    hashes of host and text (a null is a value of its own); the counts named
    in ``MEASURES``; ``base_failed``, true for under 50 words or if over half
    the words lie in three-word windows that recur in the text; and ``lines``
    and ``line_words``, each distinct normalised line and how many words its
    copies hold.  A null text has no words.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            *(T.StructField(n, T.LongType()) for n in ("host_key", "text_key", *MEASURES)),
            *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("lines", "line_words")),
        ]
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:3], *_measure(b.column(3))], schema.names)

    found = docs.select(doc_id, F.xxhash64(host), F.xxhash64(text), text).mapInArrow(measure, schema)
    return found.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))


def frequent_lines(measured: DataFrame, share: float = LINE_SHARE, least: int = LINE_DOCUMENTS) -> DataFrame:
    """Lines held by more than ``share`` of a host's documents, and by ``least`` or more.

    Equal texts count as one document here, since copies are for
    de-duplication to deal with.  ``keeper`` is the text that may keep the
    line, so that content copied all over a host isn't lost altogether.
    """
    texts = measured.select("host_key", "text_key", "lines").dropDuplicates(["host_key", "text_key"])
    hosts = measured.groupBy("host_key").agg(F.count_distinct("text_key").alias("texts"))
    lines = texts.select("host_key", "text_key", F.explode("lines").alias("line"))
    held = lines.groupBy("host_key", "line").agg(F.count("*").alias("documents"), F.min("text_key").alias("keeper"))
    return (
        held.where(F.col("documents") >= least)
        .join(hosts, "host_key")
        .where(F.col("documents") > share * F.col("texts"))
        .select("host_key", "line", "documents", "keeper")
    )


def removals(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """For each text of a host with boilerplate: the lines to remove and the words in them."""
    lines = measured.select("host_key", "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    hits = lines.select("host_key", "text_key", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    return (
        hits.join(frequent, ["host_key", "line"])
        .where(F.col("text_key") != F.col("keeper"))
        .groupBy("host_key", "text_key", "line")
        .agg(F.max("words").alias("words"))  # a text's copies all say the same
        .groupBy("host_key", "text_key")
        .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))
    )


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", work_dir: str | None = None
) -> DataFrame:
    """The measures of every document with the verdict ``kept``.

    A document is kept unless ``base_failed``, or unless it is depleted: under
    ``LEAST_LEFT`` of its words, or under ``LEAST_WORDS`` words, are left without the lines to remove
    (``removed_lines``, with ``removed_words`` words; null if there are none).
    One row per row of ``docs``, repeated or not; other columns play no part,
    and an empty table gives no rows.  The measures are written under
    ``work_dir`` (a new folder of the session's checkpoint folder by default),
    since counting and judging both need them.
    """
    folder = work_dir or run_folder(docs.sparkSession, "quality")
    measured = materialize(measure_documents(docs, doc_id, text, host), f"{folder}/measures")
    frequent = materialize(frequent_lines(measured), f"{folder}/frequent_lines")
    removed = materialize(removals(measured, frequent), f"{folder}/removals")
    enough = enough_left(F.col("n_words"), F.coalesce("removed_words", F.lit(0)))
    return (
        measured.drop("lines", "line_words")
        .join(removed, ["host_key", "text_key"], "left")
        .withColumn("kept", ~F.col("base_failed") & enough)
    )


def without_lines(texts: pa.Array, lines: list[set[int] | None]) -> pa.Array:
    """The texts without the given normalised lines."""
    words = Words(texts)
    found = Lines(words)
    out = []
    starts = np.searchsorted(found.doc, np.arange(len(texts) + 1))
    for d, gone in enumerate(lines):
        drop = [i for i in range(starts[d], starts[d + 1]) if int(found.keys[i]) in gone] if gone else []
        at, parts = words.offsets[d], []
        for i in drop:
            parts.append(words.data[at : found.starts[i]].tobytes())
            at = min(found.ends[i] + 1, words.offsets[d + 1])  # its line break goes too
        parts.append(words.data[at : words.offsets[d + 1]].tobytes())
        out.append(b"".join(parts).decode())
    return pa.array(out, pa.string())


def cleaned_texts(texts: pa.Array, boilerplate: pa.Array) -> pa.Array:
    """The texts that the rules keep, without the lines listed for each; null for the others."""
    n_words, _, _, _, again, own, held = _measure(texts)
    at, own, held = own.offsets.to_numpy(), own.values.to_numpy(), held.values.to_numpy()
    gone, removed = [], np.zeros(len(texts), np.int64)
    for d, lines in enumerate(boilerplate):
        mine = slice(at[d], at[d + 1])
        hit = np.isin(own[mine], lines.values.to_numpy()) if lines.is_valid and len(lines.values) else np.zeros(0, bool)
        removed[d] = held[mine][hit].sum() if hit.any() else 0
        gone.append(set(own[mine][hit].tolist()) if hit.any() else None)
    n_words = n_words.to_numpy()
    kept = ~base_failed(n_words, again.to_numpy()) & enough_left(n_words, removed)
    changed = np.flatnonzero(kept & np.array([g is not None for g in gone], dtype=bool))
    stripped = iter(without_lines(texts.take(pa.array(changed)), [gone[d] for d in changed]).to_pylist())
    mask = np.zeros(len(texts), dtype=bool)
    mask[changed] = True
    out = pc.replace_with_mask(texts, pa.array(mask), pa.array(list(stripped), texts.type))
    return pc.if_else(pa.array(kept), out, pa.scalar(None, texts.type))


def clean_documents(
    docs: DataFrame, text: str = "text", host: str = "source", work_dir: str | None = None
) -> DataFrame:
    """The documents that the rules keep, without their hosts' boilerplate lines.

    Keeps all columns and, but for rejected rows, all rows of ``docs``; only
    ``text`` changes.  Rows with equal host and text share their fate.

    Each document meets the boilerplate of its host, one short list a host, and is
    judged where it is read.  So texts aren't shuffled, unless hosts are so many that
    their lists can't be broadcast.
    """
    folder = work_dir or run_folder(docs.sparkSession, "quality")
    measured = materialize(measure_documents(docs, host, text, host).select("host_key", "text_key", "lines"), f"{folder}/lines")
    lists = frequent_lines(measured).groupBy("host_key").agg(F.collect_list(F.struct("line", "keeper")).alias("frequent"))
    lists = materialize(lists, f"{folder}/frequent_lines")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    met = docs.select(row, F.xxhash64(host).alias("host_key"), F.xxhash64(text).alias("text_key")).join(lists, "host_key", "left")
    others = F.transform(F.filter("frequent", lambda x: x["keeper"] != F.col("text_key")), lambda x: x["line"])
    # Called non-deterministic so that the filter below doesn't clean every text a second time.
    clean = F.arrow_udf(cleaned_texts, T.StringType()).asNondeterministic()
    cleaned = met.select("row", clean(F.col(f"row.`{text}`"), others).alias("cleaned")).where("cleaned IS NOT NULL")
    return cleaned.select(*(F.col("cleaned" if c == text else f"row.`{c}`").alias(c) for c in docs.columns))
