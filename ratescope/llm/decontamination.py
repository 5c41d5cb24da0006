"""Removal of benchmark passages from training documents.

The word windows of all benchmark items form a sorted table of hashes that
every task holds.  Each document's windows are looked up in it, hits are
verified word for word, and the words hit are reported, so that passages or
whole documents can be removed.  A benchmark too large for that is joined to
the documents window by window, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratescope.llm.wordscan import ALPHANUMERIC, WORD_BASE, Words, covered, slice_hashes
from ratescope.workspace import materialize, run_folder

WINDOW = 10
#: Benchmark words that every task may hold in memory (at most 24 bytes each).
WORDS_IN_MEMORY = 4_000_000
#: Two hashes of different bases identify a window where its words aren't at hand.
BASES = (WORD_BASE, 0x9FB21C651E98DF25)


def item_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and size of every window of some items.  An item of fewer words than a window, but not none, is one."""
    at, _ = words.windows(window)
    short = np.flatnonzero((words.counts > 0) & (words.counts < window))
    at = np.concatenate((at, words.first[short])).astype(np.int64)
    return at, np.minimum(words.counts[words.doc[at]], window)


class WindowTable:
    """All windows of some benchmark items: their words, and which items have them."""

    def __init__(self, items: list[str], texts: pa.Array, window: int = WINDOW):
        words = Words(texts, ALPHANUMERIC, lower=True)
        self.items, self.words = np.array(items, dtype=object), words.hashes
        at, size = item_windows(words, window)
        keys = slice_hashes(self.words, at, at + size)
        order = np.argsort(keys, kind="stable")
        self.keys, self.at, self.size, self.item = keys[order], at[order], size[order], words.doc[at][order]
        self.distinct, self.first = np.unique(self.keys, return_index=True)
        self.last = np.append(self.first[1:], len(self.keys))[: len(self.first)]
        self.sizes, self.window = np.unique(self.size), window

    def scan(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[list[str]], np.ndarray]:
        """The words of the texts, flags of those hit, the items found in each text, and flags of texts with a full window."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        hit = np.zeros(len(words), dtype=bool)
        found: list[set[str]] = [set() for _ in words.counts]
        full = np.zeros(len(words.counts), dtype=bool)
        if not len(self.distinct):
            return words, hit, [[] for _ in found], full
        for size in self.sizes:
            at, keys = words.windows(int(size))
            place = np.minimum(np.searchsorted(self.distinct, keys), len(self.distinct) - 1)
            match = self.distinct[place] == keys
            at, place = at[match], place[match]
            entry = self.first[place]
            same = (self.size[entry] == size) & (
                words.hashes[at[:, None] + np.arange(size)] == self.words[np.minimum(self.at[entry][:, None] + np.arange(size), len(self.words) - 1)]
            ).all(axis=1)
            at, place = at[same], place[same]
            hit |= covered(len(words), at, int(size))
            if size == self.window:
                full[words.doc[at]] = True
            pairs = np.unique(np.stack((words.doc[at], place)), axis=1)
            for doc, p in pairs.T:
                found[doc].update(self.items[self.item[self.first[p] : self.last[p]]])
        return words, hit, [sorted(f) for f in found], full


HITS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("words", T.ArrayType(T.IntegerType())),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("full", T.BooleanType()),
    ]
)


_HITS = pa.struct(
    [("n_words", pa.int64()), ("words", pa.list_(pa.int32())), ("spans", pa.list_(pa.list_(pa.int32()))), ("items", pa.list_(pa.string())), ("full", pa.bool_())]
)


def _report(words: Words, hit: np.ndarray, items: list[list[str]], full: np.ndarray) -> pa.Array:
    """The flags of hit words as an entry for each text."""
    out = []
    at = np.flatnonzero(hit)
    first = np.searchsorted(at, words.first)
    for d, n in enumerate(words.counts):
        own = at[first[d] : first[d + 1]]
        cuts = np.flatnonzero(np.diff(own) > 1) + 1
        runs = np.split(own, cuts) if len(own) else []
        spans = [[int(words.starts[r[0]] - words.offsets[d]), int(words.ends[r[-1]] - words.offsets[d])] for r in runs]
        out.append({"n_words": int(n), "words": (own - words.first[d]).tolist(), "spans": spans, "items": items[d], "full": bool(full[d])})
    return pa.array(out, _HITS)


def _find_in_table(docs: DataFrame, items: DataFrame, text: str, window: int, into: str) -> DataFrame:
    rows = items.collect()
    table = WindowTable([r["item"] for r in rows], pa.array([r["text"] for r in rows], pa.string()), window)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        return _report(*shared.value.scan(texts))

    return docs.withColumn(into, scan(text))


def _find_by_join(docs: DataFrame, items: DataFrame, text: str, window: int, into: str) -> DataFrame:
    def keys(words: Words, at: np.ndarray, size: np.ndarray) -> list[pa.Array]:
        return [pa.array(size.astype(np.int32)), *(pa.array(slice_hashes(words.hashes, at, at + size, base).view(np.int64)) for base in BASES)]

    def windows_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = Words(b.column(1), ALPHANUMERIC, lower=True)
            at, size = item_windows(words, window)
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(words.doc[at])), *keys(words, at, size)], ["item", "size", "key", "other_key"])

    entries = items.select("item", "text").mapInArrow(windows_of_items, "item string, size int, key long, other_key long").distinct()
    entries = materialize(entries, run_folder(docs.sparkSession, "benchmark_windows"))
    sizes = [r["size"] for r in entries.select("size").distinct().collect()]  # at most ``window`` numbers

    def windows_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words = Words(b.column(2), ALPHANUMERIC, lower=True)
            for size in sizes:
                at, _ = words.windows(size)
                doc = words.doc[at]
                columns = [b.column(0).take(pa.array(doc)), b.column(1).take(pa.array(doc)), pa.array((at - words.first[doc]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, *keys(words, at, np.full(len(at), size))], ["a", "b", "at", "size", "key", "other_key"])

    # Hits depend on the text alone, so two hashes of it are the row's name.
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(row, F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), F.col(text).alias("body"))
    places = rows.select("a", "b", "body").mapInArrow(windows_of_texts, "a long, b long, at int, size int, key long, other_key long")
    hits = places.join(entries, ["size", "key", "other_key"]).groupBy("a", "b").agg(
        F.collect_set(F.struct("at", "size")).alias("hits"), F.sort_array(F.collect_set("item")).alias("items")
    )

    @F.arrow_udf(HITS)
    def measure(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        hit, full = np.zeros(len(words), dtype=bool), np.zeros(len(texts), dtype=bool)
        for d, own in enumerate(hits.to_pylist()):
            for found in own or ():
                start = words.first[d] + found["at"]
                hit[start : start + found["size"]] = True
                full[d] |= found["size"] == window
        return _report(words, hit, [own or [] for own in items.to_pylist()], full)

    found = rows.join(hits, ["a", "b"], "left").select("row", measure("body", "hits", "items").alias("found"))
    return found.select(*(F.col(f"row.`{c}`") for c in docs.columns if c != into), F.col("found").alias(into))


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    into: str = "benchmark_hits",
    words_in_memory: int = WORDS_IN_MEMORY,
) -> DataFrame:
    """Add what each document shares with the benchmark, as the column ``into``.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and characters
    beyond ASCII.  The column has the fields ``n_words``, the document's words;
    ``words``, the positions of those inside an occurrence of a benchmark
    window; ``spans``, the byte ranges of runs of such words; ``items``, the
    sorted ids of the items that have those windows; and ``full``, whether one
    of them has all ``window`` words.  All rows and other columns stay as they
    are; a column named like ``into`` is replaced.  A null text has no words, and
    items with null text none either; an item without an id counts as "null".

    The benchmark is measured first.  One that can't have over ``words_in_memory``
    words goes to every task; a larger one is joined on its windows.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    most_words = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    find = _find_in_table if most_words <= words_in_memory else _find_by_join
    return find(docs, items, text, window, into)


def contamination(hits: str = "benchmark_hits") -> dict[str, Column]:
    """Columns that sum up the hits: ``n_words``, ``n_hit`` and ``items``."""
    return {"n_words": F.col(hits)["n_words"], "n_hit": F.size(F.col(hits)["words"]).cast("long"), "items": F.col(hits)["items"]}


def remove_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: str | int) -> DataFrame:
    """The documents that hold no full benchmark window, with all their columns.

    Items of fewer words can be common phrases, so they only count where they
    make up over half of a document's words.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text).alias("text"))
    full = F.col("benchmark_hits.full")
    mostly = 2 * contamination()["n_hit"] > contamination()["n_words"]
    return find_benchmark_text(row, benchmark, **options).where(~(full | mostly)).select("row.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options: str | int) -> DataFrame:
    """All documents, with the benchmark passages cut out of their texts."""

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if own:
                raw, parts, at = t.encode(), [], 0
                for start, end in sorted(own):
                    parts.append(raw[at : max(at, start)])
                    at = max(at, end)
                t = b"".join([*parts, raw[at:]]).decode()
            out.append(t)
        return pa.array(out, pa.string())

    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text).alias("text"))
    found = find_benchmark_text(row, benchmark, **options)
    cleaned = found.select("row", cut("text", "benchmark_hits.spans").alias("cleaned"))
    return cleaned.select(*(F.col("cleaned").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))
