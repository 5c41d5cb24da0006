"""Exact histogram of encoded document lengths, and what it answers.

Texts are encoded once.  After that, totals, quantiles and the tokens kept
under any context limit come from the histogram, which has one row per
distinct length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.llm.tokens import encoder

#: Lengths are summed in blocks of this many, so that no task sums the whole histogram.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str, end_tokens: int = 1, text: str = "text") -> DataFrame:
    """``n_tokens`` and ``n_documents``: how many documents have exactly that many tokens.

    The whole text counts, and ``end_tokens`` for the marks that a document
    gets besides; a null or empty text has these alone.  Each row is a
    document, repeated or not.  An empty table gives no rows.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(encode(t.as_py())) // 4 + end_tokens for t in b.column(0)], pa.int64())], ["n_tokens"]
            )

    return docs.select(text).mapInArrow(lengths, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("n_documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each distinct length means as a context limit, by suffix sums.

    Adds ``n_longer`` and ``tokens_longer`` (documents over the limit and their
    tokens), ``share_within`` (documents within it, so its row is the quantile
    of that share), ``total_tokens``, and ``truncated_tokens``, the tokens left
    if every document is cut at the limit.
    """
    parts = histogram.select("n_tokens", "n_documents", F.floor(F.col("n_tokens") / BLOCK).alias("block"))
    tokens = F.col("n_tokens") * F.col("n_documents")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = parts.groupBy("block").agg(F.sum("n_documents").alias("d"), F.sum(tokens).alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_after"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.join(blocks, "block").select(
        "n_tokens",
        "n_documents",
        (F.coalesce(F.sum("n_documents").over(longer), F.lit(0)) + F.col("docs_after")).alias("n_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_after")).alias("tokens_longer"),
        "all_documents",
        "total_tokens",
    )
    return summed.select(
        "n_tokens",
        "n_documents",
        "n_longer",
        "tokens_longer",
        (1 - F.col("n_longer") / F.col("all_documents")).alias("share_within"),
        "total_tokens",
        (F.col("total_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("n_longer")).alias("truncated_tokens"),
    )


def tokens_within(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """One row with a column ``at_<limit>`` for each limit: the tokens left if documents are cut there."""
    return histogram.agg(
        *(F.sum(F.least("n_tokens", F.lit(n)) * F.col("n_documents")).alias(f"at_{n}") for n in limits)
    )


def length_quantiles(limits: DataFrame, shares: Sequence[float]) -> DataFrame:
    """One row with a column ``q_<percent>`` for each share: the least length that so many documents stay within."""
    return limits.agg(
        *(F.min(F.when(F.col("share_within") >= q - 1e-12, F.col("n_tokens"))).alias(f"q_{100 * q:g}") for q in shares)
    )
