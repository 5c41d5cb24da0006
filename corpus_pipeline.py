"""Turns the documents of a data folder into packed training sequences.

Five stages, each working on all that its predecessor kept: rejected documents
and boilerplate lines go, one document of each group of near duplicates stays,
documents with benchmark passages go, secrets are masked, and the rest is
packed.  Every stage is written and read again, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm import decontamination, near_duplicates, packing, quality, secrets
from ratescope.llm.jobs import END_ID, limit_batches, table, tokenizer_file
from ratescope.workspace import materialize, run_folder


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date after a stage that changes texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that their source repeats.

    Documents without words, null texts among them, are rejected.  Secrets of
    several lines are masked here already: their first line may be one that
    the source repeats, and without it they aren't found any more.
    """
    limit_batches(spark)
    return _recounted(quality.clean_documents(secrets.mask_secrets(docs, rules=secrets.LONG_RULES)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, unchanged."""
    limit_batches(spark)
    return near_duplicates.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark, unchanged."""
    return decontamination.remove_documents(docs, table(spark, data_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked; a null text stays null."""
    limit_batches(spark)
    return _recounted(secrets.mask_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4096, one row per piece; a null text is an end mark alone."""
    limit_batches(spark)
    return packing.pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on ``documents``; their tables are written to a new folder of the session's checkpoint folder."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/stage-{i}")
    return docs
