"""Phrases that a community's reviews use often and the dictionary lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.functions.text import ngrams, words
from ratescope.operators.lexicon import MIN_CHARS, docs_per_group, match_words, places, qualifying_reviews
from ratescope.workspace import materialize, run_folder

MIN_HITS = 5
MIN_PERCENT = 1
#: A postal code's reviews are counted in parts of about so many, each within one task.
PART_REVIEWS = 10_000


def frequent_phrases(
    reviews: DataFrame,
    businesses: DataFrame,
    terms: DataFrame,
    min_hits: int = MIN_HITS,
    min_percent: int = MIN_PERCENT,
    min_chars: int = MIN_CHARS,
    part_reviews: int = PART_REVIEWS,
    work_dir: str | None = None,
) -> DataFrame:
    """Phrases of two or three words found in at least ``min_hits`` long reviews of a
    postal code and in at least ``min_percent`` of a hundred of them.

    ``terms`` comes from :func:`~ratescope.operators.lexicon.prepare_lexicon`; phrases within
    which one of them matches are left out.  A phrase counts once per review, whatever
    its case and whatever stands between its words.  Returns ``postal_code,
    phrase, n_hits, n_docs, usage``.

    Reviews are shuffled, not their phrases: all reviews of a postal code meet in one
    task, or in several parts of about ``part_reviews`` if it has more.  A part reports the
    phrases that reach a quarter of their share of the limit.  If all parts report a phrase, its
    count is exact; if some don't, they bound it, and what may still be frequent is
    counted again.  The dictionary is held against the frequent phrases alone.
    """
    folder = work_dir or run_folder(reviews.sparkSession, "frequent_phrases")
    limit = F.greatest(F.lit(min_hits), F.ceil(F.col("n_docs") * min_percent / 100)).cast("long")
    sizes = docs_per_group(reviews, businesses, min_chars).withColumn("limit", limit)
    sizes = sizes.withColumn("parts", F.ceil(F.col("n_docs") / part_reviews).cast("long"))
    share = F.greatest(F.lit(1), F.floor(F.col("limit") / (4 * F.col("parts"))))
    sizes = materialize(sizes.withColumn("report", F.when(F.col("parts") == 1, F.col("limit")).otherwise(share).cast("long")), f"{folder}/sizes")
    tasks = max(reviews.sparkSession.sparkContext.defaultParallelism, (sizes.agg(F.sum("n_docs")).first()[0] or 0) // part_reviews + 1)

    venues = places(businesses).join(sizes.select("postal_code", "parts", "report"), "postal_code")
    docs = qualifying_reviews(reviews, min_chars).join(venues, "business_id")
    docs = docs.select("postal_code", F.pmod(F.xxhash64("review_id"), "parts").alias("part"), "report", "review_id", "text")
    docs = docs.repartition(tasks, "postal_code", "part").dropDuplicates(["postal_code", "part", "report", "review_id"])
    toks = F.col("toks")
    phrases = F.explode(F.array_distinct(F.concat(ngrams(toks, 2), ngrams(toks, 3)))).alias("phrase")
    listed = docs.withColumn("toks", words(F.col("text"))).select("postal_code", "part", "report", phrases)
    counts = listed.groupBy("postal_code", "part", "report", "phrase").agg(F.count(F.lit(1)).alias("hits")).where("hits >= report")
    counts = materialize(counts.select("postal_code", "phrase", "hits"), f"{folder}/counts").join(sizes, "postal_code")
    columns = ["postal_code", "phrase", "n_hits", "n_docs"]
    divided = counts.where("parts > 1").groupBy(*sizes.columns, "phrase").agg(F.sum("hits").alias("n_hits"), F.count(F.lit(1)).alias("reports"))
    found = materialize(divided, f"{folder}/divided")
    frequent = counts.where("parts = 1").withColumnRenamed("hits", "n_hits").select(*columns)
    frequent = frequent.union(found.where("reports = parts AND n_hits >= limit").select(*columns))
    unsure = found.where("reports < parts AND n_hits + (parts - reports) * (report - 1) >= limit").select("postal_code", "phrase", "n_docs", "limit")
    unsure = materialize(unsure, f"{folder}/unsure")
    if not unsure.isEmpty():
        again = listed.select("postal_code", "phrase").join(unsure, ["postal_code", "phrase"])
        again = again.groupBy("postal_code", "phrase", "n_docs", "limit").agg(F.count(F.lit(1)).alias("n_hits")).where("n_hits >= limit")
        frequent = frequent.union(materialize(again.select(*columns), f"{folder}/again"))
    distinct = frequent.select("phrase").distinct().withColumn("toks", F.split("phrase", " "))
    known = match_words(distinct, terms, ["phrase"]).select("phrase")
    return frequent.join(known, "phrase", "left_anti").select(
        "postal_code", "phrase", "n_hits", "n_docs", (F.col("n_hits") / F.col("n_docs")).alias("usage")
    )
