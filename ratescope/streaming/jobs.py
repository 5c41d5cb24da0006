"""Incremental jobs with Structured Streaming.

Every job reads its input table as a file stream, runs until the input
available at start is consumed (``availableNow``) and keeps its progress in
checkpoints under ``work_dir``; running it again with the same
``work_dir`` resumes where it stopped, and a stop at any point followed by
a restart gives the same final tables.  Large tables are :class:`BucketedTable` s,
of which a micro-batch rewrites only the buckets that it touches.  Reports that are
replaced after each micro-batch are :class:`VersionedTable` s, and running
aggregates are merged from the previous version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.operators import lexicon as L
from ratescope.operators import outcomes as O
from ratescope.operators import predict as P
from ratescope.operators import ratings as R
from ratescope.operators import similarity as S
from ratescope.sources.ingest import REVIEW_COLUMNS, classify_reviews, clean_reports
from ratescope.sources.schemas import REVIEWS
from ratescope.sources.tables import read_table
from ratescope.streaming.sources import read_table_stream
from ratescope.streaming.versioned import BucketedTable, VersionedTable


def _run(stream: DataFrame, work_dir: str, name: str, process) -> None:
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{work_dir}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _empty_or(table: VersionedTable, schema: str) -> DataFrame:
    df = table.read()
    return df if df is not None else table.spark.createDataFrame([], schema)


def _latest_ratings(spark: SparkSession, work_dir: str) -> BucketedTable:
    return BucketedTable(spark, f"{work_dir}/latest_ratings", ["user_id", "item_id"])


def _merge_ratings(table: BucketedTable, batch: DataFrame, batch_id: int) -> list[int]:
    pairs = R.valid_reviews(batch).select("user_id", F.col("business_id").alias("item_id"))
    return table.merge(pairs, lambda current: R.merge_latest(current, batch), batch_id)


# --- reviews ------------------------------------------------------------------

def stream_reviews_to_table(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append valid reviews, once per review_id, to ``work_dir/clean``;
    invalid rows go to ``work_dir/quarantine`` with their reason.

    The review_ids already written are kept in the stream's de-duplication
    state, so a copy arriving in any later micro-batch is dropped.  Both
    sinks are Spark's exactly-once file sinks.
    """
    src = classify_reviews(read_table_stream(spark, data_dir, "reviews", max_files_per_trigger))
    clean = src.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS).dropDuplicates(["review_id"])
    rejected = src.where(F.col("reason").isNotNull())
    queries = [
        df.writeStream.format("parquet")
        .option("path", f"{work_dir}/{name}")
        .option("checkpointLocation", f"{work_dir}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        for name, df in (("clean", clean), ("quarantine", rejected))
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(REVIEWS).parquet(f"{work_dir}/clean")


def upsert_latest_ratings(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge each micro-batch of reviews into the latest-rating table
    ``(user_id, item_id, rating, date)``."""
    table = _latest_ratings(spark, work_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        _merge_ratings(table, batch, batch_id)

    _run(read_table_stream(spark, data_dir, "reviews", max_files_per_trigger), work_dir, "latest_ratings", process)
    return _empty_or(table, "user_id string, item_id string, rating double, date string")


def stream_item_rater_counts(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct raters and mean latest rating per venue, kept current.

    The latest rating per (user, venue) is the state.  What a micro-batch
    changes in its buckets is added to the venues' raters and rating sums.
    """
    latest = _latest_ratings(spark, work_dir)
    totals = BucketedTable(spark, f"{work_dir}/item_totals", ["item_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        buckets = _merge_ratings(latest, batch, batch_id)
        signed = lambda df, sign: df.select("item_id", F.lit(sign).cast("long").alias("n_users"), (sign * F.col("rating")).alias("stars"))
        before, after = latest.read(batch_id, buckets), latest.read(batch_id + 1, buckets)
        if after is None:
            return
        changes = signed(after, 1) if before is None else signed(after, 1).unionByName(signed(before, -1))
        add_up = lambda df: df.groupBy("item_id").agg(F.sum("n_users").alias("n_users"), F.sum("stars").alias("stars"))
        changes = add_up(changes).where("n_users != 0 OR stars != 0").persist()
        totals.merge(changes, lambda current: changes if current is None else add_up(current.unionByName(changes)), batch_id)
        changes.unpersist()

    _run(read_table_stream(spark, data_dir, "reviews", max_files_per_trigger), work_dir, "item_rater_counts", process)
    sums = _empty_or(totals, "item_id string, n_users bigint, stars double")
    return sums.select("item_id", "n_users", (F.col("stars") / F.col("n_users")).alias("mean_rating"))


def stream_user_recommendations(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Watched users' user-based recommendations, replaced after each
    micro-batch from the current latest-rating table."""
    targets = read_table(spark, data_dir, "target_users")
    latest = _latest_ratings(spark, work_dir)
    recs = VersionedTable(spark, f"{work_dir}/recommendations")

    def process(batch: DataFrame, batch_id: int) -> None:
        _merge_ratings(latest, batch, batch_id)
        current = _empty_or(latest, "user_id string, item_id string, rating double")
        prepared = R.filter_user_support(R.filter_item_support(current.select("user_id", "item_id", "rating")))
        neighbors = S.top_k_neighbors(S.user_similarity(prepared, targets), "target_id", 50)
        preds = P.predict_user_based(neighbors, prepared)
        recs.commit(P.first_predictions(preds, 10), batch_id)

    _run(read_table_stream(spark, data_dir, "reviews", max_files_per_trigger), work_dir, "recommendations", process)
    return _empty_or(recs, "user_id string, rank bigint, item_id string, prediction double")


def stream_term_usage_by_zip(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-code term usage kept current as reviews arrive.

    Qualifying reviews are de-duplicated by review_id in the stream state;
    each micro-batch matches only its own reviews and adds its hit and
    review counts to the previous running totals.
    """
    businesses = read_table(spark, data_dir, "businesses")
    lexicon = read_table(spark, data_dir, "lexicon")
    hits_t = VersionedTable(spark, f"{work_dir}/term_hits")
    docs_t = VersionedTable(spark, f"{work_dir}/code_docs")
    usage_t = VersionedTable(spark, f"{work_dir}/term_usage")
    src = L.qualifying_reviews(read_table_stream(spark, data_dir, "reviews", max_files_per_trigger))
    src = src.dropDuplicates(["review_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pl = L.places(businesses)
        hits = (
            L.match_terms(batch, L.prepare_lexicon(lexicon))
            .join(pl, "business_id")
            .groupBy("postal_code", "term")
            .agg(F.count(F.lit(1)).alias("n_hits"))
        )
        docs = batch.join(pl, "business_id").groupBy("postal_code").agg(F.count(F.lit(1)).alias("n_docs"))
        prev_hits, prev_docs = hits_t.read(before=batch_id), docs_t.read(before=batch_id)
        if prev_hits is not None:
            hits = prev_hits.unionByName(hits).groupBy("postal_code", "term").agg(F.sum("n_hits").alias("n_hits"))
        if prev_docs is not None:
            docs = prev_docs.unionByName(docs).groupBy("postal_code").agg(F.sum("n_docs").alias("n_docs"))
        hits_t.commit(hits, batch_id)
        docs_t.commit(docs, batch_id)
        usage = hits_t.read().join(docs_t.read(), "postal_code").select(
            "postal_code", "term", "n_hits", "n_docs", (F.col("n_hits") / F.col("n_docs")).alias("usage")
        )
        usage_t.commit(usage, batch_id)
        batch.unpersist()

    _run(src, work_dir, "term_usage", process)
    return _empty_or(
        usage_t, "postal_code string, term string, n_hits bigint, n_docs bigint, usage double"
    )


# --- hospital reports -------------------------------------------------------------

def stream_bed_usage_by_zip(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean bed usage per zip kept current as weekly reports arrive.

    Valid records are de-duplicated in the stream state; each micro-batch
    adds its per-hospital ratio sums, counts and smallest zip to the
    previous per-hospital totals, and the zip outcome is recomputed from
    those totals (one row per hospital).
    """
    hosp_t = VersionedTable(spark, f"{work_dir}/hospital_totals")
    out_t = VersionedTable(spark, f"{work_dir}/bed_usage_by_zip")
    records = O.record_usage_ratio(read_table_stream(spark, data_dir, "hospital_reports", max_files_per_trigger))

    def process(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("hospital_pk").agg(
            F.sum("ratio").alias("sum_ratio"), F.count(F.lit(1)).alias("n"), F.min("zip").alias("zip")
        )
        prev = hosp_t.read(before=batch_id)
        if prev is not None:
            totals = prev.unionByName(totals).groupBy("hospital_pk").agg(
                F.sum("sum_ratio").alias("sum_ratio"), F.sum("n").alias("n"), F.min("zip").alias("zip")
            )
        hosp_t.commit(totals, batch_id)
        hospitals = hosp_t.read().select(
            "hospital_pk", "zip", (F.col("sum_ratio") / F.col("n")).alias("mean_ratio")
        )
        out_t.commit(O.bed_usage_by_zip(hospitals), batch_id)

    _run(records, work_dir, "bed_usage_by_zip", process)
    return _empty_or(out_t, "zip string, mean_usage double, n_hospitals bigint")


def merge_hospital_reports(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clean each delivered batch of reports and merge it by (hospital,
    week) into the typed report table: present keys are replaced, new keys
    inserted.  Rejected rows of all batches are kept with their reason in the
    log ``rejected_reports`` beside it."""
    keys = ["hospital_pk", "collection_week"]
    table = BucketedTable(spark, f"{work_dir}/hospital_reports", keys)
    quarantine = VersionedTable(spark, f"{work_dir}/rejected_reports")

    def process(batch: DataFrame, batch_id: int) -> None:
        cleaned, rejected = clean_reports(batch)
        quarantine.commit(rejected, batch_id)
        replace = lambda current: current.join(cleaned.select(*keys), keys, "left_anti").unionByName(cleaned)
        table.merge(cleaned, lambda current: cleaned if current is None else replace(current), batch_id)

    _run(read_table_stream(spark, data_dir, "hospital_reports", max_files_per_trigger), work_dir, "hospital_reports", process)
    return _empty_or(
        table,
        "hospital_pk string, collection_week date, state string, hospital_name string, "
        "hospital_subtype string, zip string, total_beds double, beds_used double",
    )


def stream_full_hospital_alerts(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts about full hospitals, kept right as reports arrive in any order.

    The weekly ratios are the state.  A late report can disprove an alert, so
    the alert table is replaced after each micro-batch.
    """
    weeks = BucketedTable(spark, f"{work_dir}/hospital_weeks", ["hospital_pk"])
    seen = VersionedTable(spark, f"{work_dir}/latest_weeks")
    alerts = VersionedTable(spark, f"{work_dir}/alerts")

    def process(batch: DataFrame, batch_id: int) -> None:
        seen.commit(batch.agg(F.max(F.try_to_date(F.col("collection_week"), "yyyy/MM/dd")).alias("week")), batch_id)
        new = O.hospital_weeks(O.record_usage_ratio(batch))
        highest = lambda df: df.groupBy("hospital_pk", "week").agg(F.max("ratio").alias("ratio"))
        weeks.merge(new, lambda current: new if current is None else highest(current.unionByName(new)), batch_id)
        current = _empty_or(weeks, "hospital_pk string, week date, ratio double")
        alerts.commit(O.full_hospital_alerts(current, seen.read_log()), batch_id)

    _run(read_table_stream(spark, data_dir, "hospital_reports", max_files_per_trigger), work_dir, "alerts", process)
    return _empty_or(alerts, "hospital_pk string, week date, alert string")


# --- both --------------------------------------------------------------------------

def stream_usage_with_outcome(
    spark: SparkSession, data_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Weekly term usage beside weekly bed usage per postal code, while reviews and reports both arrive.

    Both streams feed one query, so that a micro-batch and its progress cover both.
    Its state is one table of sums by code and week: reviews per term (a null term counts
    all of them) and ratios per hospital.  A late row changes the sums of its own week,
    and only the buckets that a micro-batch touches are summed and joined again.
    """
    businesses, terms = L.places(read_table(spark, data_dir, "businesses")), L.prepare_lexicon(read_table(spark, data_dir, "lexicon"))
    sums = BucketedTable(spark, f"{work_dir}/weekly_sums", ["postal_code", "week"])
    joined = BucketedTable(spark, f"{work_dir}/usage_with_outcome", ["postal_code", "week"])
    reviews = L.dated_reviews(read_table_stream(spark, data_dir, "reviews", max_files_per_trigger)).dropDuplicates(["review_id"])
    reports = O.record_usage_ratio(read_table_stream(spark, data_dir, "hospital_reports", max_files_per_trigger)).select(
        "hospital_pk", F.col("zip").alias("postal_code"), F.try_to_date(F.col("collection_week"), "yyyy/MM/dd").alias("week"), "ratio"
    )
    groups = ["postal_code", "week", "term", "hospital_pk"]
    add_up = lambda df: df.groupBy(*groups).agg(F.sum("n").alias("n"), F.sum("ratio").alias("ratio"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        mentions = L.match_terms(batch.where("review_id IS NOT NULL"), terms, carry=("week",), count_reviews=True).join(businesses, "business_id")
        records = batch.where("review_id IS NULL AND week IS NOT NULL AND ratio IS NOT NULL")
        one, none = F.lit(1).cast("long").alias("n"), F.lit(None).cast("string")
        new = mentions.select("postal_code", "week", "term", none.alias("hospital_pk"), one, F.lit(None).cast("double").alias("ratio"))
        new = add_up(new.unionByName(records.select("postal_code", "week", none.alias("term"), "hospital_pk", one, "ratio"))).persist()
        touched = sums.merge(new, lambda current: new if current is None else add_up(current.unionByName(new)), batch_id)
        if touched:
            current = sums.read(before=batch_id + 1, only=touched)
            joined.merge(new, lambda _: _usage_with_outcome(current), batch_id)
        new.unpersist()
        batch.unpersist()

    _run(reviews.unionByName(reports, allowMissingColumns=True), work_dir, "usage_with_outcome", process)
    return _empty_or(
        joined, "postal_code string, week date, term string, n_hits bigint, n_docs bigint, usage double, outcome double"
    ).select("postal_code", "week", "term", "n_hits", "n_docs", "usage", "outcome")


def _usage_with_outcome(sums: DataFrame) -> DataFrame:
    """Term usage and outcome of every code and week that has both, from the sums of one or more buckets."""
    reviews = sums.where("hospital_pk IS NULL")
    n_docs = reviews.where("term IS NULL").select("postal_code", "week", F.col("n").alias("n_docs"))
    hospitals = sums.where("hospital_pk IS NOT NULL")
    outcomes = hospitals.groupBy("postal_code", "week").agg(F.avg(F.col("ratio") / F.col("n")).alias("outcome"))
    hits = reviews.where("term IS NOT NULL").select("postal_code", "week", "term", F.col("n").alias("n_hits"))
    return hits.join(n_docs, ["postal_code", "week"]).join(outcomes, ["postal_code", "week"]).select(
        "postal_code", "week", "term", "n_hits", "n_docs", (F.col("n_hits") / F.col("n_docs")).alias("usage"), "outcome"
    )
