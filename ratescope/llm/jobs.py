"""The training-text jobs over the tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads
``documents``, ``benchmark`` or ``pages`` whole.  Jobs that need a tokenizer
take its folder from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratescope.llm import clusters, decontamination, languages, manifest, near_duplicates, packing, quality, repeated_lines, repeated_passages, secrets, sharding, token_counts, web_archive
from ratescope.llm.repeated_lines import ascii_lower
from ratescope.workspace import materialize, run_folder

#: Rows in an Arrow batch.  Texts can be very long, and the arrays of a batch's words take
#: many times the room of its texts in every Python worker.
BATCH_ROWS = 250
END_ID = 2


def limit_batches(spark: SparkSession) -> None:
    """Have the session send texts to Python in batches that leave room for the arrays made from them."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: where each piece lies, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs earlier in passages of 20 words, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page and every document.

    Documents declare theirs in ``lang``, and their ``source`` is their host.
    """
    docs = table(spark, data_dir, "documents")
    model = languages.fit_text_model(docs)
    pages = languages.page_evidence(table(spark, data_dir, "pages"))
    none = F.lit(None).cast("long")
    texts = pages.select(none.alias("doc_id"), "page_id", "text", "declared", "host").unionByName(
        docs.select("doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    )
    return languages.identify_languages(texts, model, ["doc_id", "page_id"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, named by its smallest id."""
    classes = near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    judged = quality.judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", F.coalesce("removed_words", F.lit(0)).alias("removed_words"))


def token_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document length in tokens: documents and tokens that lie within that context limit."""
    histogram = token_counts.length_histogram(table(spark, data_dir, "documents"), tokenizer_file())
    return token_counts.context_limits(materialize(histogram, run_folder(spark, "token_lengths")))


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal size; equal texts stay together as far as sizes allow."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.grouping_key(F.col("text"), F.col("doc_id")).alias("key"),
    )
    dealt = sharding.shard_by_bytes(docs, F.col("key"), F.col("size"), 40, ties=[F.col("doc_id")])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and in which items."""
    found = decontamination.find_benchmark_text(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    sums = decontamination.contamination()
    return found.select(
        "doc_id",
        sums["n_words"].alias("n_words"),
        sums["n_hit"].alias("n_hit"),
        F.size(sums["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(sums["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (sums["n_hit"] > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document, by kind and place."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives, read back and assembled: what each capture's record holds."""
    folder = run_folder(spark, "web_archives")
    web_archive.write_archives(web_archive.plan_captures(table(spark, data_dir, "pages")), f"{folder}/warc")
    records = web_archive.read_records(spark, f"{folder}/warc")
    stored = F.col("type") == "response"
    payload = records.select(
        "type", "record_id", "concurrent_to", "refers_to",
        F.when(F.col("type") == "metadata", F.regexp_extract(F.col("body").cast("string"), r"page-id: (-?\d+)", 1).cast("long")).alias("page_id"),
        F.when(stored, F.octet_length("body")).otherwise(F.col("http_length")).cast("long").alias("size"),
        F.when(stored, web_archive.base32_sha1(F.col("body"))).otherwise(F.col("digest")).alias("digest"),
    )
    captures = web_archive.assemble_captures(payload)
    return captures.select(
        F.col("metadata.page_id").alias("page_id"),
        F.col("response.size").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", rf"^{web_archive.RECORD}(-?\d+):", 1).try_cast("long").alias("refers_to"),
    )


def text_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier one has them, and a digest of the rest."""
    kept = repeated_lines.remove_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, held against a copy in which some texts have lost their capitals.

    The copy shows that the manifest finds changed rows: it differs where 5 divides
    the checksum of the id and the text has a capital from A to Z.
    """
    docs = table(spark, data_dir, "documents")
    digest = lambda text: manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    claimed = F.when(changed, digest(ascii_lower(F.col("text"))))
    proved = manifest.prove_rows(manifest.build_manifest(docs, digest(F.col("text")), claimed))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, with the squared distances that remain and a digest of each centroid."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    assigned, centroids = clusters.cluster_vectors(vectors, clusters=40, rounds=5, components=64)
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256")
    found = inertia.join(centroids.select("cluster", digest), "cluster")  # one row for each cluster
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
