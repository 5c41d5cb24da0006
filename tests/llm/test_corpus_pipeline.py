import corpus_pipeline
from pyspark.sql import functions as F
from texts import ODD_TEXTS, prose, table


def test_stages_on_planted_cases(spark, scratch_dir):
    question = prose(77, 30)
    texts = [
        *(prose(i, 120) for i in range(20)),
        prose(3, 120),  # a copy
        prose(4, 119) + " changed",
        prose(30, 80) + " " + question,
        prose(31, 80) + " password: hunter2hunter2",  # made up
        "too short",
        *ODD_TEXTS,
    ]
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = table(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    want = set(range(20)) | {22, 23, 33}
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch_dir)
        out.write.parquet(f"{scratch_dir}/{i}")
        if i < 4:
            assert out.columns == docs.columns
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if i == 3:
            rows = {r.doc_id: r for r in docs.collect()}
    assert kept == [want | {20, 21}, want, want - {22}, want - {22}, want - {22}]
    assert rows[23].text.endswith("[secret]") and rows[23].n_chars == len(rows[23].text)
    assert all(rows[i].text == texts[i] for i in range(20))


def test_keys_are_masked_though_their_first_line_is_repeated(spark, scratch_dir):
    keys = [f"{i:02}aZ" * 16 for i in range(30)]  # made up
    texts = [f"{prose(i, 120)}\n-----BEGIN PRIVATE KEY-----\n{k}\n-----END PRIVATE KEY-----\nend" for i, k in enumerate(keys)]
    docs = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    clean = corpus_pipeline.quality_rules(spark, docs, scratch_dir)
    left = [r.text for r in corpus_pipeline.without_secrets(spark, clean, scratch_dir).collect()]
    assert len(left) == 30 and not any("aZ" in t for t in left)


def test_run_on_an_empty_table(spark, scratch_dir):
    table(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
