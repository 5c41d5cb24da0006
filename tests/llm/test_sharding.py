from pyspark.sql import functions as F
from texts import ODD_TEXTS, prose, table

from ratescope.llm.sharding import find_splitters, grouping_key, shard_by_bytes


def deal(df, shards):
    return shard_by_bytes(df, grouping_key(F.col("text"), F.col("doc_id")), F.octet_length("text") + 16, shards)


def test_shards_are_of_equal_size_with_one_very_frequent_text(spark):
    rows = [(i, "copy " * 30 if i % 3 == 0 else prose(i, i % 90)) for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    dealt = deal(df, 7).collect()
    assert len(dealt) == 6000 and {r.doc_id for r in dealt} == set(range(6000))
    sizes = [sum(len(r.text.encode()) + 16 for r in dealt if r.shard == s) for s in range(7)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 7
    for s in range(7):
        assert sorted(r.slot for r in dealt if r.shard == s) == list(range(sum(r.shard == s for r in dealt)))
    spread = {r.text: set() for r in dealt}
    for r in dealt:
        spread[r.text].add(r.shard)
    assert sum(len(x) > 1 for x in spread.values()) <= 6


def test_odd_rows(spark):
    df = table(spark, [*ODD_TEXTS, prose(1, 60)])
    dealt = deal(df, 3)
    rows = dealt.collect()
    assert len(rows) == df.count() and {r.shard for r in rows} <= {0, 1, 2}
    assert dealt.columns == [c for c in df.columns if c != "shard"] + ["shard", "slot"]
    assert deal(df.limit(0), 3).count() == 0


def test_boundaries_between_few_keys(spark):
    sizes = spark.createDataFrame([(5, 10), (5, 10), (9, 20), (1 << 62, 20)], "key long, size long")
    assert [k <= 9 for k in find_splitters(sizes, 3)] == [True, False]
    below = [sum(s for k, s in [(5, 20), (9, 20), (1 << 62, 20)] if k < x) for x in find_splitters(sizes, 3)]
    assert below == [20, 40]
