import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F
from texts import ODD_TEXTS, prose, table

from ratescope.llm import jobs
from ratescope.llm.repeated_lines import remove_repeated_lines, without_lines


def plain(rows: list[tuple[int | None, str | None]], documents: int = 2) -> dict[tuple, tuple]:
    """The result by loops over all lines."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add((i is None, i or 0))
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        gone = [len(key(x)) >= 10 and len(holders[key(x)]) >= documents and min(holders[key(x)]) != (i is None, i or 0) for x in lines]
        kept = "\n".join(x for x, g in zip(lines, gone, strict=True) if not g)
        out[i, t] = (t if t is None else kept, len(lines), sum(gone))
    return out


def check(df, documents: int = 2) -> None:
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    want = plain(rows, documents)
    joined = remove_repeated_lines(df.withColumn("before", F.col("text")), documents)
    got = [((r.doc_id, r.before), (r.text, r.n_lines, r.n_dropped)) for r in joined.collect()]
    assert len(got) == len(rows) and all(want[k] == v for k, v in got)


def test_lines_of_several_documents_stay_in_the_first(spark):
    texts = [
        "All rights reserved.\nOne more line here\n\n",
        " ALL rights reserved.\t\nall rights reserved.\nsomething else entirely",
        "short\nÉCOLE supérieure\nall rights reserved.",
        "short\nÉcole supérieure\r\nécole SUPÉRIEURE\nThe only line that stays",
        "\n\n",
        "All rights reserved.",
    ]
    df = table(spark, texts)
    check(df)
    check(df, documents=4)
    first = remove_repeated_lines(df).where("doc_id = 1").first()
    assert (first.text, first.n_lines, first.n_dropped) == ("something else entirely", 3, 2)


def test_odd_rows_and_clashing_columns(spark):
    notice = "This notice is found in every text"
    df = table(spark, [*ODD_TEXTS, *(f"{prose(i, 30)}\n{notice}\n{prose(i % 3, 12)}" for i in range(60))])
    df = df.withColumn("gone", F.lit("x")).withColumn("a", F.lit(1)).withColumn("n_lines", F.lit("x"))
    check(df)
    kept = remove_repeated_lines(df)
    assert kept.columns == [c for c in df.columns if c != "n_lines"] + ["n_lines", "n_dropped"]
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_any_choice_of_lines_can_go(spark):
    text = "a\n\nb\nc\n"
    rows = [(text, [i for i in range(5) if bits >> i & 1]) for bits in range(1, 32)]
    got = spark.createDataFrame(rows, "text string, gone array<int>").select("gone", without_lines(F.col("text"), F.col("gone")).alias("kept"))
    for r in got.collect():
        assert r.kept == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in r.gone)


def test_job_over_a_data_folder(spark, data_root):
    folder = f"{data_root}/odd"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = plain(rows)
    want = [(i, n, gone, sha256((text or "").encode()).hexdigest()) for (i, _), (text, n, gone) in ((k, found[k]) for k in rows)]
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.text_without_repeated_lines(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
