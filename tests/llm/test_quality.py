import re
from collections import Counter

from texts import ODD_TEXTS, prose, table

from ratescope.llm.quality import MEASURES, clean_documents, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOTICE = "All rights reserved, page 17 of the harbour gazette"


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_measures_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, "a b c a b c", "x\nx \nx\n\n \nx", "\n".join([prose(4, 30)] * 3), *(prose(i, 20 * i) for i in range(20))]
    df = table(spark, texts)
    rows = judge_documents(df).collect()
    assert len(rows) == df.count()
    for r in rows:
        if r.doc_id is not None:
            want = measures(texts[r.doc_id])
            assert tuple(r[m] for m in MEASURES) == want
            assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
            assert r.kept == (not r.base_failed)
    assert judge_documents(df.limit(0)).count() == 0


def site() -> list[tuple]:
    """A made-up host whose pages share a notice; pages 0 to 29 hold little else, page 99 is on another host."""
    notice = [f"{NOTICE.replace('17', str(i))}\n{'Contact the desk for reprints and corrections ' * 1}" for i in range(100)]
    rows = [(i, f"{notice[i]}\n{prose(i, 80)}", "gazette") for i in range(30, 99)]
    rows += [(i, "\n".join([prose(500, 45).replace("\n", " "), f"{NOTICE} {i}", f"only page{i}"]), "gazette") for i in range(30)]
    return [*rows, (99, f"{notice[99]}\n{prose(99, 80)}", "elsewhere"), (100, None, "gazette"), (101, prose(101, 90), None)]


def test_boilerplate_goes_and_depleted_pages_are_rejected(spark):
    df = spark.createDataFrame(site(), "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in judge_documents(df).collect()}
    assert sum(judged[i].kept for i in range(30)) == 1  # one copy keeps the shared lines
    assert all(judged[i].kept for i in range(30, 100)) and judged[101].kept and not judged[100].kept
    assert judged[99].removed_words is None
    cleaned = {r.doc_id: r.text for r in clean_documents(df).collect()}
    assert set(cleaned) == {i for i, r in judged.items() if r.kept}
    texts = {i: t for i, t, _ in site()}
    assert cleaned[99] == texts[99] and cleaned[101] == texts[101]
    assert sum("rights reserved" in cleaned[i] for i in range(30, 99)) <= 1
    assert sum(cleaned[i] == texts[i].split("\n", 2)[2] for i in range(30, 99)) >= 67


def test_cleaning_keeps_odd_rows_and_columns(spark):
    df = table(spark, [prose(1, 90), *ODD_TEXTS, prose(2, 90)])
    cleaned = clean_documents(df)
    assert cleaned.columns == df.columns
    assert sorted(r.doc_id for r in cleaned.collect()) == [0, 9, 10, 10]
    assert clean_documents(df.limit(0)).count() == 0


def test_cleaning_does_not_shuffle_texts(spark):
    rows = [*site(), *((i, "too short", f"host{i}") for i in range(1000, 4000))]  # made up
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16000")  # holds a host's list, but not a row for each rejected document
    try:
        cleaned = clean_documents(df)
        assert cleaned.count() > 60
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
