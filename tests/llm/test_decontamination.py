import re

import pytest
from texts import ODD_TEXTS, prose, table

from ratescope.llm.decontamination import contamination, find_benchmark_text, remove_documents, remove_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hit, found = words(text), set(), set()
    for item, question in items:
        q = words(question)
        for i in range(max(1, len(q) - 9)):
            window = q[i : i + 10]
            for j in range(len(own) - len(window) + 1) if window else ():
                if own[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


ITEMS = [(1, prose(1, 25)), (2, "Short  question?"), (10, prose(3, 10)), (11, prose(3, 10)), (4, None), (5, "..."), (6, prose(6, 12) + " É")]
TEXTS = [
    *ODD_TEXTS,
    prose(50, 40) + " " + prose(1, 25).upper() + "! " + prose(51, 40),
    "short, QUESTION",
    " - ".join(prose(1, 25).split()[4:13]),  # nine words are no window
    prose(3, 10) + "." + prose(3, 10) + " short question",
    prose(6, 12) + "\né",
    prose(6, 12) + "\nÉ",
]


@pytest.mark.parametrize("words_in_memory", [10**6, 60])
def test_hits_equal_a_plain_search(spark, words_in_memory):
    """A benchmark of over 60 words is joined instead of held in memory."""
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    df = table(spark, TEXTS)
    found = find_benchmark_text(df, benchmark, words_in_memory=words_in_memory)
    rows = found.select("doc_id", *(c.alias(k) for k, c in contamination().items())).collect()
    assert len(rows) == df.count()
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_words, r.n_hit, r["items"]) == expected(TEXTS[r.doc_id], ITEMS)


def test_documents_or_passages_are_removed(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    df = table(spark, TEXTS)
    clean = {i for i, t in enumerate(TEXTS) if not expected(t, ITEMS)[1]} | {None}
    kept = remove_documents(df, benchmark)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == clean
    cut = {r.doc_id: r.text for r in remove_passages(df, benchmark).collect()}
    assert all(cut[i] == t for i, t in enumerate(TEXTS) if i in clean)
    start, end = (words(prose(s, 40)) for s in (50, 51))
    assert words(cut[len(ODD_TEXTS)]) == start + end
    for options in ({}, {"words_in_memory": 10}):
        both = [remove(df, benchmark, **options).orderBy("doc_id", "shard").collect() for remove in (remove_documents, remove_passages)]
        assert both == [kept.orderBy("doc_id", "shard").collect(), remove_passages(df, benchmark).orderBy("doc_id", "shard").collect()]
    assert remove_documents(df, benchmark.limit(0)).count() == df.count()
    assert remove_documents(df.limit(0), benchmark).count() == 0


def test_short_items_only_remove_documents_that_they_make_up(spark):
    items = spark.createDataFrame([(1, "amber"), (2, "one two three four five six seven eight nine ten")], "item_id long, text string")
    texts = ["all of the amber is here", "Amber!", "so one two three four five six seven eight nine ten it is " + "x y z " * 9, "none"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in remove_documents(docs, items).collect()) == [0, 3]
