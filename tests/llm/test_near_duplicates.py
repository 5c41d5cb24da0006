import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from texts import ODD_TEXTS, prose, table

from ratescope.llm.components import connect
from ratescope.llm.near_duplicates import dart_signatures, near_duplicate_classes, one_of_each, shingles


def similarity(a: str, b: str) -> float:
    """Weighted Jaccard similarity of five-word shingles."""
    x, y = (Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a.split(), b.split()))
    return (x & y).total() / (x | y).total()


def edited(text: str, seed: int, edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}".replace(".", "")
    return " ".join(words)


def test_signatures_estimate_similarity():
    base = prose(1, 400).replace("\n", " ")
    texts = [base, *(edited(base, i, 3 * i) for i in range(1, 12)), base + " " + base]
    _, elements, doc = shingles(pa.array(texts))
    signed = dart_signatures(elements, doc, len(texts), 1024)
    for i, t in enumerate(texts):
        assert abs((signed[0] == signed[i]).mean() - similarity(base, t)) < 0.07


def test_classes_are_what_links_of_all_pairs_connect(spark):
    docs = [edited(prose(g, 150), 50 * g + i, i % 9) for g in range(12) for i in range(14)]
    docs += [prose(900 + i, 100) for i in range(30)]
    root = list(range(len(docs)))

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for i in range(len(docs)):
        for j in range(i):
            if similarity(docs[i], docs[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.class_id, r.class_size) for r in near_duplicate_classes(df).collect()}
    sizes = Counter(map(find, range(len(docs))))
    assert got == {i: (find(i), sizes[find(i)]) for i in range(len(docs))}


def test_large_groups_without_an_original_stay_whole(spark):
    base = prose(5, 400).replace("\n", " ")
    docs = [edited(base, i, 5 + i % 4).replace("-", "") for i in range(400)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, docs)]
    root = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if root[i] != root[j] and both >= 0.8 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()} == dict(enumerate(root))


def test_one_document_of_each_class_stays(spark):
    df = table(spark, [prose(1, 90), *ODD_TEXTS, "", prose(1, 90)])
    rows = near_duplicate_classes(df).collect()
    classes = defaultdict(list)
    for r in rows:
        classes[r.class_id].append(r.doc_id)
    assert len(rows) == df.count() and classes[0] == [0, 11, 11] or sorted(classes[0]) == [0, 11, 11]
    assert sorted(classes[2]) == [2, 10]  # two empty texts
    stay = one_of_each(df)
    assert stay.columns == df.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in stay.collect()) == [(False, i) for i in range(10)] + [(True, 0)]
    repeated = df.union(df)
    assert one_of_each(repeated).count() == 11
    assert one_of_each(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark, scratch_dir):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 301), (301, 300)]
    got = connect(spark.createDataFrame(links, "a long, b long"), scratch_dir + "/graph").collect()
    want = {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)} | {301: 300}
    assert {r.node: r.root for r in got} == want and len(got) == len(want)
    assert np.all([r.node > r.root for r in got])
