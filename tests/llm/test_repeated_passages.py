import random
import re

import numpy as np
import pytest
from texts import ODD_TEXTS, prose, table

from ratescope.llm import repeated_passages
from ratescope.llm.fm_index import FmIndex
from ratescope.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs: dict[int, str | None], window: int = 20) -> dict[int, str]:
    """Every window in order of id and place; later ones with known words go."""
    seen, out = set(), {}
    for doc in sorted(docs):
        words = WORD.findall(docs[doc] or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def collection() -> dict[int, str | None]:
    """Documents that share passages with each other and with themselves, copied at random."""
    rng = random.Random(7)
    passages = [prose(100 + i, rng.randint(15, 70)) for i in range(12)]
    docs = {i: " ".join(rng.choice([prose(1000 * i + j, rng.randint(1, 40)), rng.choice(passages)]) for j in range(rng.randint(1, 9))) for i in range(150)}
    return docs | {200 + i: t for i, t in enumerate(ODD_TEXTS)} | {300: "a b " * 40, 301: "b a " * 30, 302: docs[3], 303: docs[3]}


@pytest.mark.parametrize("common, most, shard_words", [(50, 100_000, 1_000_000), (1, 100_000, 500), (1, 10, 500)])
def test_removes_what_a_plain_scan_removes(spark, monkeypatch, common, most, shard_words):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    monkeypatch.setattr(repeated_passages, "MOST_COMMON", most)
    monkeypatch.setattr(repeated_passages, "SAMPLE", 64 if common > 1 else 1)
    docs = collection()
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(df, shard_words=shard_words).collect()}
    want = expected(docs)
    assert {d: r.text for d, r in got.items()} == want
    for d, r in got.items():
        assert r.n_words == len(WORD.findall(docs[d] or ""))
        assert r.n_removed == r.n_words - len(WORD.findall(want[d]))
    assert sum(r.n_removed for r in got.values()) > 1000


def test_odd_rows(spark):
    df = table(spark, [prose(1, 60), *ODD_TEXTS, prose(1, 60)])
    rows = remove_repeated_passages(df).orderBy("doc_id").collect()
    assert len(rows) == df.count()
    assert rows[0].doc_id is None and rows[0].text == "no id here"
    # The repeated last row is one document with itself, and a copy of the first.
    assert [r.text for r in rows if r.doc_id == len(ODD_TEXTS) + 1] == ["", ""]
    assert set(df.columns) | {"n_words", "n_removed"} == set(rows[0].asDict())
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_index_finds_repeats_and_their_first_place():
    rng = np.random.default_rng(3)
    sequence = rng.integers(1, 4, 400)
    sequence[-1] = 0
    index = FmIndex(sequence, 6)
    at = np.arange(390)
    found, low, high = index.repeats(sequence, at, 6)
    first = dict(zip(found.tolist(), index.first_places(low, high).tolist(), strict=True))
    places: dict[tuple, list[int]] = {}
    for i in range(394):
        places.setdefault(tuple(sequence[i : i + 6]), []).append(i)
    assert first == {i: p[0] for p in places.values() if len(p) > 1 for i in p if i < 390}
