import os
from collections import Counter, defaultdict

import pytest
from texts import ODD_TEXTS, prose, table
from tokenizers import Tokenizer

from ratescope.llm.packing import pack_documents
from ratescope.llm.token_counts import context_limits, length_histogram, length_quantiles, tokens_within
from ratescope.llm.tokens import WordIds, encoder

#: Made-up texts with contractions, accents, combining marks, special tokens and odd spaces.
TEXTS = [
    *ODD_TEXTS,
    "It's the CAFÉ, they'll say; we'd've",
    "é ́x a b c \x1c! İstanbul ΣΑΣ ſ",
    "x<|endoftext|>y <|startoftext|> <|endoftext|>.",
    "don't,\tstop\r\n\n1234 a1b2 ...,,, ½ ²",
    *(prose(i, 30 * i) for i in range(60)),
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(path: str) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path)
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    return [b"".join(i.to_bytes(4, "little") for i in x) for x in ids]


def test_cached_words_give_the_ids_of_whole_texts(path):
    encode = encoder(path)
    assert [encode(t) for t in TEXTS] == ids_of(path)


@pytest.mark.parametrize("open_windows", [1, 16])
def test_packing_is_exact_and_dense(spark, path, open_windows):
    df = table(spark, TEXTS).repartition(3)
    pieces = pack_documents(df, path, 2, length=256, open_windows=open_windows).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, ids in enumerate(ids_of(path)[:-1]):
        own = sorted(documents[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids + b"\2\0\0\0"
        assert [p.start for p in own] == [sum(p.length for p in own[:j]) for j in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids) // 4 + 1}
    assert sum(p.length for p in documents[len(TEXTS) - 1]) == 2 * documents[len(TEXTS) - 1][0].doc_tokens  # a repeated row
    lengths = []
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:j]) for j in range(len(own))]
        lengths.append(sum(p.length for p in own))
    assert all(n & (n - 1) == 0 for n in lengths) and max(lengths) == 256
    assert sum(n < 256 for n in lengths) <= 3 * 8
    assert pack_documents(df.limit(0), path, 2).count() == 0


def test_most_documents_stay_whole(spark, path):
    df = spark.createDataFrame([(i, prose(i, 20 + i % 50)) for i in range(2000)], "doc_id long, text string").coalesce(1)
    pieces = Counter(p.doc_id for p in pack_documents(df, path, 2, length=1024).select("doc_id").collect())
    assert sum(n == 1 for n in pieces.values()) > 0.85 * 2000


def test_histogram_answers_for_every_limit(spark, path):
    lengths = [len(x) // 4 + 1 for x in ids_of(path)]
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    histogram = length_histogram(df, path)
    rows = context_limits(histogram).collect()
    assert {r.n_tokens: r.n_documents for r in rows} == Counter(lengths)
    for r in rows:
        longer = [n for n in lengths if n > r.n_tokens]
        assert (r.n_longer, r.tokens_longer, r.total_tokens) == (len(longer), sum(longer), sum(lengths))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.share_within == pytest.approx(1 - len(longer) / len(lengths))
    within = tokens_within(histogram, [1, 100, 5000]).first()
    assert list(within) == [sum(min(n, limit) for n in lengths) for limit in (1, 100, 5000)]
    assert length_quantiles(context_limits(histogram), [0.5, 1.0]).first() == (sorted(lengths)[(len(lengths) + 1) // 2 - 1], max(lengths))
    assert context_limits(length_histogram(df.limit(0), path)).count() == 0


def test_word_cache_is_small_and_changes_no_ids(path):
    words = WordIds(path)
    assert words.most <= 100_000
    few = WordIds(path, most=10)
    for text in TEXTS:
        for part in (text or "").split(" "):
            assert few[part] == words[part] and len(few) <= 11
