"""The jobs over a data folder against plain Python, one document at a time.

The folder ``odd`` holds nulls, repeated rows and repeated texts.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections import Counter, defaultdict
from hashlib import sha1, sha256
from zlib import crc32

import numpy as np
import pytest
from test_repeated_passages import expected as without_repeats
from tokenizers import Tokenizer

from ratescope.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def ids(texts) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc: [*e.ids, 2] for doc, e in zip(texts, encoded, strict=True)}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_packed_sequences(spark, folder, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, folder).collect():
        assert r.ids_crc32 == crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        assert r.doc_tokens == len(ids[r.doc_id]) and r.length > 0
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    gapless = lambda spans: sum(length for _, length in spans) if all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0 else None
    assert {doc: gapless(sorted(spans)) for doc, spans in pieces.items()} == {doc: len(x) for doc, x in ids.items()}
    sizes = [gapless(sorted(spans)) for spans in sequences.values()]
    assert None not in sizes and max(sizes) <= 4096
    padded = sum(0 if n & (n - 1) == 0 else 4096 - n for n in sizes)
    assert padded <= 0.02 * sum(sizes)


def test_token_length_limits(spark, folder, ids):
    lengths = [len(x) for x in ids.values()]
    got = jobs.token_length_limits(spark, folder).collect()
    assert {r.n_tokens: r.n_documents for r in got} == Counter(lengths)
    for r in got:
        assert r.n_longer == sum(n > r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert r.total_tokens == sum(lengths)


def test_unrepeated_text(spark, folder, texts):
    kept = without_repeats(texts)
    sizes = {doc: (len(WORD.findall(texts[doc])), len(WORD.findall(kept[doc]))) for doc in texts}
    want = {(doc, n, n - left, digest(kept[doc])) for doc, (n, left) in sizes.items()}
    assert set(map(tuple, jobs.unrepeated_text(spark, folder).collect())) == want


def test_document_quality(spark, folder, texts):
    want = {}
    for doc, text in texts.items():
        words = WORD.findall(text)
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        symbols, double = len(re.findall(r"[#*$%&|<>]", text)), lines.total() - len(lines)
        want[doc] = len(words), sum(map(len, words)), symbols, double, repeated, len(words) < 50 or 100 * repeated > 50 * len(words)
    got = jobs.document_quality(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got} == want
    assert len(got) == len(texts) and any(r.kept for r in got) and not any(r.kept and r.base_failed for r in got)


def test_near_duplicate_documents(spark, folder, texts):
    got = {r.doc_id: (r.class_id, r.class_size) for r in jobs.near_duplicate_documents(spark, folder).collect()}
    members = defaultdict(list)
    for doc, (name, _) in got.items():
        members[name].append(doc)
    assert got == {doc: (min(docs), len(docs)) for docs in members.values() for doc in docs} and set(got) == set(texts)
    copies = defaultdict(set)
    for doc, text in texts.items():
        if len(WORD.findall(text)) >= 5:
            copies[text].add(got[doc][0])
    assert {len(classes) for classes in copies.values()} == {1}


def test_equal_shards(spark, folder, texts):
    got = jobs.equal_shards(spark, folder).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(d, len(t.encode()) + 16, crc32(t.encode())) for d, t in texts.items()}
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in shards[i]) for i in range(40)]
    assert len(shards) == 40 and max(sizes) - min(sizes) <= 2.1 * max(r.size for r in got)
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())


def test_benchmark_contamination(spark, folder, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows[tuple(own[i : i + 10])].add(str(item.item_id))
    want = set()
    for doc, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        want.add((doc, len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)))
    assert set(map(tuple, jobs.benchmark_contamination(spark, folder).collect())) == want
    assert any(row[-1] for row in want)


def test_document_secrets(spark, folder, texts):
    either = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join(map(either, ("password", "passwd", "secret", "token"))) + f"|{either('api')}_?{either('key')}"
    kinds = {
        "assign": (re.compile(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    }
    got = {r.doc_id: r for r in jobs.document_secrets(spark, folder).collect()}
    assert set(got) == set(texts)
    for doc, text in texts.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (rule, holds)) in enumerate(kinds.items()) for m in rule.finditer(text) if holds(m)]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        count = Counter(kind for _, _, kind, _ in spans)
        row = got[doc]
        assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (*(count[k] for k in kinds), digest(",".join(listed)))
        assert [s for s in row.spans.split(",") if s.split(":")[0] in kinds] == listed
    assert sum(r.n_assign for r in got.values()) and sum(r.n_hex for r in got.values())


def test_archived_captures(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    newest = {payload: page for page, payload in sorted(pages.items())}
    want = set()
    for page, payload in pages.items():
        first = newest[payload]
        kind = ("response", None) if first == page else ("revisit", first)
        want.add((page, len(payload), b32encode(sha1(payload).digest()).decode(), *kind))
    assert set(map(tuple, jobs.archived_captures(spark, folder).collect())) == want


def test_text_languages(spark, folder, texts):
    """Every text gets a language, mostly the declared one."""
    got = jobs.text_languages(spark, folder).collect()
    docs = [r for r in got if r.doc_id is not None]
    assert {r.doc_id for r in docs} == set(texts) and len(docs) == len(texts)
    assert len(got) - len(docs) == spark.read.parquet(f"{folder}/pages.parquet").count()
    declared = [r for r in docs if r.declared and len(WORD.findall(texts[r.doc_id])) >= 20]
    assert sum(r.lang == r.declared for r in declared) > 0.95 * len(declared)
