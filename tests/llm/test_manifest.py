from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import ODD_TEXTS, prose, table

from ratescope.llm import jobs, manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return digest(*texts)


def with_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes, and for each node what stands left and right of it on every level."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                sides = "".join(nodes[run.start : i]), "".join(nodes[i + 1 : run.stop])
                for j in below[i]:
                    proofs[j].append(sides)
        below = [[j for i in run for j in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain(rows: list[tuple], claims: dict[tuple, str]) -> list[tuple]:
    """All proofs, one row at a time.  Rows are (doc_id, source, leaf)."""
    null_first = lambda v: (v is not None, v if v is not None else 0)
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [sorted((r for r in rows if r[1] == s), key=lambda r: (null_first(r[0]), r[2])) for s in sources]
    built = [with_proofs([r[2] for r in tree]) for tree in trees]
    root, upper = with_proofs([subroot for subroot, _ in built])
    out = []
    for tree, (subroot, proofs), above in zip(trees, built, upper, strict=True):
        for row, proof in zip(tree, proofs, strict=True):
            folded = claims.get(row, row[2])
            for left, right in proof + above:
                folded = digest(left, folded, right)
            out.append((row[0], row[2], subroot, root, digest(*(x for sides in proof + above for x in sides)), folded))
    return out


@pytest.mark.parametrize("part_bits", [3, 6, 12])
def test_proofs_equal_those_made_row_by_row(spark, monkeypatch, part_bits):
    """Sources of 1 to 600 rows, among them sizes just below and above whole runs, in parts that cut through runs."""
    monkeypatch.setattr(manifest, "PART_BITS", part_bits)
    sizes = {None: 3, "": 1, "a": 600, "B": 16, "é": 17, "z": 257, **{f"s{i}": 1 + i % 3 for i in range(20)}}
    docs = [(i * 7 % 1009, s) for s, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame([(i, s, f"text {i} {s}") for i, s in docs], "doc_id long, source string, text string").repartition(5)
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    changed = F.when(F.col("doc_id") % 4 == 0, F.sha2("text", 256))
    got = manifest.prove_rows(manifest.build_manifest(df, manifest.row_digest(*columns), changed))
    rows = [(i, s, leaf(i, s, f"text {i} {s}")) for i, s in docs]
    claims = {r: digest(f"text {r[0]} {r[1]}") for r in rows if r[0] % 4 == 0}
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows, claims))


def test_parts_fetch_no_node_that_they_can_derive():
    """Leaves 0 to 39 of 300: runs 0 and 1 are whole, so only leaves 40 to 47 and nodes above are missing."""
    n = 40
    part = pa.table({"part": [5] * n, "tree": [2] * n, "place": np.arange(n), "size": [300] * n, "trees": [4] * n})
    got = [tuple(r.values())[1:] for r in manifest.missing_nodes(part).to_pylist()]
    wanted = [(2, 0, i) for i in range(40, 48)] + [(2, 1, i) for i in range(3, 16)] + [(2, 2, 1)] + [(-1, 0, i) for i in (0, 1, 3)]
    assert sorted(got) == sorted(wanted)


def test_odd_rows(spark):
    df = table(spark, [*ODD_TEXTS, prose(1, 50)]).withColumn("leaf", F.lit("x")).withColumn("place", F.lit("x"))
    built = manifest.build_manifest(df, manifest.row_digest(F.col("doc_id"), F.col("text")))
    got = manifest.prove_rows(built).collect()
    assert len(got) == df.count() and all(r.root == r.folded_root for r in got)
    assert len({r.root for r in got}) == 1
    assert manifest.prove_rows(manifest.build_manifest(df.limit(0), F.sha2("text", 256))).count() == 0
    one = manifest.prove_rows(manifest.build_manifest(df.limit(1), F.sha2("text", 256))).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest()


def test_job_over_a_data_folder(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = [(r.doc_id, r.source, leaf(*r)) for r in docs]
    claims = {
        row: leaf(*r[:4], r.text and r.text.translate(lower)) for row, r in zip(rows, docs, strict=True) if crc32(str(r.doc_id).encode()) % 5 == 0
    }
    want = sorted((*r, r[3] == r[5]) for r in plain(rows, claims))
    got = jobs.dataset_manifest(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == want
    assert {r[-1] for r in want} == {True, False}
