import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratescope.llm.web_archive import assemble_captures, plan_captures, read_records, write_archives

#: Payloads that end in, begin with and hold the marks that separate records.
PAYLOADS = ["<p>é</p>", "", None, "a\r\n", "a\r\n\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "\n\r\r\n", "x" * 300_000, "<p>é</p>", "\r", "a\r\n", "<p>é</p>"]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(i, f"http://h.example/{i} x?y#z", p, 7) for i, p in enumerate(PAYLOADS)], "page_id long, url string, html string, size int")
    write_archives(plan_captures(pages.repartition(3)), f"{scratch_dir}/warc")
    files = list(Path(scratch_dir, "warc").glob("*.gz"))
    assert files and all(gzip.open(f).read().startswith(b"WARC/1.1\r\nWARC-Type: ") for f in files)
    records = read_records(spark, f"{scratch_dir}/warc")
    captures = assemble_captures(records).collect()
    assert len(captures) == len(PAYLOADS) and records.count() == 3 * len(PAYLOADS)
    contents = [(p or "").encode() for p in PAYLOADS]
    for c in captures:
        i = int(c.capture_id.split(":")[2])
        assert c.metadata.body == f"page-id: {i}\r\n".encode()
        assert c.request.head.startswith(f"GET /{i}%20x?y HTTP/1.1\r\nHost: h.example")
        keeper = max(j for j, p in enumerate(contents) if p == contents[i])
        assert c.response.type == ("response" if keeper == i else "revisit")
        assert c.response.refers_to == (None if keeper == i else f"urn:capture:{keeper}:response")
        assert c.response.body == (contents[i] if keeper == i else b"")
        assert c.response.http_length == len(contents[i])
        assert c.response.digest == base64.b32encode(hashlib.sha1(contents[i]).digest()).decode()


def test_small_payloads_can_be_left_alone_and_parts_may_lack(spark, scratch_dir):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, "u", "abcd"), (4, "u", "abcd"), (None, "u", "ef")], "page_id long, url string, html string")
    planned = {r.page_id: r.refers_to for r in plan_captures(pages, least_bytes=3).collect()}
    assert planned == {1: None, 2: None, 3: 4, 4: None, None: None}
    write_archives(plan_captures(pages), f"{scratch_dir}/warc")
    records = read_records(spark, f"{scratch_dir}/warc")
    captures = assemble_captures(records.where(F.col("type") != "request"))
    assert captures.where("request is null AND response is not null AND metadata is not null").count() == 5
    write_archives(plan_captures(pages.limit(0)), f"{scratch_dir}/none")
    assert read_records(spark, f"{scratch_dir}/none").count() == 0


def test_a_cut_archive_is_an_error(spark, scratch_dir):
    Path(scratch_dir, "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nabc"))
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, scratch_dir).count()


def test_a_cut_archive_takes_no_records_of_the_next_file(spark, scratch_dir):
    """All files go to one task, where a record that lacks its end could go on in the next file."""
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    for i in range(20):
        whole = record * 2 if i != 7 else record + b"WARC/1.1\r\nContent-Length: 60\r\n\r\nabc"
        Path(scratch_dir, f"{i:02}.warc.gz").write_bytes(gzip.compress(whole))
    with pytest.raises(Exception, match="ends within a record"):
        read_records(spark, scratch_dir).coalesce(1).collect()
