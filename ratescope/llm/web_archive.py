"""Web archives (WARC): writing captures, and putting their records together again.

A capture is three records: the request, the response (or a revisit, if an
equal payload is stored elsewhere) and metadata.  Records are text that ends
in two empty lines, which is just what Spark's text files look like with that
line separator, so archives are written and read by Spark on any file system,
and no file is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "\r\n\r\n"
RECORD = "urn:capture:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as payload digests are written: four digits for every five hexadecimal ones."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_captures(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> DataFrame:
    """Decide which payloads are stored and which captures revisit them.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest ``page_id`` keeps its payload; ``refers_to`` of the others is its
    id.  A null html is an empty payload, a null url an empty one.  Captures are
    named by ``page_id``: rows that share one, or lack one, become one capture
    when the archives are read again.
    """
    payload = F.coalesce(html, F.lit("")).cast("binary")
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.coalesce(url, F.lit("")).alias("url"), F.coalesce(html, F.lit("")).alias("html"),
        F.octet_length(payload).alias("size"), base32_sha1(payload).alias("digest"),
    )
    shared = rows.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1")
    revisits = (F.col("size") >= least_bytes) & (F.col("page_id") < F.col("keeper"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "html", "size", "digest", F.when(revisits, F.col("keeper")).alias("refers_to"))


def _record(kind: Column | str, record_id: Column, block: Column, mime: str, *more: Column) -> Column:
    """One record without its closing empty lines; header lines that are null are left out."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    return F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", kind if isinstance(kind, Column) else F.lit(kind)),
        line("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))),
        *more,
        F.lit(f"Content-Type: {mime}"),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.concat(F.lit("\r\n"), block),
    )


def write_archives(captures: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the captures of :func:`plan_captures` as gzipped archives to the new folder ``path``."""
    name = lambda part, of="page_id": F.concat(F.lit(RECORD), F.coalesce(F.col(of).cast("string"), F.lit("null")), F.lit(f":{part}"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    address = F.regexp_replace("url", r"\s", "%20")
    target, day = header("WARC-Target-URI", address), F.lit(f"WARC-Date: {date}")
    with_response = header("WARC-Concurrent-To", F.concat(F.lit("<"), name("response"), F.lit(">")))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(END))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), name("response"), F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
        "application/http;msgtype=response", target, day, header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<"), name("response", "refers_to"), F.lit(">")))),
    )
    host = F.regexp_extract(address, "^[a-z]+://([^/?#]*)", 1)
    asked = F.concat(F.lit("GET "), F.coalesce(F.nullif(F.regexp_replace(address, "^[a-z]+://[^/?#]*|#.*$", ""), F.lit("")), F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))
    request = _record("request", name("request"), asked, "application/http;msgtype=request", target, day, with_response)
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("null")), F.lit("\r\n"))
    metadata = _record("metadata", name("metadata"), about, "application/warc-fields", target, day, with_response)
    records = captures.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", END).option("compression", "gzip").text(path)


RECORDS = T.StructType(
    [
        *(T.StructField(n, T.StringType()) for n in ("type", "record_id", "concurrent_to", "refers_to", "target", "digest")),
        T.StructField("http_length", T.LongType()),
        T.StructField("head", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def _parse(head: bytes, block: bytes) -> tuple:
    """The fields of one record; ``head`` is its own header, ``body`` what follows an HTTP header."""
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    name = lambda key: fields.get(key, "").strip("<>") or None
    http, length = None, None
    if fields.get("content-type", "").startswith("application/http"):
        top, _, block = block.partition(END.encode())
        http = top.decode("latin-1")
        length = next((int(x.partition(":")[2]) for x in http.split("\r\n") if x.lower().startswith("content-length:")), None)
    digest = fields.get("warc-payload-digest", "").partition(":")[2] or None
    return (name("warc-type"), name("warc-record-id"), name("warc-concurrent-to"), name("warc-refers-to"), name("warc-target-uri"), digest, length, http, block)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives in ``path``.

    Files arrive as the pieces between empty lines, each file in order and by
    one task.  ``Content-Length`` says how many pieces make up a record, so
    payloads may hold empty lines themselves.  A record cut off by the end of
    its file is an error.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        head, parts, size, need, open_file = b"", [], 0, 0, None

        def batch() -> pa.RecordBatch:
            kinds = [*[pa.string()] * 6, pa.int64(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], RECORDS.names)

        for piece, file in (p for b in batches for p in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)):
            if head and file != open_file:
                raise ValueError("An archive ends within a record")
            open_file = file
            if head:
                parts.append(piece)
                size += len(piece) + len(END)
                if size - len(END) < need:
                    continue
                block = END.encode().join(parts)
                rows.append(_parse(head, block[:need]))
                held += size
                piece = block[need:]  # a block that ends in a line break takes the next header along
            head, parts, size = piece.lstrip(b"\r\n"), [], 0
            if head:
                need = next(int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
            if held > 4 << 20:
                yield batch()
                rows, held = [], 0
        if head:
            raise ValueError("An archive ends within a record")
        if rows:
            yield batch()

    pieces = spark.read.option("lineSep", END).text(path)
    return pieces.select(F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file")).mapInArrow(assemble, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``capture_id``, ``request``, ``response`` and ``metadata``.

    Requests and metadata join the response that they are concurrent to; a
    part that the archives lack is null.  If a part is repeated, one of the
    repeats stays.
    """
    fields = F.struct(*records.columns)
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), fields), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")
    )
