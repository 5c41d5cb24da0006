"""Packing of token ids into sequences of a fixed length.

Every partition packs its documents as they come, with a fixed number of open
windows: a document goes into the window that it fills best.  If it fits in
none, it tops up the fullest one, which is then emitted, and its rest is
placed again.  At the end of the partition the windows left open are merged.
Memory is the open windows, whatever the partition holds; nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ratescope.llm.tokens import encoder

#: Bytes of token ids in one Arrow batch of results.
BATCH_BYTES = 1 << 20


class OpenWindows:
    """Bounded-space best-fit packing of one stream of documents.

    A piece is (document, start, ids, number of the document's ids).
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free: list[tuple[int, int]] = []  # (free ids, window), in order
        self.windows: dict[int, list[tuple]] = {}
        self.opened = 0

    def _put(self, at: int, piece: tuple) -> Iterator[list[tuple]]:
        room, window = self.free.pop(at)
        self.windows[window].append(piece)
        room -= len(piece[2]) // 4
        if room:
            insort(self.free, (room, window))
        else:
            yield self.windows.pop(window)

    def add(self, doc: object, ids: bytes) -> Iterator[list[tuple]]:
        """Place a document; yields the windows that this fills."""
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            if left >= self.length:
                yield [(doc, start, ids[4 * start : 4 * (start + self.length)], total)]
                start += self.length
                continue
            at = bisect_left(self.free, (left, -1))
            if at == len(self.free):
                if len(self.free) < self.most:
                    self.opened += 1
                    self.windows[self.opened] = []
                    self.free.append((self.length, self.opened))
                else:
                    at, left = 0, self.free[0][0]
            yield from self._put(at, (doc, start, ids[4 * start : 4 * (start + left)], total))
            start += left

    def merge(self) -> Iterator[list[tuple]]:
        """Pour the open windows together: full ones first, then lengths that are powers of two."""
        pieces = [p for _, w in self.free for p in self.windows[w]]
        left = sum(len(p[2]) // 4 for p in pieces)
        window: list[tuple] = []
        room = 0
        for doc, start, ids, total in pieces:
            while ids:
                if not room:
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                part = ids[: 4 * room]
                window.append((doc, start, part, total))
                ids, start, room = ids[4 * room :], start + len(part) // 4, room - len(part) // 4
                if not room:
                    yield window
                    window = []
        self.free, self.windows = [], {}


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    open_windows: int = 64,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has.  A
    document is the ids of its whole text and then ``end_id``; a null or empty
    text is ``end_id`` alone.  Rows are packed one by one, so repeated rows and
    repeated or null ids each get their own pieces, and columns other than the
    two named ones play no part.  An empty table gives no rows.

    Returns one row per piece: ``doc_id``; ``start``, the document's ids before
    the piece; ``length``; ``doc_tokens``, all of the document's ids;
    ``sequence_id``; ``offset``, the piece's place there; and ``ids``, the ids
    themselves as little-endian 32-bit integers.  Every sequence is full,
    except for a few at the end of each partition, whose lengths are powers of
    two.  ``sequence_id`` depends on how the input is partitioned.
    """
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            *(T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = OpenWindows(length, open_windows)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0
        kind = None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:6]), pa.array(columns[6], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        def filled() -> Iterator[list[tuple]]:
            nonlocal kind
            for b in batches:
                kind = b.column(0).type
                for doc, words in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                    yield from packer.add(doc, encode(words.as_py()) + end)
            yield from packer.merge()

        for window in filled():
            offset = 0
            for doc, start, ids, total in window:
                n = len(ids) // 4
                rows.append((doc, start, n, total, sequence, offset, ids))
                offset += n
            sequence += 1
            held += 4 * offset
            if held >= BATCH_BYTES:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return docs.select(doc_id, text).mapInArrow(pack, schema)
