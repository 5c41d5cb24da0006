"""Words and word windows of many texts at once, as flat NumPy arrays.

A batch of texts arrives from Spark as one Arrow string array: a single byte
buffer plus offsets.  :class:`Words` finds all words of the batch in that
buffer and gives each a 64-bit hash of its bytes, so that windows of words,
repeated lines and the like are array operations instead of Python loops.
Hashes depend on the bytes alone and are equal in every process.

Word separators are always ASCII, and every byte of a multi-byte UTF-8
character is 0x80 or more, so working on bytes never splits a character.
"""

from __future__ import annotations

from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa

U64 = np.uint64
WORD_BASE = 0xD1342543DE82EF95


def byte_class(excluded: str) -> np.ndarray:
    """Table of 256 flags: True for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in excluded]] = False
    return table


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
SPACED = byte_class(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=U64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=U64)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes data[start:end] for every pair of bounds, taken eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (len(data) + 1, 8), (1, 1))
    left = ends - starts
    out = left.astype(U64) * U64(0xA0761D6478BD642F)
    live = np.flatnonzero((left > 0) & (left <= 1024))
    at, rest = starts[live], left[live]
    while len(live):
        part = np.ascontiguousarray(eights[at]).view(U64)[:, 0] & _FIRST_BYTES[np.minimum(rest, 8)]
        out[live] = mix(out[live] ^ part) + part
        more = rest > 8
        live, at, rest = live[more], at[more] + 8, rest[more] - 8
    for i in np.flatnonzero(left > 1024):
        out[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return out


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = WORD_BASE) -> np.ndarray:
    """Hash of the integers values[start:end] for every pair of bounds, equal for equal slices."""
    inverse = pow(base, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, dtype=U64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    moved = (sums[ends] - sums[starts]) * powers(inverse, len(values) + 1)[starts]
    return mix(moved + (ends - starts).astype(U64) * U64(0xA0761D6478BD642F))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`text_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    ).cast(pa.string())


class Words:
    """All words of a batch of texts.

    ``starts`` and ``ends`` are byte positions in ``data``, ``doc`` is the
    number of a word's text in the batch, and text ``d`` has the words
    ``first[d]`` to ``first[d + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, members: np.ndarray = SPACED, lower: bool = False):
        self.data, self.offsets = text_buffer(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = members[self.data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        lengths = np.diff(self.offsets)
        full = lengths > 0  # words end with their text, even if the next text begins with a word
        begins[self.offsets[:-1][full]] = inside[self.offsets[:-1][full]]
        stops[self.offsets[1:][full] - 1] = inside[self.offsets[1:][full] - 1]
        self.inside = inside
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return byte_hashes(self.data, self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words of one text."""
        left = self.first[self.doc + 1] - np.arange(len(self))
        at = np.flatnonzero(left >= size)
        return at, slice_hashes(self.hashes, at, at + size)

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-word array over each text's words."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.first[1:]] - total[self.first[:-1]]

    def bytes_per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text's bytes."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def in_doc(self, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Make hashes comparable within one text only."""
        return mix(hashes + (doc.astype(U64) + U64(1)) * U64(0x2545F4914F6CDD1D))

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by single spaces."""
        kept = np.flatnonzero(keep)
        doc = self.doc[kept]
        spaced = np.zeros(len(kept), dtype=bool)
        spaced[:-1] = doc[1:] == doc[:-1]
        starts, ends = self.starts[kept], self.ends[kept]
        stop = ends + spaced
        edge = np.zeros(len(self.data) + 2, dtype=np.int8)
        edge[starts] = 1
        edge[stop] -= 1  # the next word may begin where a kept space ends
        data = self.data.copy()
        data[ends[spaced]] = 32
        sizes = np.bincount(doc, weights=(stop - starts).astype(np.float64), minlength=len(self.counts))
        offsets = np.concatenate(([0], np.cumsum(sizes.astype(np.int64))))
        return string_array(data[np.cumsum(edge[: len(data)], dtype=np.int8) > 0], offsets)


def covered(n: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the stretches [start, start + size)."""
    edge = np.bincount(starts, minlength=n + 1) - np.bincount(np.minimum(starts + size, n), minlength=n + 1)
    return np.cumsum(edge[:n]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the entries whose key occurs at least twice."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
