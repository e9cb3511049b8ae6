"""Texts of an Arrow batch as flat NumPy arrays, so that tasks work on whole batches instead of rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)

# Letters, digits and every byte of a non-ASCII character.
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
# Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NON_SPACE_BYTES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
_LONG = 64
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and the n + 1 offsets that separate them. Null is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def balanced(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `max_bytes` of text; a longer text stands alone."""
    for batch in batches:
        _, offsets = utf8(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes for which `member` holds, never across two texts."""
    inside = member[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of an odd base modulo 2^64, and of its inverse, for hashes of substrings from prefix sums."""
    size = 1 << max(16, n.bit_length())  # few different table sizes
    return _powers(_BASE, size), _powers(_INVERSE, size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slice_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice. Short slices are hashed together, one byte of each at a time."""
    length = end - start
    order = np.argsort(np.minimum(length, _LONG + 1).astype(np.int16), kind="stable")
    sizes, first = length[order], start[order]
    cuts = np.searchsorted(sizes, np.arange(_LONG + 1), "right")
    h = sizes.astype(np.uint64)
    for i in range(_LONG):
        rest = slice(cuts[i], cuts[_LONG])
        if rest.start == rest.stop:
            break
        h[rest] = h[rest] * np.uint64(_BASE) + data[first[rest] + i]
    memory = memoryview(np.ascontiguousarray(data))
    for i in range(cuts[_LONG], len(h)):
        h[i] = int.from_bytes(hashlib.blake2b(memory[first[i] : first[i] + sizes[i]], digest_size=8).digest(), "little")
    out = np.empty(len(h), np.uint64)
    out[order] = mix(h)
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word (letters, digits, non-ASCII; A-Z lower-cased), and the n + 1 word offsets of the texts.

    `member` tells for every byte whether it belongs to words.
    """
    start, end = runs(data, offsets, member)
    return slice_hashes(_LOWER[data], start, end), np.searchsorted(start, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every k consecutive words; callers mask those that cross two texts."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)


def within(bound: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of the n windows of k words lie in a single text."""
    inside = np.zeros(n + 1, np.int32)
    start, end = bound[:-1], bound[1:] - k + 1
    ok = end > start
    np.add.at(inside, start[ok], 1)
    np.add.at(inside, end[ok], -1)
    return np.cumsum(inside[:n]) > 0


def lists(values: pa.Array, owner_bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list column from flat values and the n + 1 bounds of the rows."""
    return pa.ListArray.from_arrays(pa.array(owner_bounds, pa.int32()), values)
