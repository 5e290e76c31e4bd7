"""Splitting and hashing many texts at once, on the UTF-8 bytes of an Arrow column.

Python tasks receive documents as Arrow batches. These helpers work on the
batch's byte buffer as a whole, so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WORD_BREAKS = b" \t\n\x0b\x0c\r"

_BREAK = np.zeros(256, bool)
_BREAK[list(WORD_BREAKS)] = True

#: Lower-cases the letters A to Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20_011).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 19) -> Iterator[Texts]:
    """The texts of a string column in runs of about ``most_bytes``; null counts as empty.

    A text longer than that forms a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most_bytes, "right")) - 1)
        high = min(high, len(column))
        yield Texts(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def starts_of(run: Texts, length: int) -> np.ndarray:
    """Marks the positions at which a text begins, in an array of ``length``."""
    marks = np.zeros(length, bool)
    begins = run.offsets[:-1]
    marks[begins[begins < length]] = True
    return marks


def words(run: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and text number (within the run) of each word."""
    inside = ~_BREAK[run.data]
    if not len(inside):
        return (np.zeros(0, np.int64),) * 3
    fresh = starts_of(run, len(inside))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | fresh[1:]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(run.offsets, first, "right") - 1


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(length + 1, _BASE, np.uint64), np.full(length + 1, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: Bytes from which a span is hashed by itself: long words of a few repeated letters can be made to have equal sums.
_LONG = 64


def hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes in every task."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    found = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
    whole = memoryview(np.ascontiguousarray(data))
    for i in np.flatnonzero(end - first >= _LONG).tolist():
        found[i] = int.from_bytes(hashlib.blake2b(whole[first[i] : end[i]], digest_size=8).digest())
    return found


def distinct(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each byte span's value, and the distinct values (strings, as the spans are whole characters)."""
    ends = np.append(0, np.cumsum(end - first))
    joined = np.ascontiguousarray(data[ragged(first, end - first)])
    spans = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(joined))
    encoded = spans.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit values as a signed Arrow column with the same bits."""
    return pa.array(values.view(np.int64))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i], ..., starts[i] + lengths[i] - 1`` of all i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def per_text(run: Texts, text_of: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``weights`` (or count) over the items of each text."""
    return np.bincount(text_of, weights, minlength=len(run))


def spread(run: Texts, data: np.ndarray, gap: int, fill: int) -> np.ndarray:
    """The bytes ``data`` of a run with ``gap`` bytes ``fill`` before each text and after the last."""
    out = np.full(len(data) + gap * (len(run) + 1), fill, np.uint8)
    out[np.arange(len(data)) + gap * np.repeat(np.arange(1, len(run) + 1), np.diff(run.offsets))] = data
    return out
