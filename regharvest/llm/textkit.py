"""Whole Arrow text columns as numpy arrays of bytes and words.

The operators of this package work on a batch of texts at once: the texts' UTF-8
bytes lie in one array, ``offsets`` says where each text starts, and words are
pairs of byte positions. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in groups of about so many bytes, which bounds memory.
CHUNK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of a word: anything but white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of a word: digits, lower-case letters and everything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[128:] = True

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and the position where each text starts, with the end last."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at.astype(np.int64) - int(at[0])


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = j


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each group of texts: first and last index, their bytes and their offsets."""
    data, offsets = text_bytes(column)
    for i, j in chunks(offsets):
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``members`` within a text, and each text's first word."""
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = members[data]
    before, after = np.zeros(n + 1, bool), inside[1:].copy()
    before[1:] = inside[:n]
    before[offsets] = False
    edges = offsets[1:][offsets[1:] > 0] - 1
    after[edges] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside[:n] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _powers = tuple(np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        for table in _powers:
            table[0] = 1
            np.multiply.accumulate(table, out=table)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``span_hashes`` reads the hash of any span from it."""
    powers, _ = _power_tables(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=out[1:])
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal bytes have equal hashes wherever they stand."""
    _, inverse = _power_tables(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts])


def slide(values: np.ndarray, width: int, least: np.ufunc = np.minimum) -> np.ndarray:
    """``least`` over every window of ``width`` values, by doubling."""
    if len(values) < width:
        return values[:0]
    out, reach = values, 1
    while reach * 2 <= width:
        out, reach = least(out[:-reach], out[reach:]), reach * 2
    return least(out[: len(values) - width + 1], out[width - reach :]) if reach < width else out
