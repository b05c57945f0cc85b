"""Texts of an Arrow batch as one array of UTF-8 bytes, and hashes of any stretch of it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all bytes and the n + 1 bounds of the texts; NULL counts as empty."""
    filled = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(filled.type) else np.int32
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, kind)[filled.offset : filled.offset + len(filled) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), bounds * 0
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@cache
def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1 and so on, modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def table_size(count: int) -> int:
    """Round up, so that few power tables are kept."""
    return 1 << max(count, 1 << 16).bit_length()


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; `stretch_hashes` gets the hash of any stretch from it."""
    weights = powers(BASE, table_size(len(values)))[: len(values)]
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * weights, out=out[1:])
    return out


def stretch_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of the stretches from `starts` up to `ends`."""
    back = powers(INVERSE, table_size(len(prefix)))
    return mixed((prefix[ends] - prefix[starts]) * back[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ASCII white space and the texts' `edges` separate words."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return first, stretch_hashes(prefix_hashes(data), first, last)


def in_pieces(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of up to about `size` bytes together, to bound memory."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, stop
        start = stop
