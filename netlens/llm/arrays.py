"""Byte-level views of Arrow text columns, and hashes over them, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each begins; the last entry is the total. Null is empty."""
    column = pc.fill_null(column.cast(pa.binary()), b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and len(column) else np.zeros(0, np.uint8)
    return (whole[at[0]:at[-1]], at - at[0]) if len(column) else (whole, np.zeros(1, np.int64))


def runs(at: np.ndarray, most: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``most`` bytes each, or one longer text."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


class Prefixes:
    """Prefix sums of a polynomial hash: the hash of any span is a difference of two."""

    def __init__(self, data: np.ndarray):
        self._power, self._inverse = _powers(max(1 << 20, 1 << int(len(data) + 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self._power[:len(data)], dtype=np.uint64, out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of every ``size`` consecutive bytes, by first byte."""
        n = len(self._sums) - size
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n])


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every run of bytes that aren't white space."""
    solid = ~SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    before[at] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[at] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return starts, ends, np.searchsorted(at, starts, "right") - 1


_BREAK = re.compile(rb"[\t-\r ]")


def pieces(text: bytes, size: int = 1 << 22) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes that end at white space, so that a long one isn't split into words at once."""
    start = 0
    while len(text) - start > size:
        found = _BREAK.search(text, start + size)
        if not found:
            break
        yield text[start:found.end()]
        start = found.end()
    yield text[start:] if start else text
