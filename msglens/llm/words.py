"""Vectorised scanning of whole texts: word positions and hashes straight from Arrow buffers.

Words are runs of bytes other than the ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return). Hashes have 64 bits; two different words of one corpus share one
with negligible probability.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """The words of several texts, which lie end to end in ``data``."""

    data: np.ndarray
    #: Where each text begins in ``data``, and the end of the last one.
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: The first word of each text, and the end of the last one's words.
    first: np.ndarray


def table(chars: bytes) -> np.ndarray:
    """For each byte, whether it is one of ``chars``."""
    marked = np.zeros(256, dtype=bool)
    marked[list(chars)] = True
    return marked


_IS_SPACE = table(SPACES)


def scan(texts: pa.Array) -> Words:
    """Find all words; a null text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[offsets[0] : offsets[-1]] if held else np.empty(0, np.uint8)
    bounds = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    steps = np.full((2, size), 1, dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


@functools.lru_cache(maxsize=2)
def _values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value for each byte, the same for both cases of A to Z if folded."""
    values = np.random.default_rng(64).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: Words, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` to ``ends``."""
    size = 1 << max(20, len(words.data).bit_length())
    power, inverse = _powers(size)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_values(fold_case)[words.data] * power[: len(words.data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row, by first word; windows may span texts."""
    count = max(0, len(word_hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + word_hashes[k : k + count]
    return mixed(total)
