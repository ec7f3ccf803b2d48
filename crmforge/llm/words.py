"""Words of whole texts as numpy arrays.

Tasks receive texts as Arrow string arrays.  ``text_blocks`` hands them on in
blocks of about a megabyte, so the working memory of a task follows the longest
text and never the partition.  ``split_words`` finds the words of a block and
gives each a 64-bit hash, all by whole-array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Words end at the six ASCII white-space characters.
WHITE_SPACE = np.ones(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII digits, ASCII letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

BYTE_CODE = np.random.default_rng(20240117).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        grown = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            p = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            p[0] = 1
            grown.append(np.cumprod(p))
        _powers = tuple(grown)
    return _powers


@dataclass
class Words:
    """Words of a block: byte range and hash of each, and the first word of each text.

    Words of text i are ``first[i]:first[i + 1]``.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: (first text, last text + 1, bytes, offsets of the texts).

    A null text counts as empty.  A text longer than the limit is a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        hi = min(hi, len(texts))
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case; all other characters stay."""
    return _LOWER[data]


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = WHITE_SPACE) -> Words:
    """Words of the texts in a block; ``letters`` marks the bytes that belong to words."""
    n = len(data)
    first_of = np.zeros(len(offsets), dtype=np.int64)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), first_of)
    inside = letters[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < n)]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    powers, inverse = base_powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODE[data] * powers[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (fewer results than words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        h = mix(h + hashes[k:k + n]) if k else hashes[:n] * np.uint64(_BASE)
    return h


def free_name(taken: list[str], name: str) -> str:
    """``name``, with underscores added until no column has it (names ignore case)."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name
