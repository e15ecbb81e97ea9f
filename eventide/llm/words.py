"""Word boundaries and word fingerprints of many texts at once.

A word is a run of bytes other than space and the control characters tab to
carriage return.  The functions work on the UTF-8 bytes of an Arrow string
column, so a task handles thousands of texts with a few NumPy calls and no
Python loop over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Powers of the two hash factors kept ready; longer inputs compute their own.
_READY_POWERS = 1 << 21

_RANDOM = np.random.default_rng(20_240_501)
_BYTE_VALUES = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of consecutive texts: `first[i]:first[i + 1]` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    if n > 1:
        out[1:] = np.uint64(base)
        np.multiply.accumulate(out, out=out)
    return out


_POWERS = {base: _powers(base, _READY_POWERS) for base in (_BASE, _BASE_INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    return known[:n] if known is not None and n <= len(known) else _powers(base, n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and the bounds of its texts; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between each two consecutive bounds."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of `size` words that begins at one of `starts`."""
    steps = np.zeros(n + size + 1, dtype=np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps)[:n] > 0


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """The words of the texts `data[bounds[i]:bounds[i + 1]]`, with a 64-bit fingerprint each."""
    if lower:
        data = _LOWER[data]
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Fingerprints of every run of `size` consecutive words, at the index of its first word."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    factor = np.uint64(2 * seed + 0x632BE59BD9B4E019 | 1)
    for i in range(size):
        out *= factor
        out += hashes[i : i + n]
    return mix(out)


def inside_text(first: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of the first n window starts hold a window that ends in its own text."""
    ends = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + size <= ends
