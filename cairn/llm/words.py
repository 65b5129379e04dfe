"""Words of whole texts as 64-bit hashes, computed for a batch of texts at a time.

A word is a maximal run of bytes of a given class in the UTF-8 text, after
lower-casing A-Z. The hash of a word is a polynomial over its bytes, taken
from one running sum over the batch, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_bytes = np.arange(256)
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Runs of letters, digits and everything outside ASCII.
ALPHANUMERIC = (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57)) | ((LOWER >= 97) & (LOWER <= 122))
#: Runs of anything but ASCII white space.
NOT_SPACE = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))

_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse (modulo 2^64), at least ``n`` of each."""
    if _powers["n"] < n:
        size = max(n, _SLICE + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * _STEP
    return h ^ (h >> np.uint64(32))


def hash_words(text: bytes, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets and hashes of all words of ``text``.

    The text is worked through in slices that end between words, so memory
    does not grow with its length but by the words themselves.
    """
    data = np.frombuffer(text, np.uint8)
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        size = _SLICE
        while at + size < len(data):
            gaps = np.flatnonzero(~kind[data[at + size // 2 : at + size]])
            if len(gaps):
                size = size // 2 + int(gaps[-1]) + 1
                break
            size *= 2
        part = data[at : at + size]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = kind[part]
        edges = np.flatnonzero(np.diff(inside))
        first, last = edges[0::2], edges[1::2]
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((LOWER[part].astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=total[1:])
        starts.append(first + at)
        ends.append(last + at)
        hashes.append(mix((total[last] - total[first]) * down[first]))
        at += len(part)
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total + np.uint64(size))


def text_groups(texts: list[bytes | None], limit: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``limit`` bytes together, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or b"")
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if texts:
        yield start, len(texts)
