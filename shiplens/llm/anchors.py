"""Anchors: positions chosen by the text around them, so that equal passages have equal anchors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

#: Bytes that an anchor's hash covers.
COVERED = 100
_BLOCK = 1 << 19  # a task holds a few arrays of so many numbers
_PLACE = np.uint64(2 * _BLOCK - 1)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, base, np.uint64))), dtype=np.uint64)


_UP: list[np.ndarray] = []  # powers of the base and of its inverse, made when first needed


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on."""
    if not _UP:
        _UP.extend((_powers(_BASE, 2 * _BLOCK), _powers(pow(_BASE, -1, 2**64), 2 * _BLOCK)))
    up, down = _UP
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64)))
    h = (sums[width:] - sums[:-width]) * down[: len(data) - width + 1]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive keys."""
    n = len(keys) - width + 1
    padded = np.full(-(-len(keys) // width) * width, np.uint64(2**64 - 1))
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(down[:n], up[width - 1 : width - 1 + n])


def find_anchors(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each anchor: number of the text, where its surroundings begin, their size, its place in them, its hash and theirs.

    Every string of ``length`` bytes holds an anchor, chosen by the string alone: the leftmost of the
    least hashes of ``COVERED`` bytes in it.  The surroundings are all strings of ``length`` bytes that
    hold the anchor's bytes, as far as the text goes.
    """
    window = length - COVERED + 1
    parts: list[tuple[int, int, int, int, bytes]] = []  # text, its offset here, first and last position wanted, bytes
    total = 0

    def found() -> Iterator[tuple[int, int, int, int, int, int]]:
        data = b"".join(p[4] for p in parts)
        hashes = _hashes(np.frombuffer(data, np.uint8), COVERED)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _least(hashes & ~_PLACE | places, window) & _PLACE
        at = 0
        for text, offset, first, last, part in parts:
            own = least[at : at + len(part) - length + 1]
            chosen = np.unique(own).astype(np.int64)
            for p in chosen.tolist():
                q = p - at + offset
                if first <= q < last:
                    lo, hi = max(at, p - window + 1), min(at + len(part), p + length)
                    yield text, lo - at + offset, hi - lo, p - lo, int(hashes[p]), xxh3_64_intdigest(data[lo:hi], p - lo)
            at += len(part)

    for i, text in enumerate(texts):
        for first in range(0, len(text) if len(text) >= length else 0, _BLOCK // 2):
            lo, hi = max(0, first - 2 * length), first + _BLOCK // 2 + 2 * length
            if len(text[lo:hi]) < length:
                continue
            parts.append((i, lo, first, first + _BLOCK // 2, text[lo:hi]))
            total += len(parts[-1][4])
            if total >= _BLOCK // 2:
                yield from found()
                parts, total = [], 0
    if parts:
        yield from found()
