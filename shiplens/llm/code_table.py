"""A lookup table from 64-bit codes to numbers that answers for whole arrays at once."""

from __future__ import annotations

import numpy as np

_FREE = -1


class CodeTable:
    """Open addressing: a code lies in the first free place from the one that its hash names."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        """``codes``: distinct and not negative."""
        self.bits = max(4, int(2 * len(codes)).bit_length())
        self.codes = np.full(1 << self.bits, _FREE, np.int64)
        self.values = np.zeros(1 << self.bits, np.float32)
        places = self._place(codes)
        while len(codes):
            free = self.codes[places] == _FREE
            self.codes[places[free]] = codes[free]  # of several codes for a place, one stays
            put = self.codes[places] == codes
            self.values[places[put]] = values[put]
            codes, values, places = codes[~put], values[~put], (places[~put] + 1) & (len(self.codes) - 1)

    def _place(self, codes: np.ndarray) -> np.ndarray:
        mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each code (0 if it isn't there), and whether it is there."""
        places = self._place(codes)
        there = self.codes[places]
        found = there == codes
        values = np.where(found, self.values[places], np.float32(0))
        left = np.flatnonzero(~found & (there != _FREE))
        while len(left):
            places[left] = (places[left] + 1) & (len(self.codes) - 1)
            there = self.codes[places[left]]
            hit = there == codes[left]
            values[left[hit]] = self.values[places[left[hit]]]
            found[left[hit]] = True
            left = left[~hit & (there != _FREE)]
        return values, found
