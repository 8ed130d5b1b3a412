"""Blocked Bloom filters: every key sets four bits of one 64-bit cell.

Tasks work out cells and bits, Spark unites them, and only the finished cells reach
the driver, so that a filter's size alone bounds what is collected and broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_CELL = 4
"""Keys a cell is meant for; about one in a hundred other keys then passes by mistake."""

_ODD = np.uint64(0xFF51AFD7ED558CCD)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes with every bit spread over all 64."""
    out = (hashes ^ (hashes >> np.uint64(33))) * _ODD
    return (out ^ (out >> np.uint64(33))) * _ODD


def cells_for(keys: int) -> int:
    """Cells of a filter for ``keys`` keys, a power of two."""
    return 1 << max(1, -(-keys // KEYS_PER_CELL) - 1).bit_length()


def places(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each mixed hash and the bits it sets there."""
    one, six = np.uint64(1), np.uint64(63)
    bits = one << (hashes & six)
    for shift in (6, 12, 18):
        bits |= one << ((hashes >> np.uint64(shift)) & six)
    return (hashes >> np.uint64(32)) & np.uint64(cells - 1), bits


@dataclass
class BloomFilter:
    cells: np.ndarray

    @staticmethod
    def empty(cells: int) -> BloomFilter:
        return BloomFilter(np.zeros(cells, np.uint64))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key may have been added; never false for one that was."""
        cell, bits = places(hashes, len(self.cells))
        return self.cells[cell] & bits == bits

    def with_cells(self, cell: np.ndarray, bits: np.ndarray) -> BloomFilter:
        """This filter with further bits; ``cell`` names each cell once."""
        cells = self.cells.copy()
        cells[cell] |= bits
        return BloomFilter(cells)


def united(places_: DataFrame, *by: str) -> DataFrame:
    """``by``, ``cell`` and ``bits``, with the bits of each cell put together."""
    return places_.groupBy(*by, "cell").agg(F.bit_or("bits").alias("bits"))
