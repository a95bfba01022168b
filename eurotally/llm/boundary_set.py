"""A compressed, sorted set of text positions that supports select-by-rank without decompression.

The layout follows Lemire, Ssi-Yan-Kai and Kaser, "Consistently faster and smaller compressed bitmaps
with Roaring" (2016): positions that share their high bits form a container of 16-bit values.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import pairwise

import numpy as np

_LOW_BITS = 16
_WORD_BITS = 64


class ArrayContainer:
    """Stores sparse values as a sorted array."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values

    @staticmethod
    def n_bytes(n_values: int, n_runs: int) -> int:
        return 2 * n_values

    def select(self, rank: int) -> int:
        return int(self._values[rank])


class BitmapContainer:
    """Stores dense, non-contiguous values as a bitmap with one bit per possible value."""

    def __init__(self, values: np.ndarray) -> None:
        is_present = np.zeros(2**_LOW_BITS, bool)
        is_present[values] = True
        self._words = np.packbits(is_present, bitorder="little").view("<u8")

    @staticmethod
    def n_bytes(n_values: int, n_runs: int) -> int:
        return 2**_LOW_BITS // 8

    def select(self, rank: int) -> int:
        word_index, rank_in_word = _locate(np.bitwise_count(self._words), rank)
        word = int(self._words[word_index])
        for _ in range(rank_in_word):
            word &= word - 1
        return word_index * _WORD_BITS + (word & -word).bit_length() - 1


class RunContainer:
    """Stores each run of consecutive values as its first and last value."""

    def __init__(self, values: np.ndarray) -> None:
        gaps = np.flatnonzero(values[1:] - values[:-1] != 1)
        self._firsts = values[np.append(0, gaps + 1)]
        self._lasts = values[np.append(gaps, -1)]

    @staticmethod
    def n_bytes(n_values: int, n_runs: int) -> int:
        return 2 + 4 * n_runs

    def select(self, rank: int) -> int:
        run_index, rank_in_run = _locate(
            (self._lasts - self._firsts).astype(np.int64) + 1, rank
        )
        return int(self._firsts[run_index]) + rank_in_run


class BoundarySet:
    """A non-empty set built from ascending ``positions``. Each container uses the most compact representation."""

    def __init__(self, positions: np.ndarray) -> None:
        high_bits = positions >> _LOW_BITS
        (key_changes,) = (high_bits[1:] != high_bits[:-1]).nonzero()
        self._cumulative = [0, *(key_changes + 1).tolist(), len(positions)]
        self._keys = high_bits[self._cumulative[:-1]].tolist()
        low_bits = positions.astype(np.uint16)
        self.containers = [
            _smallest_container(low_bits[start:end])
            for start, end in pairwise(self._cumulative)
        ]

    def __len__(self) -> int:
        return self._cumulative[-1]

    def select(self, rank: int) -> int:
        """Return the position at zero-based ``rank``, finding its container by binary search on cumulative sizes."""
        if not 0 <= rank < len(self):
            raise IndexError(f"The set has no member of rank {rank}.")
        index = bisect_right(self._cumulative, rank) - 1
        return self._keys[index] << _LOW_BITS | self.containers[index].select(
            rank - self._cumulative[index]
        )


def _smallest_container(
    values: np.ndarray,
) -> ArrayContainer | BitmapContainer | RunContainer:
    n_runs = 1 + np.count_nonzero(values[1:] - values[:-1] != 1)
    container_cls = min(
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        key=lambda cls: cls.n_bytes(len(values), n_runs),
    )
    return container_cls(values)


def _locate(sizes: np.ndarray, rank: int) -> tuple[int, int]:
    """Map ``rank`` to a group index and a rank within that group, given the ``sizes`` of consecutive groups."""
    ends = np.cumsum(sizes, dtype=np.int64)
    group_index = int(ends.searchsorted(rank, "right"))
    return group_index, rank - int(ends[group_index]) + int(sizes[group_index])
