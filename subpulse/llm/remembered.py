"""What a worker has worked out for words it has met, found again by the words' 64-bit hashes."""

from __future__ import annotations

import numpy as np


def gather(pool: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs pool[at : at + size] on end."""
    ends = np.cumsum(size)
    return pool[np.repeat(at - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class Remembered:
    """For each known hash, a run of values in each of several columns.

    ``hashes`` is sorted. A column's values lie in ``pools``; ``at`` and ``size`` say where.
    """

    def __init__(self, *types: type):
        self.hashes = np.zeros(0, np.uint64)
        self.pools = [np.zeros(0, t) for t in types]
        self.at, self.size = ([np.zeros(0, np.int64) for _ in types] for _ in range(2))

    def __len__(self) -> int:
        return len(self.hashes)

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """The positions of hashes that aren't known."""
        return np.flatnonzero(np.append(self.hashes, 0)[np.searchsorted(self.hashes, hashes)] != hashes)

    def add(self, hashes: np.ndarray, *columns: tuple[np.ndarray, np.ndarray]) -> None:
        """Add sorted, unknown hashes; a column is all their values on end and how many each has."""
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        for i, (values, sizes) in enumerate(columns):
            self.at[i] = np.insert(self.at[i], place, len(self.pools[i]) + np.cumsum(sizes) - sizes)
            self.size[i] = np.insert(self.size[i], place, sizes)
            self.pools[i] = np.append(self.pools[i], values.astype(self.pools[i].dtype))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.hashes, hashes)

    def take(self, column: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A column's values for known words on end, and how many each word has."""
        size = self.size[column][places]
        return gather(self.pools[column], self.at[column][places], size), size


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of values[first[i] : first[i + 1]] for each text i."""
    return np.diff(np.append(0, np.cumsum(values))[first])
