"""The best few entries of many groups, kept while rows stream past."""

from __future__ import annotations

import numpy as np

#: Lower than any score.
LOWEST = -(1 << 62)
#: Entries that may wait before the lists are cut to size again.
WAITING = 1 << 18


class TopLists:
    """For each group the ``size`` ids of highest score, the smaller id first among equal scores.

    An id has one place in a list, by its best score. Memory is bounded by ``groups * size`` entries
    and those that wait.
    """

    def __init__(self, groups: int, size: int) -> None:
        self.size = size
        #: Score of the last place of each full list: entries below it need not be added.
        self.least = np.full(groups, LOWEST, np.int64)
        self._parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if len(group):
            self._parts.append((group, score, ids))
            self._waiting += len(group)
            if self._waiting > WAITING:
                self.entries()

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups, scores and ids of all lists, best entries first in each group."""
        if not self._parts:
            return tuple(np.zeros(0, np.int64) for _ in range(3))
        group, score, ids = (np.concatenate(column) for column in zip(*self._parts, strict=True))
        order = np.lexsort((-score, ids, group))
        group, score, ids = group[order], score[order], ids[order]
        new = np.append(True, (group[1:] != group[:-1]) | (ids[1:] != ids[:-1]))
        group, score, ids = group[new], score[new], ids[new]
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        self.least[group[place == self.size - 1]] = score[place == self.size - 1]
        kept = place < self.size
        self._parts, self._waiting = [(group[kept], score[kept], ids[kept])], 0
        return self._parts[0]
