"""The highest-scoring rows for each of many queries, kept while a task reads its rows."""

from __future__ import annotations

import numpy as np

#: Rows kept before the best are picked from them.
MOST_FOUND = 200_000


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


class Best:
    """The ``most`` best rows for each query; of equal scores, those with the least id."""

    def __init__(self, queries: int, most: int, least: int):
        self.most, self.found, self.size = most, [], 0
        #: A lower score can't be among a query's best.
        self.least = np.full(queries, least, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        self.found.append((query, score.astype(np.int64), row))
        self.size += len(query)
        if self.size > MOST_FOUND:
            self.pick()

    def pick(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep and return only the best: query, score and row id."""
        if not self.found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        query, score, row = map(np.concatenate, zip(*self.found))
        order = np.lexsort((row, -score, query))
        first = run_starts(query[order])
        rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
        last = order[rank == self.most - 1]
        self.least[query[last]] = score[last]
        order = order[rank < self.most]
        self.found, self.size = [(query[order], score[order], row[order])], 0
        return self.found[0]
