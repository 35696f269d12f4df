"""Nearest neighbours by a block matrix join on quantised vectors.

Vectors are rounded to 8-bit codes with one scale each.  Tiles of queries and candidates are
multiplied as integers, which gives every pair's distance up to the rounding error of the two
vectors; that error is known exactly, so each pair has a lower and an upper bound.  Only pairs whose
lower bound can still reach a query's k best are recomputed from the original vectors.  Every tile
keeps the k best per query, and these short lists are merged.  The result is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tiles import finite, search_grid


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (whole numbers from -127 to 127), scales, and the length of what rounding took off."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None])
    return codes.astype(np.int8), scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def distance_bounds(a: tuple, b: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all distances between two quantised tiles."""
    (ca, sa, ea), (cb, sb, eb) = a, b
    # products of 8-bit codes sum exactly in single precision for up to 1,040 dimensions
    step = 1_040
    dots = sum((ca[:, k:k + step].astype(np.float32) @ cb[:, k:k + step].astype(np.float32).T)
               .astype(np.float64) for k in range(0, ca.shape[1], step))
    squares = [(c.astype(np.float64) ** 2).sum(axis=1) * s ** 2 for c, s in ((ca, sa), (cb, sb))]
    near = squares[0][:, None] + squares[1] - 2 * dots * sa[:, None] * sb
    slack = 1e-12 * (squares[0][:, None] + squares[1])  # of the arithmetic itself
    error = ea[:, None] + eb
    return (np.sqrt(np.maximum(near - slack, 0)) - error) * (1 - 1e-12), \
        (np.sqrt(np.maximum(near, 0) + slack) + error) * (1 + 1e-12)


class Nearest:
    """The k nearest candidates of a block of queries, fed tile by tile."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k, self.codes = ids, vectors, k, quantise(vectors)
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
        self.reach = np.full(len(ids), np.inf)  # distance of the k-th best so far

    def feed(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        low, high = distance_bounds(self.codes, quantise(vectors))
        high[self.ids[:, None] == ids] = np.inf
        low[self.ids[:, None] == ids] = np.inf
        if len(ids) > self.k:
            self.reach = np.minimum(self.reach, np.partition(high, self.k - 1, axis=1)[:, self.k - 1])
        for q in np.flatnonzero((low <= self.reach[:, None]).any(axis=1)):
            near = np.flatnonzero((low[q] <= self.reach[q]) & (low[q] < np.inf))
            exact = np.sqrt(((vectors[near] - self.vectors[q]) ** 2).sum(axis=1))
            far, who = np.concatenate([self.best[q][0], exact]), np.concatenate([self.best[q][1], ids[near]])
            order = np.lexsort((who, far))[:self.k]
            self.best[q] = far[order], who[order]
            if len(order) == self.k:
                self.reach[q] = min(self.reach[q], far[order[-1]])

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        far, near = (np.concatenate(x) for x in zip(*self.best))
        return np.repeat(self.ids, [len(x) for x, _ in self.best]), near, far

def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       query_block: int = 16_384, group: int = 262_144) -> DataFrame:
    """The ``k`` nearest vectors of every query by Euclidean distance.

    Both inputs hold (vec_id, embedding); a vector is no neighbour of a query with its own id.  Only
    vectors of equal length are compared.  Vectors that are null, empty, zero or hold a null or
    non-finite component take no part.  Returns query_id, rank (from 1), vec_id and score (the
    distance, in double precision), ties by smaller vec_id; fewer rows if there are fewer vectors.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return finite(rows).where(F.exists("embedding", lambda x: x != 0))

    def start(ids: np.ndarray, matrix: np.ndarray) -> Nearest:
        return Nearest(ids, matrix, k)

    return search_grid(usable(vectors), usable(queries), start, "double", F.asc("score"), k, query_block, group)
