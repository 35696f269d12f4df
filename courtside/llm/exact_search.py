"""Exact search for the largest inner products, by tiled matrix products.

Components become whole numbers, so scores are exact and do not depend on the order of additions.
Each tile of queries and vectors is one matrix product, from which a partial selection takes every
query's best; the short lists of all tiles are merged as a tree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.tiles import finite, search_grid

LONG = np.iinfo(np.int64)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all rows of two matrices of whole numbers, as 64-bit numbers.

    Doubles hold them exactly up to 2**53; beyond that, slow numbers of any length do, and what
    exceeds 64 bits becomes the largest or smallest 64-bit number.
    """
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, LONG.min, LONG.max).astype(np.int64)


class LargestProducts:
    """The k largest products of some queries, fed tile by tile."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int, scale: int) -> None:
        self.ids, self.k, self.scale = ids, k, scale
        self.codes = np.floor(scale * matrix)
        self.row, self.near, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.reach = np.full(len(ids), LONG.min)  # the k-th largest so far

    def feed(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        scores = inner_products(self.codes, np.floor(self.scale * matrix))
        others = self.ids[:, None] != ids
        least = self.reach
        if len(ids) > self.k + 1:  # one place more, as a query may meet itself
            place = len(ids) - self.k - 1
            least = np.maximum(least, np.partition(scores, place, axis=1)[:, place])
        row, column = np.nonzero((scores >= least[:, None]) & others)
        row, near, score = (np.concatenate(pair) for pair in (
            (self.row, row), (self.near, ids[column]), (self.score, scores[row, column])))
        order = np.lexsort((near, ~score, row))  # ~ turns the order round without overflow
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        order = order[rank < self.k]
        self.reach[row[rank == self.k - 1]] = score[order][rank[rank < self.k] == self.k - 1]
        self.row, self.near, self.score = row[rank < self.k], near[order], score[order]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.ids[self.row], self.near, self.score


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
                     query_block: int = 16_384, group: int = 262_144) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both inputs hold (vec_id, embedding); a vector never matches a query with its own id.  Every
    component x counts as floor(``scale`` * x).  Returns query_id, rank (from 1), vec_id and score,
    ties by smaller vec_id, and fewer rows where there are fewer vectors.  Vectors that are null or
    hold a null or non-finite component take no part; only vectors of equal length are compared.
    A vector that occurs on several rows is listed as often.
    """
    def start(ids: np.ndarray, matrix: np.ndarray) -> LargestProducts:
        return LargestProducts(ids, matrix, k, scale)

    return search_grid(finite(vectors), finite(queries), start, "long", F.desc("score"), k, query_block, group)
