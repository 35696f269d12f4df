"""Searches of a set of query vectors against all vectors, as a grid of tiles.

Queries are dealt into blocks and candidates into groups.  Every pair of a block and a group is a
tile, worked on by one task that holds its queries and lets the candidates pass by.  Each tile gives
short lists of the best candidates per query, which are merged as a tree.  Nothing is gathered on
the driver, and the plan is the same however many queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRIPE = 1_024       # queries compared at a time
STEP = 2_048         # candidates compared at a time


class Search(Protocol):
    """The best candidates of some queries; made from the queries' ids and matrix."""

    def feed(self, ids: np.ndarray, matrix: np.ndarray) -> None: ...

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query ids, candidate ids, scores), at most k for each query."""


def finite(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that have an id and only finite components."""
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def by_dimension(vectors: pa.Array, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(dimension, ids, matrix of doubles) for each length that occurs among ``vectors``."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        mine = lengths == n
        flat = vectors.filter(pa.array(mine)).flatten().to_numpy(zero_copy_only=False)
        yield int(n), ids[mine], flat.astype(np.float64).reshape(mine.sum(), n)


def search_grid(vectors: DataFrame, queries: DataFrame, make: Callable[[np.ndarray, np.ndarray], Search],
                score: str, best_first: Column, k: int, query_block: int = 16_384,
                group: int = 262_144) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best vectors of every query, ties by smaller vec_id.

    Both inputs hold (vec_id, embedding).  Of several query vectors under one id the smallest counts.
    Only vectors of equal length meet.  ``make`` starts the search of up to STRIPE queries, ``score``
    is the SQL type of its scores and ``best_first`` their order.
    """
    spark = vectors.sparkSession
    wanted = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = 1 + queries.count() // query_block
    groups = max(1 + vectors.count() // group, -(-partitions // blocks))
    own_block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    own_group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))

    def dealt(rows: DataFrame, block: Column, part: Column, side: int) -> DataFrame:
        return rows.select("vec_id", "embedding", block.alias("block"), part.alias("part")) \
            .select((F.col("block") * groups + F.col("part")).alias("tile"), F.lit(side).alias("side"),
                    F.col("vec_id").cast("long"), "embedding")

    sides = dealt(wanted.withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))),
                  own_block, F.col("_g"), 0) \
        .union(dealt(vectors.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
                     F.col("_b"), own_group, 1))

    def lists(tile: int, found: list[Search]) -> Iterator[pa.RecordBatch]:
        for search in found:
            query, near, value = search.results()
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(near), pa.array(value), pa.array(np.full(len(query), tile % groups))],
                names=["query_id", "vec_id", "score", "node"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, started = None, {}, {}
        for batch in batches:
            tile, side, ids = (batch.column(k).to_numpy() for k in range(3))
            cuts = np.flatnonzero(np.diff(tile * 2 + side)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                if start == end:
                    continue
                if tile[start] != current:
                    yield from lists(current, sum(started.values(), []))
                    current, held, started = tile[start], {}, {}
                for n, who, matrix in by_dimension(batch.column(3).slice(start, end - start), ids[start:end]):
                    if side[start] == 0:
                        held.setdefault(n, []).append((who, matrix))
                        continue
                    if n in held:  # the tile's queries are complete once a candidate comes
                        names, rows = (np.concatenate(x) for x in zip(*held.pop(n)))
                        started[n] = [make(names[at:at + STRIPE], rows[at:at + STRIPE])
                                      for at in range(0, len(names), STRIPE)]
                    for search in started.get(n, ()):
                        for at in range(0, len(who), STEP):
                            search.feed(who[at:at + STEP], matrix[at:at + STEP])
        yield from lists(current, sum(started.values(), []))

    found = sides.repartition(partitions, "tile").sortWithinPartitions("tile", "side") \
        .mapInArrow(run, f"query_id long, vec_id long, score {score}, node long")
    return merge_lists(found, best_first, k, groups)


def merge_lists(lists: DataFrame, best_first: Column, k: int, groups: int, fan_in: int = 256) -> DataFrame:
    """Merge the lists (query_id, vec_id, score, node) of ``groups`` nodes into one per query.

    Lists of ``fan_in`` neighbouring nodes become one until one is left, so no task ever sorts more
    than ``fan_in`` lists of a query.
    """
    while True:
        groups = -(-groups // fan_in)
        place = Window.partitionBy("query_id", "node").orderBy(best_first, "vec_id")
        lists = lists.withColumn("node", F.floor(F.col("node") / fan_in)) \
            .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        if groups <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")
