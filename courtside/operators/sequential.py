"""Sequential folds over an ordered DataFrame with a small carried state.

Some recurrences, such as Elo ratings, depend on every earlier row and cannot be split across
tasks.  The rows are numbered in order (without gathering them), cut into chunks of bounded size
and written once, partitioned by chunk, to the shared folder.  The fold then runs chunk after
chunk, each in one task, carrying only its state (here one number per team) from chunk to chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.rows import global_row_number
from courtside.session import new_run_folder

FoldFactory = Callable[[dict], Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]]


def ordered_fold(rows: DataFrame, order: list[Column], make_fold: FoldFactory, state_schema: str,
                 key: str, chunk_rows: int = 1_000_000) -> dict:
    """Fold ``rows`` in ``order``; ``make_fold(state)`` returns a mapInPandas function that
    starts from ``state`` (a dict key -> tuple of the other state columns) and yields the state
    after its rows.  Returns the final state."""
    spark = rows.sparkSession

    def as_state(result):
        return {r[key]: tuple(v for k, v in r.asDict().items() if k != key) for r in result}

    numbered = global_row_number(rows, order, "_seq")
    chunked = numbered.withColumn("_chunk", F.floor((F.col("_seq") - 1) / chunk_rows).cast("long"))
    folder = new_run_folder(spark, "ordered-fold")
    chunked.write.partitionBy("_chunk").parquet(folder)
    stored = spark.read.parquet(folder)
    last = stored.agg(F.max("_chunk")).first()[0]
    state: dict = {}
    for chunk in range(0 if last is None else last + 1):
        part = stored.where(F.col("_chunk") == chunk).repartition(1).sortWithinPartitions("_seq")
        state = as_state(part.mapInPandas(make_fold(dict(state)), state_schema).collect())
    return state
