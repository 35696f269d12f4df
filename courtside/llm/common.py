"""Helpers shared by the corpus operators: passing texts through tasks, folds, labelled samples."""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text turned into Python objects at a time inside a task.
SLICE_BYTES = 8_000_000


def utf8(column: str) -> Column:
    """A text column as its UTF-8 bytes; null stays null."""
    return F.col(column).cast("string").cast("binary").alias(column)


def map_slices(df: DataFrame, schema: str,
               make: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Apply Python to slices of rows inside the tasks that read them; nothing is shuffled.

    ``make()`` runs once per task (load models there) and returns a function that takes one list
    per column of ``df`` and gives back output rows.  Slices hold about SLICE_BYTES of input, so
    memory does not depend on how long the texts are.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    out_schema = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)
    limit = SLICE_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            step = max(1, int(batch.num_rows * limit / max(batch.nbytes, 1)))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                rows = list(apply(*(column.to_pylist() for column in part.columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, field.type)
                         for values, field in zip(zip(*rows), out_schema)], schema=out_schema)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows that come sorted by the first one, cut only between its values: the last
    group of a batch waits for the rest of it."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        cut = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
        held = [c[cut:] for c in columns]
        if cut:
            yield [c[:cut] for c in columns]
    if held is not None and len(held[0]):
        yield held


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's decimal text leaves ``fold`` on division by ``folds``.

    A null id counts as the empty text, so the answer is never null.
    """
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``documents`` rows that have a 0/1 ``label``, with it as column ``_label``; at most
    ``max_rows`` labelled ids, spread evenly by a hash of the id.  Conflicting or repeated labels
    of one id count once, as the larger."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return documents.drop("_label").join(F.broadcast(chosen), "doc_id")


def squeeze(numbers: np.ndarray) -> bytes:
    """An array as compressed bytes; ``unsqueeze`` turns it back."""
    return zstandard.compress(np.ascontiguousarray(numbers).tobytes(), 1)


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def share(spark: SparkSession, value: object, keep: bool = True) -> Callable[[], object]:
    """Send any value to the tasks once per worker, even where this package is not installed: its
    classes travel with it.  Returns the function that tasks call to get it; without ``keep``, every
    call opens the value anew."""
    sent = spark.sparkContext.broadcast(zstandard.compress(cloudpickle.dumps(value), 1))
    held: list = []

    def get() -> object:
        if held:
            return held[0]
        opened = pickle.loads(zstandard.decompress(sent.value))
        if keep:
            held.append(opened)
        return opened
    return get


def shard_numbers() -> Iterator[int]:
    """Numbers for the shards that one task makes; no two tasks of a stage share one."""
    return itertools.count(TaskContext.get().partitionId() << 32)
