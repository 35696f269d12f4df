"""Row-level operators: whole-row de-duplication, latest row per key, global numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

ROWS_PER_TASK = 250_000  # with a digest each, they fit one 64 MB page of Spark's memory
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Each distinct whole row once; nulls compare equal.  With ``columns``, only these of each
    distinct row: what else is in it, numbers and text, is compared by its SHA-256, so that tasks
    hold and send far less than whole rows.

    Spark plans this as a partial aggregate before the shuffle, so copies of one row collapse
    inside each map task first and a heavily repeated row never lands in one task many times.

    With ``keys``, some of ``columns``, rows are first dealt by these into as many parts as keep each
    near ROWS_PER_TASK.  No task then holds the distinct rows of a whole file split, however
    large the table, and grouping by the same keys afterwards needs no further shuffle.
    """
    rest = [c for c in df.columns if c not in (columns or df.columns)]
    if not rest:
        return df.dropDuplicates()
    digest = F.unhex(F.sha2(F.to_json(F.struct(*rest)), 256))  # JSON leaves out nulls, not empty text
    rows = df.select(*columns, digest.alias("_rest"))
    if keys:
        parts = max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // ROWS_PER_TASK)
        rows = rows.repartition(parts, *keys)
    return rows.dropDuplicates().drop("_rest")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each key, the row that is greatest in ``order`` (compared left to right).

    Built as ``max_by`` in a grouped aggregate rather than a ranking window: the aggregate is
    combined map-side, so one key holding a large share of the rows is reduced in every task
    before the shuffle instead of being sorted whole in a single task.  ``order`` should break
    every tie, otherwise the winner among equal rows is arbitrary.
    """
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in payload])


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in a total order without moving them all into one task.

    Rows are range-partitioned on the order and sorted inside each partition; each row gets its
    index inside the partition, and a small per-partition count, summed cumulatively, supplies the
    offset.  Only one row per partition ever meets in a single place.  The tagged rows are
    checkpointed once, so the counts and the numbering read the same partitioning even when the
    input's row order is not reproducible.  ``order`` must be total (no ties) for the numbering
    to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)) \
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)).checkpoint()
    sizes = tagged.groupBy("_part").agg((F.max("_local") + 1).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + 1) \
        .drop("_mid", "_part", "_local", "_offset")


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, planned as one sorted take)."""
    return df.orderBy(*order).limit(n)


def broadcast_if_small(df: DataFrame, max_rows: int, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows (counted unless
    ``rows`` is given); otherwise unchanged, so the join falls back to a shuffle join."""
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
