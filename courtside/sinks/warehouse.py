"""Catalog tables stored as Parquet folders under a warehouse root.

* ``replace_table`` writes the new contents completely into a fresh folder and only then points
  the catalog table at it (``ALTER TABLE ... SET LOCATION``), so a failed rebuild leaves the
  previous table in place and readers never see a half-written table.  Earlier folders are
  kept for recovery; pruning them is left to the warehouse's retention policy.
* ``append_to_table`` appends by column name and creates the table when absent.  Rows are
  clustered by ``cluster_by`` first, so each key (a game) is written by one task and a commit
  interrupted midway leaves whole games.
* ``merge_into_table`` keeps the newest row per key over the stored table and the updates and
  replaces the table with the result; rows absent from the updates are never deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.rows import latest_per_key


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def _fresh_location(root: str, name: str) -> str:
    return os.path.join(root, name.replace(".", "/"), f"v-{uuid.uuid4().hex}")


def stage_table(df: DataFrame, name: str, root: str) -> str:
    """Write the next content of table ``name`` to a new folder, which is returned; the table
    itself stays as it is until ``switch_table``."""
    location = _fresh_location(root, name)
    df.write.parquet(location)
    return location


def switch_table(spark: SparkSession, name: str, location: str) -> None:
    """Let table ``name`` show the complete data in ``location``, with that data's columns."""
    if table_exists(spark, name):
        fields = [[(f.name, f.dataType) for f in df.schema]
                  for df in (spark.table(name), spark.read.parquet(location))]
        if fields[0] == fields[1]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # only the catalog entry: the data lies outside the warehouse
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")


def replace_table(df: DataFrame, name: str, root: str) -> str:
    """Replace table ``name`` as a whole with ``df``; returns the new data folder."""
    location = stage_table(df, name, root)
    switch_table(df.sparkSession, name, location)
    return location


def append_to_table(df: DataFrame, name: str, root: str,
                    cluster_by: Sequence[str] = ()) -> None:
    """Append ``df`` to table ``name`` by column name, creating the table when absent."""
    out = df.repartition(*cluster_by) if cluster_by else df
    if table_exists(df.sparkSession, name):
        out.write.mode("append").saveAsTable(name)
    else:
        out.write.mode("append").option("path", _fresh_location(root, name)) \
            .format("parquet").saveAsTable(name)


def read_table_or_empty(spark: SparkSession, name: str, like: DataFrame) -> DataFrame:
    """The stored table, or an empty frame shaped like ``like`` when it does not exist yet."""
    if table_exists(spark, name):
        return spark.table(name)
    return spark.createDataFrame([], like.schema)


def merge_into_table(updates: DataFrame, name: str, root: str, keys: Sequence[str],
                     order: Sequence[str]) -> str:
    """Upsert ``updates`` into table ``name`` by ``keys``: for every key the row greatest in
    ``order`` wins, an update beating a stored row that ties with it; keys only in the stored
    table stay.  Choosing the greatest row is associative, so merging in any grouping, or the
    same updates twice, gives the same table."""
    spark = updates.sparkSession
    current = read_table_or_empty(spark, name, updates).select(*updates.columns)
    both = current.withColumn("_incoming", F.lit(0)) \
        .unionByName(updates.withColumn("_incoming", F.lit(1)))
    merged = latest_per_key(both, list(keys), [*order, "_incoming"]).drop("_incoming")
    # the merged frame reads the stored table, so it is written to a new folder before the swap
    return replace_table(merged.select(*updates.columns), name, root)


def rebuild_table(parts: Sequence[DataFrame], name: str, root: str) -> str:
    """Replace table ``name`` with the union (by column name) of ``parts``, as a whole."""
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return replace_table(union, name, root)
