"""Structured Streaming jobs: land game documents as they are fetched, keep a live scoreboard
and running turnover counts, monitor fetch health, and pass each distinct action on once.

Every job reads a folder (or one-name glob) of arriving Parquet files, keeps its progress and
state in a checkpoint folder, and writes to an output folder.  Sinks that update results write
one folder per micro-batch, ``batch_id=N``, overwriting it when a batch is replayed after a
failure, so replays never duplicate; the matching ``read_*`` function turns that change log into
the current result (the newest value of every key).  None of the jobs uses a watermark, because
every row counts however late it arrives; their state is bounded by games, windows or seasons,
except whole-row de-duplication, which must remember every row it has passed on (use the RocksDB
state store for it at scale).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from courtside.functions.columns import score_value, season_year_of_game, snake_case
from courtside.operators.rows import latest_per_key
from courtside.session import session_with, settings
from courtside.sources.fetches import flatten_actions, keep_fetches
from courtside.sources.tables import ACTION_COLUMNS


def stream_of(spark: SparkSession, path: str, max_files: int | None = None,
              schema: StructType | str | None = None) -> DataFrame:
    """Streaming read of Parquet files under ``path``.  Without ``schema`` it is taken from the
    files already there; give it explicitly to start on an empty landing folder."""
    reader = spark.readStream.schema(schema if schema is not None else spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _actions(stream: DataFrame) -> DataFrame:
    return stream.select([F.col(c).alias(snake_case(c)) for c in stream.columns]).select(*ACTION_COLUMNS)


STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
# A game document holds hundreds of actions, and a task decodes this many documents at a time.
FEW_DOCUMENTS = {"spark.sql.parquet.columnarReaderBatchSize": "128"}


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query whose state lives in RocksDB, on disk, rather than in executor memory.  A
    query takes the session's settings as it starts, so the session's own are put back."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with settings(SparkSession.active(), STATE_ON_DISK):
        return writer.start()


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))
    return write


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    return latest_per_key(changes, keys, ["batch_id"]).drop("batch_id")


def distinct_stream(rows: DataFrame) -> DataFrame:
    """Each whole row once.  The state keeps a digest per row instead of the row; JSON leaves out
    null fields, so null and empty text differ."""
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return rows.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


# -- whole-row de-duplication ------------------------------------------------------------------


def start_dedupe_actions(spark: SparkSession, source: str, output: str, checkpoint: str,
                         available_now: bool = False, max_files: int | None = None,
                  schema: StructType | str | None = None) -> StreamingQuery:
    """Pass each distinct whole action row downstream once (append-only Parquet output).  The
    set of rows already passed on lives in the checkpoint's state store."""
    distinct = distinct_stream(_actions(stream_of(spark, source, max_files, schema)))
    writer = distinct.writeStream.format("parquet").option("path", output).outputMode("append")
    return _run(writer, checkpoint, available_now)


def read_deduped_actions(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


# -- live scoreboard ---------------------------------------------------------------------------


def start_live_scoreboard(spark: SparkSession, source: str, output: str, checkpoint: str,
                          available_now: bool = False, max_files: int | None = None,
                  schema: StructType | str | None = None) -> StreamingQuery:
    """Current score, period and distinct action count of every game, re-emitted for the
    games each micro-batch touches."""
    acts = distinct_stream(_actions(stream_of(spark, source, max_files, schema)))
    board = acts.groupBy("game_id").agg(
        F.max(score_value(F.col("score_home"))).alias("home_score"),
        F.max(score_value(F.col("score_away"))).alias("away_score"),
        F.max("period").alias("period"),
        F.count(F.lit(1)).alias("actions"))
    writer = board.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
    return _run(writer, checkpoint, available_now)


def read_live_scoreboard(spark: SparkSession, output: str) -> DataFrame:
    return _latest(spark.read.parquet(output), ["game_id"]).select(
        "game_id", "home_score", "away_score", "period", "actions")


# -- running turnover counts -------------------------------------------------------------------


def start_turnover_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                          available_now: bool = False, max_files: int | None = None,
                  schema: StructType | str | None = None) -> StreamingQuery:
    """Turnovers per season and exact subtype over distinct rows, kept current.  Only turnover
    rows enter the de-duplication state."""
    acts = distinct_stream(_actions(stream_of(spark, source, max_files, schema))
                           .where(F.col("action_type") == "Turnover"))
    counts = acts.groupBy(season_year_of_game(F.col("game_id")).alias("season_year"),
                          F.col("sub_type").alias("subtype")).agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
    return _run(writer, checkpoint, available_now)


def read_turnover_counts(spark: SparkSession, output: str) -> DataFrame:
    changes = spark.read.parquet(output)
    latest = changes.groupBy("season_year", "subtype").agg(
        F.max_by("count", "batch_id").alias("count"))
    return latest.select("season_year", "subtype", "count")


# -- fetch health ------------------------------------------------------------------------------


def start_fetch_health(spark: SparkSession, source: str, output: str, checkpoint: str,
                       available_now: bool = False, max_files: int | None = None,
                  schema: StructType | str | None = None) -> StreamingQuery:
    """Fetches and failures per whole UTC hour of fetch time; late rows still count."""
    docs = stream_of(spark, source, max_files, schema)
    hourly = docs.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("error").isNotNull()).alias("failures"))
    flat = hourly.select(F.col("w.start").alias("window_start"), "fetches", "failures")
    writer = flat.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
    return _run(writer, checkpoint, available_now)


def read_fetch_health(spark: SparkSession, output: str) -> DataFrame:
    latest = _latest(spark.read.parquet(output), ["window_start"])
    return latest.select("window_start", "fetches", "failures",
                         (F.col("failures") / F.col("fetches")).cast("double").alias("failure_rate"))


# -- landing game documents --------------------------------------------------------------------


WINNER_SCHEMA = "request_game_id string, fetched_at timestamp, fetch_id long"


def _land_documents(output: str):
    """Micro-batch body: keep each game's best successful fetch of the batch if it beats the
    best one landed by earlier batches, land its actions tagged with the fetch, and record the
    batch's failures.  Earlier batches are read with this batch's own folder excluded, so a
    replayed batch decides exactly as the first attempt did.  Only the keys are kept between the
    steps; the documents are read again for their actions and never held."""
    winners_dir = os.path.join(output, "winners")
    actions_dir = os.path.join(output, "actions")
    rejects_dir = os.path.join(output, "rejects")

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fetches = batch.select("fetch_id", "request_game_id", "fetched_at", "error",
                               F.col("game").isNotNull().alias("filled")).persist()
        ok = fetches.where(F.col("error").isNull() & F.col("filled"))
        best = latest_per_key(ok.select("request_game_id", "fetched_at", "fetch_id"),
                              ["request_game_id"], ["fetched_at", "fetch_id"])
        earlier = spark.read.parquet(winners_dir).where(F.col("batch_id") < batch_id)
        landed = earlier.groupBy("request_game_id").agg(
            F.max(F.struct("fetched_at", "fetch_id")).alias("landed"))
        best = best.join(landed, "request_game_id", "left").where(
            F.col("landed").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("landed"))) \
            .drop("landed").persist()
        flatten_actions(keep_fetches(batch, best), keep=("fetch_id",)).write.mode("overwrite") \
            .parquet(os.path.join(actions_dir, f"batch_id={batch_id}"))
        best.write.mode("overwrite").parquet(os.path.join(winners_dir, f"batch_id={batch_id}"))
        fetches.where(F.col("error").isNotNull()) \
            .select("fetch_id", "request_game_id", "fetched_at", "error") \
            .write.mode("overwrite").parquet(os.path.join(rejects_dir, f"batch_id={batch_id}"))
        best.unpersist()
        fetches.unpersist()
    return land


def start_land_game_docs(spark: SparkSession, source: str, output: str, checkpoint: str,
                         available_now: bool = False, max_files: int | None = None,
                  schema: StructType | str | None = None) -> StreamingQuery:
    """Land every successful game document once; a later successful fetch of a game replaces
    its earlier actions, failed and repeated fetches change nothing, failures go to rejects."""
    empty = spark.createDataFrame([], WINNER_SCHEMA)
    empty.write.mode("ignore").parquet(os.path.join(output, "winners", "batch_id=-1"))
    docs = stream_of(session_with(spark, FEW_DOCUMENTS), source, max_files, schema)
    writer = docs.writeStream.foreachBatch(_land_documents(output))
    return _run(writer, checkpoint, available_now)


def read_landed_game_docs(spark: SparkSession, output: str) -> DataFrame:
    """Current landed actions: those of each game's newest landed fetch."""
    winners = spark.read.parquet(os.path.join(output, "winners"))
    current = latest_per_key(winners.drop("batch_id"), ["request_game_id"], ["fetched_at", "fetch_id"])
    actions = spark.read.parquet(os.path.join(output, "actions"))
    return keep_fetches(actions, current).select(*ACTION_COLUMNS)


def read_landing_rejects(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output, "rejects")).drop("batch_id")
