"""Fetching from the feed, key by key, with retries.

A request function turns a table of requests (source, request_key, attempt) into a table of replies
(source, request_key, payload, error).  ``in_tasks`` makes one from a plain function that asks for a
single key, such as an HTTP call; ``replay`` answers from fetches that have already landed.

Every reply is stored as it comes, so a run that dies loses at most the round at hand, and the next
run asks only for keys without a good reply.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.plans.ingest import listed_games
from courtside.session import settings
from courtside.sources.fetches import keep_fetches

Request = Callable[[DataFrame], DataFrame]
KEY = ["source", "request_key"]
REPLIES = "source string, request_key string, payload string, error string"
STORED = f"{REPLIES}, run string, attempts int, fetched boolean"
# A task writes good and bad replies side by side instead of sorting the documents first.
AS_THEY_COME = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def in_tasks(fetch_one: Callable[[str, str, int], str | None], parallel: int = 32) -> Request:
    """Ask for every key by ``fetch_one(source, request_key, attempt)``, which returns a document or
    raises, in at most ``parallel`` tasks at a time.  What it raises becomes the key's error; the
    other keys go on."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, key, attempt in batch.itertuples(index=False):
                try:
                    payload, error = fetch_one(source, key, int(attempt)), None
                except Exception as problem:
                    payload, error = None, f"{type(problem).__name__}: {problem}"
                yield pd.DataFrame([(source, key, payload, error)], columns=[*KEY, "payload", "error"])

    return lambda requests: requests.select(*KEY, "attempt").repartition(parallel, *KEY).mapInPandas(ask, REPLIES)


def replay(game_docs: DataFrame, team_details: DataFrame, player_profiles: DataFrame) -> Request:
    """Answer the n-th request for a key with its n-th landed fetch, by time of fetching, and later
    ones with its last.  A key that was never fetched gets the error ``no response``."""
    def landed(source: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("request_key"),
                           "fetched_at", F.lit(0).cast("bigint").alias("fetch_id"), "error", "payload")

    records = landed("team", team_details, "team_id").union(landed("player", player_profiles, "person_id"))
    # places are worked out on the key columns; game documents, which are large, stay where they are
    place = ["fetched_at", "fetch_id"]
    mine = Window.partitionBy(*KEY)
    places = game_docs.select(F.lit("game").alias("source"), F.col("request_game_id").alias("request_key"), *place) \
        .union(records.select(*KEY, *place)).distinct() \
        .withColumn("n", F.row_number().over(mine.orderBy(*place))).withColumn("last", F.count("*").over(mine))

    def answer(requests: DataFrame) -> DataFrame:
        wanted = requests.join(places, KEY, "left").where("n IS NULL OR n = least(attempt, last)")
        found = wanted.where("n IS NOT NULL").select(*KEY, *place)
        games = keep_fetches(game_docs, found.where("source = 'game'")).select(
            F.lit("game").alias("source"), F.col("request_game_id").alias("request_key"),
            F.when(F.col("game").isNotNull(), F.to_json(F.struct("game"))).alias("payload"), "error")
        others = found.where("source != 'game'").join(records, [*KEY, *place]).select(*KEY, "payload", "error")
        return games.union(others).union(
            wanted.where("n IS NULL").select(*KEY, F.lit(None).cast("string"), F.lit("no response")))

    return answer


def feed_keys(responses: DataFrame, roster: DataFrame) -> DataFrame:
    """(source, request_key) of every document the warehouse needs: games and teams that the game logs
    name, and all players of the roster."""
    teams = responses.where(F.col("error").isNull() & F.col("TEAM_ID").isNotNull()).select("TEAM_ID")
    return listed_games(responses).select(F.lit("game").alias("source"), F.col("game_id").alias("request_key")) \
        .union(teams.select(F.lit("team"), F.col("TEAM_ID").cast("string")).distinct()) \
        .union(roster.select(F.lit("player"), F.col("person_id").cast("string")).distinct())


def stored_replies(spark: SparkSession, root: str) -> DataFrame:
    """All replies stored under ``root``, good ones with ``fetched`` set."""
    return spark.read.schema(STORED).parquet(f"{root}/replies")


def fetch_feed(keys: DataFrame, request: Request, root: str, max_attempts: int = 3) -> DataFrame:
    """Request a document for each of ``keys`` until the reply is good, ``max_attempts`` times at most.

    A reply is good if it has a payload and no error.  All replies are stored under ``root``; keys that
    still have no good one are added to ``root``/rejects.  Keys with a stored good reply are not
    requested again.  Returns source, request_key, attempts, fetched and error (of the last reply).
    """
    spark, run = keys.sparkSession, uuid.uuid4().hex
    folder = f"{root}/replies"
    spark.createDataFrame([], STORED).write.mode("append").partitionBy("run", "attempts", "fetched").parquet(folder)
    wanted = keys.select(*KEY).distinct()
    waiting = wanted.join(stored_replies(spark, root).where("fetched").select(*KEY), KEY, "left_anti")
    good = F.col("payload").isNotNull() & F.col("error").isNull()
    for attempt in range(1, max_attempts + 1):
        replies = request(waiting.withColumn("attempt", F.lit(attempt))).select(
            *KEY, "payload", "error", F.lit(run).alias("run"), F.lit(attempt).alias("attempts"), good.alias("fetched"))
        with settings(spark, AS_THEY_COME):
            replies.write.mode("append").partitionBy("run", "attempts", "fetched") \
                .option("compression", "zstd").parquet(folder)
        failed = stored_replies(spark, root).where((F.col("run") == run) & (F.col("attempts") == attempt) & ~F.col("fetched"))
        waiting = failed.select(*KEY)
        if failed.isEmpty():
            break
    report = [*KEY, "attempts", "fetched", "error"]
    failed.select(*report, F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(f"{root}/rejects")
    answered = stored_replies(spark, root).where("fetched").join(wanted, KEY, "left_semi")
    return answered.select(*report).union(failed.select(*report))
