"""Passing and teammate networks read from the actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.graphs import components_of_memberships, grouped_pagerank
from courtside.operators.rows import distinct_rows

# A made-shot description ends with the assister and their running assist count: "(NAME 3 AST)".
ASSIST_PATTERN = r"\(([^(]*) (\d+) AST\)\z"


def assisted_shots(actions: DataFrame) -> DataFrame:
    """Distinct made shots whose description names an assister, with the assister's name."""
    shots = distinct_rows(actions.where((F.col("action_type") == "Made Shot")
                                        & F.col("description").rlike(ASSIST_PATTERN)))
    return shots.withColumn("assister_name",
                            F.trim(F.regexp_extract("description", ASSIST_PATTERN, 1)))


def assist_network(actions: DataFrame) -> DataFrame:
    """How often each player assisted each scorer, per team."""
    shots = assisted_shots(actions.where(F.col("person_id") != 0))
    return shots.groupBy("team_id", "assister_name", F.col("person_id").alias("scorer_id")) \
        .agg(F.count(F.lit(1)).alias("assists"))


def link_assists(actions: DataFrame) -> DataFrame:
    """Who made each assist: the player of the shot's team in that game whose name the description gives.

    ``assister_id`` is known where exactly one player other than the scorer fits; every assisted shot
    stays, with the number of ``candidates``.
    """
    name = F.trim(F.col("player_name"))
    named = actions.where(F.col("person_id") != 0).groupBy("game_id", "team_id", name.alias("assister_name")) \
        .agg(F.collect_set("person_id").alias("people"))
    shots = assisted_shots(actions.where(F.col("person_id") != 0))
    others = F.array_remove(F.coalesce("people", F.array().cast("array<bigint>")), F.col("person_id"))
    return shots.join(named, ["game_id", "team_id", "assister_name"], "left").withColumn("_others", others).select(
        "game_id", "action_number", "action_id", "team_id", F.col("person_id").alias("scorer_id"), "assister_name",
        F.size("_others").cast("bigint").alias("candidates"),
        F.when(F.size("_others") == 1, F.col("_others")[0]).alias("assister_id"))


def assist_pagerank(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of playmakers over the assist network: edges from assister to scorer within a
    team, weighted by assists.  Ranks sum to 1 over all players of all teams."""
    shots = assisted_shots(actions)
    edges = shots.groupBy(F.col("team_id").alias("group"), F.col("assister_name").alias("src"),
                          F.trim(F.col("player_name")).alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))
    ranks = grouped_pagerank(edges, damping)
    return ranks.select(F.col("group").alias("team_id"), F.col("node").alias("player_name"), "rank")


def teammate_components(actions: DataFrame) -> DataFrame:
    """Connected components of the teammate graph (players acting for the same team in the same
    game are linked), labelled by their smallest person id."""
    members = actions.where(F.col("person_id") != 0).select("person_id", "game_id", "team_id")
    return components_of_memberships(members, "person_id", ["game_id", "team_id"]) \
        .select("person_id", "component")
