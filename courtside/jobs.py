"""Runnable jobs: each reads the raw tables of one folder and returns its result DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one Parquet dataset per feed
table (``play_by_play.parquet``, ``team_game_logs.parquet`` and so on).  Results are lazy: nothing
runs until the caller writes or collects them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside import fetching, loads
from courtside.plans import (
    approx,
    games,
    ingest,
    learning,
    lineups,
    model,
    network,
    players,
    ratings,
    shooting,
    teams,
    turnovers,
)
from courtside.session import ensure_checkpoint_dir, new_run_folder
from courtside.sources import tables as src
from courtside.streaming import jobs as streams


def floater_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with more than 100 made driving floaters: makes, attempts and success rate."""
    return shooting.floater_efficiency(src.read_actions(spark, tables_dir),
                                       src.read_roster(spark, tables_dir))


def standout_shooters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The floater table with a standout flag: over 200 makes or a rate of at least 0.5."""
    return shooting.standout_shooters(floater_efficiency(spark, tables_dir))


def build_dim_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action dimension over the landed actions."""
    return model.build_dim_action(src.read_actions(spark, tables_dir))


def build_fact_play_by_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action fact: landed actions keyed by the action dimension."""
    ensure_checkpoint_dir(spark)
    actions = src.read_actions(spark, tables_dir)
    # the dimension is small and used twice (its size check and the join): compute it once
    dim = model.build_dim_action(actions).checkpoint()
    return model.build_fact(actions, dim)


def search_subtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtypes matching ``%Float%``."""
    return shooting.search_subtypes(src.read_actions(spark, tables_dir))


def nth_subtype_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second subtype, in code-point order, matching ``%Float%``."""
    return shooting.nth_subtype_match(search_subtypes(spark, tables_dir), index=1)


def shot_efficiency_by_subtype(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, makes and rate per player and shot subtype."""
    return shooting.shot_efficiency_by_subtype(src.read_actions(spark, tables_dir))


def shooting_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League shooting by season and distance band."""
    return shooting.shooting_by_distance(src.read_actions(spark, tables_dir))


def shot_type_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and success rate of each shot subtype per season."""
    return shooting.shot_type_trends(src.read_actions(spark, tables_dir))


def shot_zone_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts and makes per court cell and season."""
    return shooting.shot_zone_chart(src.read_actions(spark, tables_dir))


def clutch_shooting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close late-game field goals per player."""
    return shooting.clutch_shooting(src.read_actions(spark, tables_dir))


def free_throw_pct_by_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-throw attempts, makes and rate per player."""
    return shooting.free_throw_pct_by_player(src.read_actions(spark, tables_dir))


def load_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game-log table rebuilt from the latest successful response per season and type."""
    return ingest.load_game_logs(src.read_game_logs(spark, tables_dir))


def upsert_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current game-log table: newest response per (game, team)."""
    return ingest.upsert_game_logs(src.read_game_logs(spark, tables_dir))


def duplicate_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed game-log response: contents, failure and recency rank."""
    return ingest.duplicate_response_report(src.read_game_logs(spark, tables_dir))


def audit_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rows per season and season type of the rebuilt game logs."""
    return ingest.audit_game_logs(load_game_logs(spark, tables_dir))


def ingest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit batch of every listed game, 100 games per batch in id order."""
    return ingest.ingest_batches(src.read_game_logs(spark, tables_dir))


def ingest_all_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions a full ingest lands, from each listed game's latest successful fetch."""
    return ingest.ingest_all_games(src.read_game_logs(spark, tables_dir),
                                   src.read_game_docs(spark, tables_dir),
                                   src.read_game_doc_keys(spark, tables_dir))


def resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions a resumed ingest lands: games above the landed high-water mark."""
    return ingest.resume_ingest(src.read_game_logs(spark, tables_dir),
                                src.read_game_docs(spark, tables_dir),
                                src.read_actions(spark, tables_dir),
                                src.read_game_doc_keys(spark, tables_dir))


def backfill_missing_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions a back-fill lands: listed games with no landed action."""
    return ingest.backfill_missing_games(src.read_game_logs(spark, tables_dir),
                                         src.read_game_docs(spark, tables_dir),
                                         src.read_actions(spark, tables_dir),
                                         src.read_game_doc_keys(spark, tables_dir))


def single_game_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First action of game 0041700315's latest successful fetch."""
    return ingest.single_game_probe(src.read_game_docs(spark, tables_dir))


def ingest_status_by_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing status of every listed game."""
    return ingest.ingest_status_by_game(src.read_game_logs(spark, tables_dir),
                                        src.read_game_docs(spark, tables_dir),
                                        src.read_actions(spark, tables_dir),
                                        src.read_game_doc_keys(spark, tables_dir))


def fetch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches of documents, profiles and team details, and whether they recovered."""
    return ingest.fetch_rejects(src.read_game_docs(spark, tables_dir),
                                src.read_player_profiles(spark, tables_dir),
                                src.read_team_details(spark, tables_dir))


def dedupe_play_by_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each whole landed row."""
    return ingest.dedupe_play_by_play(src.read_actions(spark, tables_dir))


def quarantine_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows set aside, with the reason."""
    return ingest.quarantine_actions(src.read_actions(spark, tables_dir))


def audit_play_by_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total landed rows and games."""
    return ingest.audit_play_by_play(src.read_actions(spark, tables_dir))


def build_dim_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team dimension from the latest usable details fetch of every team in the game logs."""
    return ingest.build_dim_team(src.read_game_logs(spark, tables_dir),
                                 src.read_team_details(spark, tables_dir))


def upsert_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current player profiles from the latest usable fetch of each player."""
    return ingest.upsert_player_profiles(src.read_player_profiles(spark, tables_dir))


def _current_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.upsert_game_logs(src.read_game_logs(spark, tables_dir))


def turnovers_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnovers per season and subtype, each game placed in its season once."""
    return turnovers.turnovers_by_season(src.read_actions(spark, tables_dir),
                                         src.read_game_logs(spark, tables_dir))


def turnovers_by_season_per_team_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnovers per season and subtype counted once per game-log row of their game."""
    return turnovers.turnovers_by_season_per_team_row(src.read_actions(spark, tables_dir),
                                                      load_game_logs(spark, tables_dir))


def turnovers_by_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnovers per season, team and subtype over distinct actions."""
    return turnovers.turnovers_by_team_season(src.read_actions(spark, tables_dir))


def turnover_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One season-ordered series of counts per turnover subtype."""
    return turnovers.turnover_series(turnovers_by_season(spark, tables_dir))


def turnover_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of every turnover subtype's count."""
    return turnovers.turnover_yoy_change(turnovers_by_season(spark, tables_dir))


def lead_changes_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead changes in every game."""
    return games.lead_changes_per_game(src.read_actions(spark, tables_dir))


def largest_lead_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest lead of each side in every game."""
    return games.largest_lead_per_game(src.read_actions(spark, tables_dir))


def scoring_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest unanswered scoring run of every game."""
    return games.scoring_runs(src.read_actions(spark, tables_dir))


def points_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of each side in each period of every game."""
    return games.points_by_period(src.read_actions(spark, tables_dir))


def reconcile_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final scores from the actions against the game logs."""
    return games.reconcile_scores(src.read_actions(spark, tables_dir), _current_logs(spark, tables_dir))


def reconcile_box_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team box totals of the game logs that disagree with the actions."""
    return games.reconcile_box_totals(src.read_actions(spark, tables_dir),
                                      _current_logs(spark, tables_dir))


def game_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, teams, final score and periods of every game."""
    return games.game_summary(src.read_actions(spark, tables_dir), _current_logs(spark, tables_dir))


def actions_with_elapsed_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct action with its seconds elapsed since tip-off."""
    return games.actions_with_elapsed_time(spark, src.read_actions(spark, tables_dir))


def foul_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players with six or more fouls in a game."""
    return games.foul_outs(src.read_actions(spark, tables_dir))


def player_game_box_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box score of every player in every game."""
    return players.player_game_box_scores(src.read_actions(spark, tables_dir))


def player_season_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season scoring line of every player."""
    return players.player_season_averages(src.read_actions(spark, tables_dir))


def rolling_player_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per game with a ten-game rolling mean."""
    return players.rolling_player_points(src.read_actions(spark, tables_dir),
                                         src.read_game_logs(spark, tables_dir))


def top_scorers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten leading scorers of each season, ties kept."""
    return players.top_scorers_per_season(src.read_actions(spark, tables_dir))


def player_career_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career span in the actions against the roster's years."""
    return players.player_career_span(src.read_actions(spark, tables_dir),
                                      src.read_roster(spark, tables_dir))


def player_team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams of every player in every season, with games."""
    return players.player_team_history(src.read_actions(spark, tables_dir))


def player_search(spark: SparkSession, tables_dir: str, query: str = "") -> DataFrame:
    """Roster players whose name contains the query, ignoring case, accents and spacing."""
    return players.player_search(src.read_roster(spark, tables_dir), query)


def team_season_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win-loss record per team, season and season type."""
    return teams.team_season_records(_current_logs(spark, tables_dir))


def season_standings_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular-season standings."""
    return teams.season_standings_rank(_current_logs(spark, tables_dir))


def team_win_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest winning streak per team and season."""
    return teams.team_win_streaks(_current_logs(spark, tables_dir))


def home_away_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away games, wins and points per team and season."""
    return teams.home_away_splits(_current_logs(spark, tables_dir))


def pace_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean possessions per team game per season and type."""
    return teams.pace_by_season(_current_logs(spark, tables_dir))


def head_to_head_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head-to-head games and wins of every pair of teams."""
    return teams.head_to_head_records(_current_logs(spark, tables_dir))


def team_turnover_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnovers per 100 possessions per team and season."""
    return teams.team_turnover_rate(_current_logs(spark, tables_dir))


def elo_team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elo rating of every team after all games in date order."""
    return ratings.elo_team_ratings(_current_logs(spark, tables_dir))


def simple_rating_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule-adjusted margin rating per team and regular season."""
    return ratings.simple_rating_system(_current_logs(spark, tables_dir))


def assist_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assists from each player to each scorer, per team."""
    return network.assist_network(src.read_actions(spark, tables_dir))


def assist_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of playmakers over the assist network."""
    return network.assist_pagerank(src.read_actions(spark, tables_dir))


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the teammate graph."""
    return network.teammate_components(src.read_actions(spark, tables_dir))


def approx_distinct_players_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct players per season."""
    return approx.approx_distinct_players_per_season(src.read_actions(spark, tables_dir))


def approx_shot_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of shot distance per subtype."""
    return approx.approx_shot_distance_quantiles(src.read_actions(spark, tables_dir))


def approx_top_players_by_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty players with the most actions."""
    return approx.approx_top_players_by_actions(src.read_actions(spark, tables_dir))


def sample_actions_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of the actions of every season."""
    return approx.sample_actions_by_season(src.read_actions(spark, tables_dir))


def shot_make_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shot-success model trained on seasons to 2019, scored on 2020 onwards."""
    return learning.shot_make_model(src.read_actions(spark, tables_dir))


def home_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-win model from first-half play, scored on later seasons."""
    return learning.home_win_model(src.read_actions(spark, tables_dir), _current_logs(spark, tables_dir))


def expected_points_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-goal points above the league expectation of the same shots, per player and season."""
    return learning.expected_points_added(src.read_actions(spark, tables_dir))


def shot_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player archetypes by shot-profile clustering."""
    return learning.shot_profile_clusters(src.read_actions(spark, tables_dir))


def similar_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most similar players by shot-type mix, for every player with 50 or more shots."""
    return learning.similar_players(src.read_actions(spark, tables_dir))


def _stream_to_end(spark: SparkSession, tables_dir: str, table: str, start, read) -> DataFrame:
    """Run a streaming job over one table until every present file is processed, in a fresh
    run folder under the shared root, and return the job's current result."""
    run = new_run_folder(spark, f"stream-{table}")
    output, checkpoint = os.path.join(run, "output"), os.path.join(run, "checkpoint")
    query = start(spark, src.stream_source_path(tables_dir, table), output, checkpoint,
                  available_now=True)
    query.awaitTermination()
    return read(spark, output)


def stream_dedupe_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed action passed downstream once, by a streaming job."""
    return _stream_to_end(spark, tables_dir, "play_by_play", streams.start_dedupe_actions,
                          streams.read_deduped_actions)


def stream_live_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live score, period and action count of every game, by a streaming job."""
    return _stream_to_end(spark, tables_dir, "play_by_play", streams.start_live_scoreboard,
                          streams.read_live_scoreboard)


def stream_turnover_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running turnover counts per season and subtype, by a streaming job."""
    return _stream_to_end(spark, tables_dir, "play_by_play", streams.start_turnover_counts,
                          streams.read_turnover_counts)


def stream_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches and failures per hour of fetch time, by a streaming job."""
    return _stream_to_end(spark, tables_dir, "game_docs", streams.start_fetch_health,
                          streams.read_fetch_health)


def stream_land_game_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions of each game's newest successful fetch, landed by a streaming job."""
    return _stream_to_end(spark, tables_dir, "game_docs", streams.start_land_game_docs,
                          streams.read_landed_game_docs)


def build_dim_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster players with their current profile nested."""
    return ingest.build_dim_players(src.read_roster(spark, tables_dir),
                                    src.read_player_profiles(spark, tables_dir))


def player_plus_minus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plus-minus of every player in every game."""
    return lineups.player_plus_minus(src.read_actions(spark, tables_dir), src.read_rotations(spark, tables_dir))


def lineup_stints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stints of every five players who were on the court together."""
    return lineups.lineup_stints(src.read_actions(spark, tables_dir), src.read_rotations(spark, tables_dir))


def adjusted_plus_minus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's own effect on the score margin."""
    return lineups.adjusted_plus_minus(src.read_actions(spark, tables_dir), src.read_rotations(spark, tables_dir))


def build_possessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The possession table over the landed actions."""
    return games.build_possessions(src.read_actions(spark, tables_dir))


def win_probability_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home wins by minutes left and score margin."""
    return games.win_probability_by_state(src.read_actions(spark, tables_dir), game_summary(spark, tables_dir))


def rebuild_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole warehouse anew from the landed responses, in a new folder under the shared
    one; rows per table."""
    return loads.rebuild_warehouse(spark, *_feed(spark, tables_dir), new_run_folder(spark, "warehouse"),
                                   src.read_game_doc_keys(spark, tables_dir))


def _feed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """Landed responses: game logs, game documents, roster, player profiles and team details."""
    return (src.read_game_logs(spark, tables_dir), src.read_game_docs(spark, tables_dir),
            src.read_roster(spark, tables_dir), src.read_player_profiles(spark, tables_dir),
            src.read_team_details(spark, tables_dir))


def fetch_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each key the warehouse needs fared when requested, the landed fetches standing in for the feed."""
    responses, docs, roster, profiles, details = _feed(spark, tables_dir)
    return fetching.fetch_feed(fetching.feed_keys(responses, roster), fetching.replay(docs, details, profiles),
                               new_run_folder(spark, "feed"))


def publish_weekly_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every warehouse table as it stood after each week of fetching."""
    return loads.publish_weekly_releases(spark, *_feed(spark, tables_dir), new_run_folder(spark, "releases"),
                                         src.read_game_doc_keys(spark, tables_dir))


def sync_play_by_play(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose landed actions differ from their fetched document, and by how many rows."""
    return ingest.sync_play_by_play(src.read_game_logs(spark, tables_dir), src.read_game_docs(spark, tables_dir),
                                    src.read_actions(spark, tables_dir), src.read_game_doc_keys(spark, tables_dir))


def check_warehouse_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games, players, teams and clock values that one warehouse table refers to and another lacks."""
    return ingest.check_warehouse_references(
        src.read_actions(spark, tables_dir), src.read_game_logs(spark, tables_dir),
        src.read_team_details(spark, tables_dir), src.read_roster(spark, tables_dir), model.build_dim_clock(spark))


def player_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every player's profile, with the time it held."""
    return ingest.player_profile_history(src.read_player_profiles(spark, tables_dir))


def link_assists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The player behind each assist, where the name in the description fits exactly one."""
    return network.link_assists(src.read_actions(spark, tables_dir))


def points_after_turnovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points that opponents score right after each kind of turnover, by season."""
    return games.points_after_turnovers(src.read_actions(spark, tables_dir))


def aging_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per game at each age beside the same players' a season later."""
    return players.aging_curve(src.read_actions(spark, tables_dir),
                               ingest.upsert_player_profiles(src.read_player_profiles(spark, tables_dir)))
