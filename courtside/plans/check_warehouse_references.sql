-- Keys that one warehouse table holds and the table they refer to lacks.
WITH winners AS (
  SELECT season_type, SEASON_YEAR, max(struct_pack(f := fetched_at, r := response_id)).r AS response_id
  FROM team_game_logs WHERE error IS NULL GROUP BY ALL
),
logs AS (
  SELECT l.GAME_ID AS game_id, l.TEAM_ID AS team_id FROM team_game_logs l JOIN winners w
    ON l.response_id = w.response_id AND l.season_type = w.season_type AND l.SEASON_YEAR IS NOT DISTINCT FROM w.SEASON_YEAR
  WHERE error IS NULL
),
details AS (
  SELECT team_id AS asked, arg_max(payload, fetched_at) AS payload FROM team_details
  WHERE error IS NULL AND json_valid(payload) AND json_type(payload, '$[0]') = 'OBJECT' GROUP BY 1
),
teams AS (
  SELECT CAST(json_extract_string(payload, '$[0].TEAM_ID') AS VARCHAR) AS k FROM details
  WHERE asked IN (SELECT TEAM_ID FROM team_game_logs WHERE error IS NULL)
),
clocks AS (
  SELECT format('{} PT{:02d}M{:02d}.{}0S', p, m, s, t) AS k
  FROM range(1, 10) a(p), range(0, 13) b(m), range(0, 60) c(s), range(0, 10) d(t) WHERE p <= 4 OR m <= 5
),
held AS (
  SELECT 'action_game' AS reference, gameId AS k FROM play_by_play
  UNION ALL SELECT 'action_player', CAST(nullif(personId, 0) AS VARCHAR) FROM play_by_play
  UNION ALL SELECT 'action_team', CAST(nullif(teamId, 0) AS VARCHAR) FROM play_by_play
  UNION ALL SELECT 'action_clock', CAST(period AS VARCHAR) || ' ' || clock FROM play_by_play
  UNION ALL SELECT 'log_team', CAST(nullif(team_id, 0) AS VARCHAR) FROM logs
  UNION ALL SELECT 'log_game', game_id FROM logs
),
known AS (
  SELECT 'action_game' AS reference, game_id AS k FROM logs
  UNION ALL SELECT 'action_player', CAST(PERSON_ID AS VARCHAR) FROM roster
  UNION ALL SELECT 'action_team', k FROM teams
  UNION ALL SELECT 'action_clock', k FROM clocks
  UNION ALL SELECT 'log_team', k FROM teams
  UNION ALL SELECT 'log_game', gameId FROM play_by_play
)
SELECT reference, k AS missing_key, count(*) AS row_count
FROM held ANTI JOIN known USING (reference, k) WHERE k IS NOT NULL GROUP BY ALL
