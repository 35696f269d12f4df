-- How each key fares when its landed fetches answer its requests in order, three at most.
WITH keys AS (
  SELECT DISTINCT 'game' AS source, GAME_ID AS request_key FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'team', CAST(TEAM_ID AS VARCHAR) FROM team_game_logs WHERE error IS NULL AND TEAM_ID IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'player', CAST(PERSON_ID AS VARCHAR) FROM roster
),
landed AS (
  SELECT 'game' AS source, request_game_id AS request_key, fetched_at, fetch_id, error, game IS NOT NULL AS full_reply FROM game_docs
  UNION ALL SELECT 'team', CAST(team_id AS VARCHAR), fetched_at, 0, error, payload IS NOT NULL FROM team_details
  UNION ALL SELECT 'player', CAST(person_id AS VARCHAR), fetched_at, 0, error, payload IS NOT NULL FROM player_profiles
),
placed AS (
  SELECT *, error IS NULL AND full_reply AS good,
         row_number() OVER (PARTITION BY source, request_key ORDER BY fetched_at, fetch_id) AS n
  FROM landed
),
tried AS (
  SELECT source, request_key, min(n) FILTER (WHERE good) AS first_good, arg_max_null(error, n) AS last_error
  FROM placed WHERE n <= 3 GROUP BY ALL
)
SELECT k.source, k.request_key, CAST(coalesce(t.first_good, 3) AS INTEGER) AS attempts, t.first_good IS NOT NULL AS fetched,
       CASE WHEN t.source IS NULL THEN 'no response' WHEN t.first_good IS NULL THEN t.last_error END AS error
FROM keys k LEFT JOIN tried t ON k.source = t.source AND k.request_key = t.request_key
