-- Failed fetches of the three fetched sources and whether a later fetch of the key succeeded.
WITH f AS (
  SELECT 'game' AS source, request_game_id AS request_key, fetched_at, error FROM game_docs
  UNION ALL
  SELECT 'player', CAST(person_id AS VARCHAR), fetched_at, error FROM player_profiles
  UNION ALL
  SELECT 'team', CAST(team_id AS VARCHAR), fetched_at, error FROM team_details
)
SELECT source, request_key, fetched_at, error,
       EXISTS (SELECT 1 FROM f s WHERE s.source = x.source AND s.request_key = x.request_key
               AND s.error IS NULL AND s.fetched_at > x.fetched_at) AS recovered
FROM f x WHERE error IS NOT NULL
