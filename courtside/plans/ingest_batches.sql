-- Listed games numbered in id order, 100 per commit batch.
WITH games AS (
  SELECT DISTINCT GAME_ID AS game_id FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL
)
SELECT game_id, CAST(floor((row_number() OVER (ORDER BY game_id) - 1) / 100) AS BIGINT) AS batch
FROM games
