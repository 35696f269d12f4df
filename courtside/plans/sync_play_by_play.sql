-- Games whose landed rows differ from their fetched document, counted per whole row.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_game_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_docs WHERE error IS NULL AND game IS NOT NULL)
  WHERE rn = 1 AND game.gameId = request_game_id
    AND request_game_id IN (SELECT GAME_ID FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL)
),
fetched AS (
  SELECT gameId, a.* FROM (SELECT game.gameId AS gameId, unnest(game.actions) AS a FROM latest)
),
copies AS (
  SELECT gameId, sum(b) AS b, sum(a) AS a FROM (
    SELECT p AS whole, gameId, 1 AS b, 0 AS a FROM (SELECT * FROM play_by_play) p
    UNION ALL SELECT f, gameId, 0, 1 FROM fetched f)
  GROUP BY whole, gameId
)
SELECT gameId AS game_id, CAST(sum(b) AS BIGINT) AS rows_before, CAST(sum(a) AS BIGINT) AS rows_after,
       CAST(sum(greatest(a - b, 0)) AS BIGINT) AS rows_added, CAST(sum(greatest(b - a, 0)) AS BIGINT) AS rows_removed
FROM copies GROUP BY gameId HAVING sum(a) > 0 AND sum(abs(a - b)) > 0
