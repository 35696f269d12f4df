-- Landing status of every listed game.
WITH games AS (
  SELECT DISTINCT GAME_ID AS game_id FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_game_id
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_docs WHERE error IS NULL AND game IS NOT NULL) WHERE rn = 1
),
counts AS (SELECT gameId AS game_id, count(*) AS landed_rows,
                  count(DISTINCT actionNumber) AS distinct_actions
           FROM play_by_play GROUP BY gameId),
fetched AS (SELECT request_game_id AS game_id, CAST(len(game.actions) AS BIGINT) AS fetched_actions
            FROM latest)
SELECT g.game_id, coalesce(c.landed_rows, 0) AS landed_rows,
       coalesce(c.distinct_actions, 0) AS distinct_actions, f.fetched_actions,
       CASE WHEN coalesce(c.landed_rows, 0) = 0 THEN 'missing'
            WHEN c.landed_rows > c.distinct_actions THEN 'repeated'
            WHEN f.fetched_actions IS NOT NULL AND c.distinct_actions < f.fetched_actions THEN 'partial'
            ELSE 'complete' END AS status
FROM games g LEFT JOIN counts c ON c.game_id = g.game_id LEFT JOIN fetched f ON f.game_id = g.game_id
