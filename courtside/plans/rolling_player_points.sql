-- Points per player and dated game, with the mean over the last ten games.
WITH p AS (
  SELECT gameId AS game_id, personId AS person_id, CAST(sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0) WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) AS BIGINT) AS pts
  FROM (SELECT DISTINCT * FROM play_by_play) WHERE personId <> 0 GROUP BY gameId, personId
),
d AS (
  SELECT GAME_ID AS game_id, max(GAME_DATE) AS game_date FROM team_game_logs
  WHERE error IS NULL AND GAME_ID IS NOT NULL GROUP BY GAME_ID HAVING max(GAME_DATE) IS NOT NULL
)
SELECT p.person_id, p.game_id, d.game_date, p.pts,
       avg(p.pts) OVER (PARTITION BY p.person_id ORDER BY d.game_date, p.game_id
                        ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_avg_10
FROM p JOIN d ON d.game_id = p.game_id
