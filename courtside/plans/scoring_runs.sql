-- Longest run of consecutive scoring actions by one side in every game.
WITH s AS (
  SELECT gameId AS game_id, actionNumber, actionId, location, CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0) WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END AS points
  FROM (SELECT DISTINCT * FROM play_by_play)
),
sc AS (SELECT * FROM s WHERE points > 0 AND location IN ('h', 'v')),
flag AS (
  SELECT *, CASE WHEN lag(location) OVER w IS NULL OR lag(location) OVER w <> location
                 THEN 1 ELSE 0 END AS new_run
  FROM sc WINDOW w AS (PARTITION BY game_id ORDER BY actionNumber, actionId, location, points)
),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY game_id ORDER BY actionNumber, actionId, location, points
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flag
),
per_run AS (
  SELECT game_id, run, min(location) AS location, CAST(sum(points) AS BIGINT) AS run_points,
         arg_min(actionNumber, (actionNumber, actionId)) AS start_action_number
  FROM runs GROUP BY game_id, run
)
SELECT game_id, location, run_points, start_action_number FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY run_points DESC, run) AS rn FROM per_run)
WHERE rn = 1
