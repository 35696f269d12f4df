-- Possessions: runs of successive events of one team within a period of a game.
WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY gameId ORDER BY actionNumber, actionId) AS n
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE teamId <> 0 AND actionType IN ('Made Shot', 'Missed Shot', 'Turnover', 'Free Throw')
    AND subType IS DISTINCT FROM 'Free Throw Technical'
),
-- within a run, the number in the game and the number among the team's events of the period rise together
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY gameId, period, teamId ORDER BY n) AS run FROM events
),
possessions AS (
  SELECT gameId, period, teamId, min(n) AS first_n, min(actionNumber) AS start_action_number,
         max(actionNumber) AS end_action_number,
         sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0)
                  WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) AS points,
         max_by(actionType, n) AS end_type
  FROM runs GROUP BY gameId, period, teamId, run
)
SELECT gameId AS game_id, row_number() OVER (PARTITION BY gameId ORDER BY first_n) AS possession_number,
       period, teamId AS team_id, start_action_number, end_action_number,
       CAST(points AS BIGINT) AS points, end_type
FROM possessions
