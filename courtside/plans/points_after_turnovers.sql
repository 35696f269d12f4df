-- Points of the possession after each turnover that ended one, by season and kind of turnover.
WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY gameId ORDER BY actionNumber, actionId) AS n
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE teamId <> 0 AND actionType IN ('Made Shot', 'Missed Shot', 'Turnover', 'Free Throw')
    AND subType IS DISTINCT FROM 'Free Throw Technical'
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY gameId, period, teamId ORDER BY n) AS run FROM events
),
possessions AS (
  SELECT gameId, period, min(n) AS first_n, max(n) AS last_n,
         sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0)
                  WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) AS points
  FROM runs GROUP BY gameId, period, teamId, run
),
costs AS (
  SELECT gameId, last_n, coalesce(lead(points) OVER (PARTITION BY gameId, period ORDER BY first_n), 0) AS cost FROM possessions
)
SELECT CAST(2000 + CAST(substr(e.gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' ||
         lpad(CAST((2001 + CAST(substr(e.gameId, 4, 2) AS INTEGER)) % 100 AS VARCHAR), 2, '0') AS season_year,
       e.subType AS subtype, count(*) AS turnovers, CAST(sum(cost) AS BIGINT) AS points,
       sum(cost) / count(*) AS points_per_turnover
FROM costs c JOIN events e ON e.gameId = c.gameId AND e.n = c.last_n
WHERE e.actionType = 'Turnover' GROUP BY 1, 2
