-- Points of each side per period from the running score.
WITH p AS (
  SELECT gameId AS game_id, period, max(TRY_CAST(trim(scoreHome) AS BIGINT)) AS h, max(TRY_CAST(trim(scoreAway) AS BIGINT)) AS a FROM play_by_play
  GROUP BY gameId, period
)
SELECT game_id, period,
       h - coalesce(max(h) OVER (PARTITION BY game_id ORDER BY period
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS home_points,
       a - coalesce(max(a) OVER (PARTITION BY game_id ORDER BY period
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS away_points
FROM p
