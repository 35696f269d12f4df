-- Home wins by full minutes left in regular time and score margin.
WITH logs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM team_game_logs WHERE error IS NULL AND GAME_ID IS NOT NULL) WHERE rn = 1
),
results AS (
  SELECT h.GAME_ID AS game_id, h.PTS > a.PTS AS home_win
  FROM logs h JOIN logs a ON a.GAME_ID = h.GAME_ID AND a.MATCHUP LIKE '% @ %'
  WHERE h.MATCHUP LIKE '% vs. %' AND h.PTS <> a.PTS
),
acts AS (
  SELECT gameId AS game_id, TRY_CAST(trim(scoreHome) AS BIGINT) AS home, TRY_CAST(trim(scoreAway) AS BIGINT) AS away,
         CASE WHEN period <= 4 THEN period * 7200 ELSE 28800 + (period - 4) * 3000 END
           - CAST(round(CAST(regexp_extract(clock, 'PT(\d+)M', 1) AS DOUBLE) * 600
                        + CAST(regexp_extract(clock, 'M([\d.]+)S', 1) AS DOUBLE) * 10) AS BIGINT) AS moment
  FROM play_by_play
),
states AS (
  SELECT game_id, minutes_left,
         coalesce(max(home) FILTER (moment <= (48 - minutes_left) * 600), 0)
           - coalesce(max(away) FILTER (moment <= (48 - minutes_left) * 600), 0) AS margin
  FROM acts, range(1, 49) m(minutes_left)
  GROUP BY game_id, minutes_left HAVING max(moment) >= (48 - minutes_left) * 600
)
SELECT minutes_left, margin, count(*) AS games, count(*) FILTER (home_win) AS home_wins,
       count(*) FILTER (home_win) / count(*) AS win_rate
FROM states JOIN results USING (game_id) GROUP BY minutes_left, margin
