-- Each season's turnover count beside the previous season's count of the same subtype.
WITH per_game AS (
  SELECT gameId AS game_id, subType AS sub_type, count(*) AS n FROM play_by_play
  WHERE actionType = 'Turnover' AND subType IS NOT NULL AND shotResult IS NOT NULL
    AND isFieldGoal IS NOT NULL
  GROUP BY gameId, subType
),
seasons AS (SELECT DISTINCT GAME_ID AS game_id, SEASON_YEAR AS season_year
            FROM team_game_logs WHERE error IS NULL),
turnovers AS (
  SELECT s.season_year, p.sub_type AS subtype, CAST(sum(p.n) AS BIGINT) AS count
  FROM per_game p JOIN seasons s ON s.game_id = p.game_id
  GROUP BY s.season_year, p.sub_type
)
SELECT t.season_year, t.subtype, t.count, CAST(coalesce(p.count, 0) AS BIGINT) AS prev_count,
       CAST(t.count - coalesce(p.count, 0) AS BIGINT) AS change,
       CASE WHEN coalesce(p.count, 0) <> 0
            THEN CAST(t.count - p.count AS DOUBLE) / p.count END AS pct_change
FROM turnovers t
LEFT JOIN turnovers p ON p.subtype IS NOT DISTINCT FROM t.subtype
  AND CAST(substr(p.season_year, 1, 4) AS INTEGER) + 1 = CAST(substr(t.season_year, 1, 4) AS INTEGER)
