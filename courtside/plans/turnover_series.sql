-- One season-ordered list of (season_year, count) per turnover subtype.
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
SELECT subtype, list(struct_pack(season_year := season_year, count := count) ORDER BY season_year NULLS FIRST) AS series
FROM turnovers GROUP BY subtype
