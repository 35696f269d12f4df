-- Plus-minus by asking for every player and score whether the player was on the court.
WITH spells AS (
  SELECT DISTINCT GAME_ID AS game_id, TEAM_ID AS team_id, PERSON_ID AS person_id, IN_TIME_REAL AS came, OUT_TIME_REAL AS went
  FROM game_rotations
  WHERE IN_TIME_REAL < OUT_TIME_REAL AND GAME_ID IN (SELECT gameId FROM play_by_play)
),
scores AS (
  SELECT gameId AS game_id, teamId AS scorer,
         CASE actionType WHEN 'Made Shot' THEN coalesce(shotValue, 0) ELSE 1 END AS points,
         greatest(1, CASE WHEN period <= 4 THEN period * 7200 ELSE 28800 + (period - 4) * 3000 END
           - CAST(round(CAST(regexp_extract(clock, 'PT(\d+)M', 1) AS DOUBLE) * 600
                        + CAST(regexp_extract(clock, 'M([\d.]+)S', 1) AS DOUBLE) * 10) AS BIGINT)) AS moment
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE teamId <> 0 AND (actionType = 'Made Shot' OR (actionType = 'Free Throw' AND shotResult = 'Made'))
),
-- spells of a player that overlap count once: each score is looked up, not each spell
seen AS (
  SELECT DISTINCT p.game_id, p.team_id, p.person_id, s.rowid AS score, s.scorer = p.team_id AS own, s.points
  FROM spells p JOIN (SELECT *, row_number() OVER () AS rowid FROM scores) s
    ON s.game_id = p.game_id AND s.moment > p.came AND s.moment <= p.went
),
totals AS (
  SELECT game_id, team_id, person_id, sum(points) FILTER (own) AS pf, sum(points) FILTER (NOT own) AS pa
  FROM seen GROUP BY ALL
),
-- time on the court: each spell less what earlier spells of the player already cover
fresh AS (
  SELECT *, coalesce(max(went) OVER (PARTITION BY game_id, team_id, person_id ORDER BY came, went
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS covered
  FROM spells
),
played AS (
  SELECT game_id, team_id, person_id, sum(greatest(0, went - greatest(came, covered))) / 10 AS seconds
  FROM fresh GROUP BY ALL
)
SELECT game_id, team_id, person_id, seconds, CAST(coalesce(pf, 0) AS BIGINT) AS points_for,
       CAST(coalesce(pa, 0) AS BIGINT) AS points_against,
       CAST(coalesce(pf, 0) - coalesce(pa, 0) AS BIGINT) AS plus_minus
FROM played LEFT JOIN totals USING (game_id, team_id, person_id)
