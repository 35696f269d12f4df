-- Sign changes of the non-zero running margin within every game.
WITH m AS (
  SELECT DISTINCT gameId AS game_id, actionNumber, actionId, sign(TRY_CAST(trim(scoreHome) AS BIGINT) - TRY_CAST(trim(scoreAway) AS BIGINT)) AS s FROM play_by_play
),
o AS (
  SELECT game_id, CASE WHEN s <> 0 THEN s END AS leader,
         last_value(CASE WHEN s <> 0 THEN s END IGNORE NULLS) OVER (
           PARTITION BY game_id ORDER BY actionNumber, actionId, s NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM m
)
SELECT game_id, count(*) FILTER (WHERE leader IS NOT NULL AND prev IS NOT NULL AND leader <> prev)
       AS lead_changes
FROM o GROUP BY game_id
