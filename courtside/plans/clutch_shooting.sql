-- Late, close field goals per player: period 4 or later, at most 300 s left, margin within 5.
WITH shots AS (
  SELECT *,
         TRY_CAST(regexp_extract(clock, '^PT(\d+)M(\d+(\.\d+)?)S$', 1) AS DOUBLE) * 60
           + TRY_CAST(regexp_extract(clock, '^PT(\d+)M(\d+(\.\d+)?)S$', 2) AS DOUBLE) AS secs,
         CASE WHEN actionType = 'Made Shot' THEN shotValue ELSE 0 END AS own
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE isFieldGoal = 1 AND personId <> 0 AND period >= 4
),
close AS (
  SELECT * FROM shots
  WHERE secs <= 300
    AND abs((TRY_CAST(trim(scoreHome) AS BIGINT) - CASE WHEN location = 'h' THEN own ELSE 0 END)
          - (TRY_CAST(trim(scoreAway) AS BIGINT) - CASE WHEN location = 'v' THEN own ELSE 0 END)) <= 5
)
SELECT personId AS person_id, count(*) AS attempts,
       count(*) FILTER (WHERE actionType = 'Made Shot') AS makes,
       CAST(count(*) FILTER (WHERE actionType = 'Made Shot') AS DOUBLE) / count(*) AS pct
FROM close GROUP BY personId
