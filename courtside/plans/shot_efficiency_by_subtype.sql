-- Attempts, makes and rate per player and exact subtype, over distinct actions.
SELECT personId AS person_id, subType AS sub_type, count(*) AS attempts,
       count(*) FILTER (WHERE shotResult = 'Made') AS makes,
       CAST(count(*) FILTER (WHERE shotResult = 'Made') AS DOUBLE) / count(*) AS pct
FROM (SELECT DISTINCT * FROM play_by_play)
WHERE isFieldGoal = 1 AND personId <> 0 AND subType IS NOT NULL
GROUP BY personId, subType
