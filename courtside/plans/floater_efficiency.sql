-- Players with more than 100 made driving floaters, attempts counting every result.
WITH counts AS (
  SELECT personId AS person_id,
         count(*) AS total_floaters,
         count(*) FILTER (WHERE shotResult = 'Made') AS floaters_made
  FROM play_by_play
  WHERE subType = 'Driving Floating Jump Shot'
    AND actionType IS NOT NULL AND shotResult IS NOT NULL AND isFieldGoal IS NOT NULL
  GROUP BY personId
)
SELECT c.person_id, c.total_floaters, r.DISPLAY_FIRST_LAST AS name, c.floaters_made,
       CAST(c.floaters_made AS DOUBLE) / c.total_floaters AS percent
FROM counts c JOIN roster r ON r.PERSON_ID = c.person_id
WHERE c.floaters_made > 100
