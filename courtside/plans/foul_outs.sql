-- Players with six or more non-technical fouls in a game, with the sixth foul's action number.
WITH fouls AS (
  SELECT gameId AS game_id, personId AS person_id, actionNumber,
         row_number() OVER (PARTITION BY gameId, personId ORDER BY actionNumber, actionId) AS n
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE actionType = 'Foul' AND personId <> 0 AND (subType IS NULL OR subType <> 'Technical')
)
SELECT game_id, person_id, count(*) AS fouls, max(CASE WHEN n = 6 THEN actionNumber END) AS sixth_foul_action
FROM fouls GROUP BY game_id, person_id HAVING count(*) >= 6
