-- Box score of every player in every game from distinct actions.
WITH box AS (
  SELECT gameId AS game_id, personId AS person_id,
         CAST(sum(CASE WHEN actionType = 'Made Shot' THEN coalesce(shotValue, 0) WHEN actionType = 'Free Throw' AND shotResult = 'Made' THEN 1 ELSE 0 END) AS BIGINT) AS pts,
         count(*) FILTER (WHERE isFieldGoal = 1 AND actionType = 'Made Shot') AS fgm,
         count(*) FILTER (WHERE isFieldGoal = 1) AS fga,
         count(*) FILTER (WHERE isFieldGoal = 1 AND shotValue = 3 AND actionType = 'Made Shot') AS fg3m,
         count(*) FILTER (WHERE isFieldGoal = 1 AND shotValue = 3) AS fg3a,
         count(*) FILTER (WHERE actionType = 'Free Throw' AND shotResult = 'Made') AS ftm,
         count(*) FILTER (WHERE actionType = 'Free Throw') AS fta,
         count(*) FILTER (WHERE actionType = 'Rebound' AND lower(subType) = 'offensive') AS oreb,
         count(*) FILTER (WHERE actionType = 'Rebound' AND lower(subType) = 'defensive') AS dreb,
         count(*) FILTER (WHERE actionType = 'Steal') AS stl,
         count(*) FILTER (WHERE actionType = 'Block') AS blk,
         count(*) FILTER (WHERE actionType = 'Turnover') AS tov,
         count(*) FILTER (WHERE actionType = 'Foul') AS pf
  FROM (SELECT DISTINCT * FROM play_by_play)
  WHERE personId <> 0
  GROUP BY gameId, personId
)
SELECT * FROM box
