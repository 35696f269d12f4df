-- Every assisted shot with the players of its team whose name its description gives.
WITH actions AS (SELECT DISTINCT * FROM play_by_play WHERE personId <> 0),
shots AS (
  SELECT *, trim(regexp_extract(description, '\(([^(]*) (\d+) AST\)\z', 1)) AS assister_name,
         row_number() OVER () AS shot
  FROM actions WHERE actionType = 'Made Shot' AND regexp_matches(description, '\(([^(]*) (\d+) AST\)\z')
)
SELECT s.gameId AS game_id, s.actionNumber AS action_number, s.actionId AS action_id, s.teamId AS team_id,
       s.personId AS scorer_id, assister_name, count(DISTINCT a.personId) AS candidates,
       CASE WHEN count(DISTINCT a.personId) = 1 THEN min(a.personId) END AS assister_id
FROM shots s LEFT JOIN actions a ON a.gameId = s.gameId AND a.teamId = s.teamId AND a.personId <> s.personId
                                AND trim(a.playerName) = assister_name
GROUP BY shot, s.gameId, s.actionNumber, s.actionId, s.teamId, s.personId, assister_name
